"""ROC curves and AUC for rows with a binary ``label`` and a ``probability``.

Probabilities are rounded to nine decimals so that floating-point summation order cannot break
ties. The exact curve needs cumulative counts in score order. To distribute that computation,
[0, 1] is split into equal-width buckets (bands), each with fewer than a million distinct scores.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.operators.joins import lookup_join
from cohortflow.workspace import materialize

SCORE_DECIMALS = 9
NUM_BANDS = 1024

SKETCH_QUANTILES = 1000
SKETCH_ACCURACY = 10_000


def _window_sql(partition_cols: Sequence[str], order_col: str | None = None) -> str:
    """Build an OVER clause: cumulative by descending ``order_col`` if given, else unbounded."""
    clauses = [f"PARTITION BY {', '.join(partition_cols)}"] if partition_cols else []
    if order_col:
        clauses.append(f"ORDER BY {order_col} DESC ROWS UNBOUNDED PRECEDING")
    return f"OVER ({' '.join(clauses)})"


def _banded_points(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return one row per distinct score, with cumulative counts by descending score per band."""
    running_window = _window_sql([*by, "band"], "threshold")
    return (
        predictions.groupBy(
            *by, F.expr(f"round(probability, {SCORE_DECIMALS}) AS threshold")
        )
        .agg(
            F.expr("count_if(label = 1) AS ones"),
            F.expr("count_if(label = 0) AS zeros"),
        )
        .withColumn(
            "band", F.expr(f"floor(least(greatest(threshold, 0), 1) * {NUM_BANDS})")
        )
        .selectExpr(
            "*",
            f"count(*) {running_window} AS point_no",
            f"sum(ones) {running_window} AS tp",
            f"sum(zeros) {running_window} AS fp",
        )
    )


def _band_totals(points: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return one row per band, with offsets from higher bands and the curve's totals and AUC."""
    running_window = _window_sql(by, "band")
    full_window = _window_sql(by)
    return (
        points.groupBy(*by, "band")
        .agg(
            F.expr("max(point_no) AS points"),
            F.expr("max(tp) AS ones"),
            F.expr("max(fp) AS zeros"),
            F.expr("sum(zeros * (tp - ones / 2)) AS ordered_pairs"),
        )
        .selectExpr(
            "*",
            f"sum(points) {running_window} - points AS points_above",
            f"sum(ones) {running_window} - ones AS tp_above",
            f"sum(zeros) {running_window} - zeros AS fp_above",
            f"sum(ones) {full_window} AS positives",
            f"sum(zeros) {full_window} AS negatives",
        )
        .selectExpr(
            "* EXCEPT (points, ones, zeros, ordered_pairs)",
            f"""try_divide(sum(ordered_pairs + double(zeros) * tp_above) {full_window},
                           double(positives) * negatives) AS auc""",
        )
    )


def roc_auc(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the exact AUC per group, or null if either class is absent. Ties count as 0.5."""
    bands = _band_totals(_banded_points(predictions, by), by)
    return bands.where("points_above = 0").select(*by, "positives", "negatives", "auc")


def roc_curve(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the exact ROC curve per group.

    The origin comes first, followed by one point per distinct score in descending order.
    Columns: ``point_no, threshold, tp, fp, tpr, fpr`` and the curve's ``auc``.
    """
    points = materialize(_banded_points(predictions, by))
    bands = materialize(_band_totals(points, by))
    summary_cols = ["positives", "negatives", "auc"]
    curve = lookup_join(points, bands, [*by, "band"]).selectExpr(
        *by,
        "point_no + points_above AS point_no",
        "threshold",
        "tp + tp_above AS tp",
        "fp + fp_above AS fp",
        *summary_cols,
    )
    origin = (
        bands.groupBy(*by)
        .agg(*(F.expr(f"max({col}) AS {col}") for col in summary_cols))
        .selectExpr(
            "*", "0L AS point_no", "double(NULL) AS threshold", "0L AS tp", "0L AS fp"
        )
    )
    return curve.unionByName(origin).selectExpr(
        "* EXCEPT (positives, negatives, auc)",
        "try_divide(tp, positives) AS tpr",
        "try_divide(fp, negatives) AS fpr",
        "auc",
    )


def approx_roc_curve(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Estimate the AUC and ``tpr`` at each ``fpr_pct`` from 0 to 100 in one pass, without sorting.

    Each class's score distribution is approximated by evenly spaced quantiles. The error in the
    rates and AUC is at most about 0.001, even with clustered or tied scores. Groups missing either
    class are omitted.
    """
    grid = ", ".join(
        f"{(i + 0.5) / SKETCH_QUANTILES}D" for i in range(SKETCH_QUANTILES)
    )
    sketches = predictions.groupBy(*by, "label").agg(
        F.expr("count(*) AS samples"),
        F.expr(
            f"percentile_approx(probability, array({grid}), {SKETCH_ACCURACY}) AS quantiles"
        ),
    )
    running_window = _window_sql(by, "threshold")
    full_window = _window_sql(by)
    segments = (
        sketches.selectExpr(*by, "label", "samples", "explode(quantiles) AS threshold")
        .groupBy(*by, "threshold")
        .agg(
            F.expr("count_if(label = 1) AS ones"),
            F.expr("count_if(label = 0) AS zeros"),
            F.expr("max(if(label = 1, samples, 0)) AS all_ones"),
            F.expr("max(if(label = 0, samples, 0)) AS all_zeros"),
        )
        .selectExpr(
            "*",
            f"sum(ones) {running_window} AS tp",
            f"sum(zeros) {running_window} AS fp",
            f"max(all_ones) {full_window} AS positives",
            f"max(all_zeros) {full_window} AS negatives",
        )
        .selectExpr(
            "*",
            f"sum(zeros * (tp - ones / 2)) {full_window} / {SKETCH_QUANTILES**2} AS auc",
        )
        .where("positives > 0 AND negatives > 0")
    )
    step = SKETCH_QUANTILES // 100
    fpr_pcts_sql = (
        f"filter(sequence(0, 100), pct -> pct * {step} BETWEEN fp - zeros AND fp)"
    )
    interpolated_tp = (
        f"tp - ones * coalesce(try_divide(fp - fpr_pct * {step}, zeros), 0)"
    )
    return (
        segments.selectExpr("*", f"explode({fpr_pcts_sql}) AS fpr_pct")
        .groupBy(*by, "fpr_pct", "positives", "negatives")
        .agg(
            F.expr(f"max({interpolated_tp}) / {SKETCH_QUANTILES} AS tpr"),
            F.expr("max(auc) AS auc"),
        )
    )
