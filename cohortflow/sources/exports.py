"""Writers for output formats shared by several jobs and consumed by downstream tools."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.operators.sampling import explode_bags
from cohortflow.sources.delimited import write_delimited
from cohortflow.sources.svmlight import SampleFolder, write_sample_folders
from cohortflow.sources.tables import write_folder
from cohortflow.workspace import run_concurrently


def _write_stage(
    df: DataFrame, path: str, num_sort_keys: int, ordered: bool, gzip: bool
) -> None:
    sort_cols = df.columns[:num_sort_keys] if ordered else ()
    write_delimited(df, path, header=True, order_by=sort_cols, gzip=gzip)


def write_index_dates(
    index: DataFrame, path: str, *, ordered: bool = True, gzip: bool = False
) -> None:
    """Write ``patient_id,index_date``, by patient if ``ordered``."""
    _write_stage(index.select("patient_id", "index_date"), path, 1, ordered, gzip)


def write_windowed_events(
    windowed: DataFrame, path: str, *, ordered: bool = True, gzip: bool = False
) -> None:
    """Write ``patient_id,event_id,value``, by patient and code if ``ordered``."""
    events = windowed.selectExpr("patient_id", "event_id", "event_value AS value")
    _write_stage(events, path, 2, ordered, gzip)


def write_typed_features(
    features: DataFrame, path: str, *, ordered: bool = True, gzip: bool = False
) -> None:
    """Write ``patient_id,feature_id,feature_value``, by patient and feature if ``ordered``."""
    feature_values = features.selectExpr(
        "patient_id", "idx AS feature_id", "feature_value"
    )
    _write_stage(feature_values, path, 2, ordered, gzip)


def write_vocabulary(vocabulary: DataFrame, path: str) -> None:
    """Write ``idx code`` lines sorted by ``idx``. Codes containing spaces are quoted."""
    write_delimited(
        vocabulary.select("idx", "event_id"), path, sep=" ", order_by=["idx"]
    )


def get_split_folders(output: str, *, with_ids: bool = False) -> list[SampleFolder]:
    """Return the ``training`` and ``testing`` output folders, one per ``data_split``."""
    return [
        SampleFolder(f"{output}/{split}ing", with_ids, split)
        for split in ("train", "test")
    ]


def write_train_and_test(
    lines: DataFrame, output: str, *, with_ids: bool = False
) -> None:
    """Write sample lines to the folders returned by :func:`get_split_folders` for ``output``."""
    write_sample_folders(lines, get_split_folders(output, with_ids=with_ids))


def write_bags(bagged: DataFrame, path: str, content: str = "patient_id") -> None:
    """Write each bagged sample's ``content`` as a text line, partitioned by ``model_id``."""
    lines = explode_bags(bagged).selectExpr("model_id", f"string({content})")
    write_folder(lines, path, "text", by=["model_id"])


def write_roc(curve: DataFrame, output: str) -> None:
    """Write the ROC points to ``roc_curve`` and the AUC to ``roc_auc``, as CSV with headers."""
    points = curve.drop("auc")
    auc = curve.where("point_no = 0").select("auc")
    write_csv = partial(write_delimited, header=True)
    run_concurrently(
        curve.sparkSession,
        [
            partial(write_csv, points, f"{output}/roc_curve", order_by=["point_no"]),
            partial(write_csv, auc, f"{output}/roc_auc"),
        ],
    )


def write_predictions(predictions: DataFrame, path: str) -> None:
    """Write an ID column and a prediction column as CSV with a header, sorted by ID.

    Raises ``ValueError`` before writing unless every ID has exactly one prediction.
    """
    id_col, prediction_col = predictions.columns
    invalid_row = (
        predictions.groupBy(id_col)
        .agg(F.expr(f"count(*) = 1 AND count({id_col}, {prediction_col}) = 1 AS sound"))
        .where("NOT sound")
        .first()
    )
    if invalid_row:
        raise ValueError(
            f"{id_col} {invalid_row[id_col]} does not have exactly one prediction"
        )
    write_delimited(predictions, path, header=True, order_by=[id_col])


def write_death_probabilities(scores: DataFrame, path: str) -> None:
    """Write each subject's ``probability`` under the header ``SUBJECT_ID,MORTALITY``."""
    write_predictions(
        scores.selectExpr("subject_id AS SUBJECT_ID", "probability AS MORTALITY"), path
    )
