"""Point-in-time patient features and mortality labels for backtesting.

An event is included at a cutoff only if it had both occurred and been loaded by that date, so a
backtest uses only the events that would have been available to a production model.
"""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.operators import features
from cohortflow.operators.cohorts import deduplicate_deaths
from cohortflow.operators.events import filter_usable_events
from cohortflow.operators.sums import bounded_sums
from cohortflow.operators.timeline import GAP_DAYS, WINDOW_DAYS


def values_as_of(
    events: DataFrame,
    deaths: DataFrame,
    feature_map: DataFrame,
    cutoffs: Sequence[datetime.date],
    days_ahead: int = GAP_DAYS,
    window_days: int = WINDOW_DAYS,
) -> DataFrame:
    """Compute the typed ``raw_value`` per ``cutoff``, living patient and ``idx``, with a ``label``.

    The label is 1 if the patient died within ``days_ahead`` days after the cutoff. Patients whose
    death records are all undated are excluded from every cutoff. Events require ``loaded_at``.

    The event log is scanned once for all cutoffs. Each event applies to a contiguous range of
    cutoffs, so events are pre-aggregated per range before being joined to death records and
    exploded per cutoff. This also limits skew: rows per patient are bounded by the numbers of
    features and cutoffs. A large log is shuffled once, by patient, into tasks of bounded size.
    """
    if not cutoffs:
        raise ValueError("a backtest needs at least one cutoff")
    dates = [f"DATE '{cutoff.isoformat()}'" for cutoff in sorted(set(cutoffs))]
    start_expr = " + ".join(f"int({date} < known)" for date in dates)
    stop_expr = " + ".join(
        f"int(datediff({date}, event_date) <= {window_days})" for date in dates
    )
    patient_events = events.where("patient_id IS NOT NULL")
    amounts = (
        features.typed_amounts(filter_usable_events(patient_events), feature_map)
        .where("event_date IS NOT NULL AND loaded_at IS NOT NULL")
        .withColumn("known", F.expr("greatest(event_date, date(loaded_at))"))
        .withColumns({"start": F.expr(start_expr), "stop": F.expr(stop_expr)})
        .where("start < stop")
        .select("patient_id", "idx", "start", "stop", "amount")
    )
    range_sums = bounded_sums(amounts, "amount", ["patient_id"], source=patient_events)
    death_records = deduplicate_deaths(deaths).withColumn("listed", F.lit(True))
    cutoff_expr = f"explode(slice(array({', '.join(dates)}), start + 1, stop - start))"
    label_expr = f"int((datediff(death_date, cutoff) <= {days_ahead}) IS TRUE) AS label"
    return (
        range_sums.join(death_records, "patient_id", "left")
        .withColumn("cutoff", F.expr(cutoff_expr))
        .where("listed IS NULL OR death_date > cutoff")
        .groupBy("cutoff", "patient_id", "idx", F.expr(label_expr))
        .agg(F.sum("amount").alias("raw_value"))
    )
