"""Events and mortality records bucketed by patient for efficient lookups of a few patients."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cohortflow.sources.stored import BatchLog
from cohortflow.workspace import materialize, run_concurrently

FIELDS = {
    "events": ["patient_id", "event_id", "event_date", "event_value"],
    "mortality": ["patient_id", "death_date"],
}


class PatientStore:
    """An append-only event log of numbered batches, each hash-bucketed by ``patient_id``.

    Labels, index dates and raw features depend only on a single patient's rows. Computing them
    from :meth:`records_of` scales with the number of requested patients rather than the log size.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._log = BatchLog(spark, path, bucket_by="patient_id")

    def append(self, batch_id: int, events: DataFrame, deaths: DataFrame) -> None:
        """Append rows with a non-null ``patient_id``, unless the batch is already committed."""
        if batch_id > self._log.next_batch():
            raise ValueError(
                f"batch {self._log.next_batch()} must be stored before batch {batch_id}"
            )
        tables = {
            feed: df.where("patient_id IS NOT NULL").select(FIELDS[feed])
            for feed, df in zip(FIELDS, (events, deaths))
        }
        self._log.commit(batch_id, **tables)
        self._log.merge_recent()

    def records_of(self, patients: DataFrame) -> list[DataFrame]:
        """Fetch the events and mortality records for a DataFrame of distinct patient IDs."""

        def fetch(feed: str) -> DataFrame:
            return materialize(
                self._log.lookup(feed, patients.select("patient_id")).drop("batch")
            )

        return run_concurrently(
            patients.sparkSession, [partial(fetch, feed) for feed in FIELDS]
        )

    def describe(self) -> DataFrame:
        """Count the stored ``rows`` per ``feed`` and ``batch``."""
        events, deaths = (
            self._log.read(f).selectExpr(f"'{f}' AS feed", "batch") for f in FIELDS
        )
        return (
            events.union(deaths)
            .groupBy("feed", "batch")
            .count()
            .toDF("feed", "batch", "rows")
        )
