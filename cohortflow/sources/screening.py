"""Validation results that separate a reader's input into accepted and rejected rows."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from cohortflow.sources.tables import write_folder


class RejectedInputError(ValueError):
    """Raised when strict validation finds a malformed row."""


class ValidationResult(NamedTuple):
    """Parsed valid rows, and raw invalid rows with their rejection ``reason``."""

    accepted: DataFrame
    rejected: DataFrame

    def quarantine(self, path: str) -> DataFrame:
        """Overwrite ``path`` with the rejected rows as Parquet and return the accepted rows."""
        write_folder(self.rejected, path)
        return self.accepted

    def strict(self) -> DataFrame:
        """Return the accepted rows, or raise ``RejectedInputError`` if any row was rejected."""
        if rejected_row := self.rejected.first():
            raise RejectedInputError(
                f"malformed input, for example {rejected_row.asDict()}"
            )
        return self.accepted
