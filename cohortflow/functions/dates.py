"""Date string parsing."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_DATE = r"\A(?!0000)\d{4}-\d{2}-\d{2}\z"


def parse_date(text: Column, *, strict: bool = False) -> Column:
    """Parse a valid date in the exact format ``yyyy-MM-dd``.

    Invalid input returns null, or fails the query if ``strict``. Null input always returns null.
    """
    date = F.when(text.rlike(_ISO_DATE), text.try_cast("date"))
    if not strict:
        return date
    parse_error = F.raise_error(F.concat(F.lit("not a yyyy-MM-dd date: "), text))
    return F.when(text.isNotNull(), F.coalesce(date, parse_error))
