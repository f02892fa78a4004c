"""Content fingerprints that are independent of row order, data layout and file timestamps."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def content_fingerprint(*columns: str) -> Column:
    """Aggregate rows into a checksum that changes if any row is added, removed or modified."""
    hash_sum = F.sum(F.xxhash64(*columns).cast("decimal(20, 0)"))
    return F.concat_ws(":", F.count("*"), hash_sum).alias("fingerprint")
