"""Sparse vectors, represented as parallel arrays of ascending indices and their values."""

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortflow.functions.numbers import six_decimals


def format_svmlight(
    label: Column | str = "label",
    idxs: Column | str = "idxs",
    vals: Column | str = "vals",
) -> Column:
    """Format a sample as space-separated ``label idx:value ...``, with six decimal places."""
    pairs = F.zip_with(
        idxs, vals, lambda idx, value: F.concat_ws(":", idx, six_decimals(value))
    )
    return F.concat_ws(" ", label, pairs)


def to_ml_vector(idxs: Column, vals: Column, size: int) -> Column:
    """Build an MLlib sparse vector, so that any MLlib estimator can be fitted on samples.

    Spark has no SQL constructor for vectors, but its JSON reader accepts their underlying struct
    representation, which avoids serializing rows to Python.
    """
    vector_struct = F.struct(
        F.lit(0).alias("type"),
        F.lit(size).alias("size"),
        idxs.alias("indices"),
        vals.alias("values"),
    )
    vector_json = F.to_json(F.struct(vector_struct.alias("vector")))
    return F.from_json(vector_json, StructType().add("vector", VectorUDT()))["vector"]


def dense_multi_hot(hot_idxs: Column, size: int) -> Column:
    """Expand ascending, distinct indices into a dense multi-hot vector of length ``size``.

    The vector is concatenated from runs of zeros, so the cost per row scales with the count of 1s.
    """
    run_starts = F.array_prepend(hot_idxs, -1)
    run_ends = F.array_append(hot_idxs, size)
    zero, one = F.expr("0Y"), F.expr("array(1Y)")
    runs = F.zip_with(
        run_starts,
        run_ends,
        lambda start, end: F.concat(
            F.array_repeat(zero, (end - start - 1).cast("int")), one
        ),
    )
    return F.slice(F.flatten(runs), 1, size)
