"""Train/test splits, bagging and folds determined by patient ID and seed, not by row order."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.functions.draws import uniform_draw
from cohortflow.operators.ordering import add_row_number

# Default study settings for splitting, bagging and cross-validation.
SEED = 6505
TEST_FRACTION = 0.2
ENSEMBLE_SIZE = 5
BAG_RATIO = 0.4
NUM_FOLDS = 5


def _check_fraction(name: str, fraction: float) -> None:
    if not 0 <= fraction <= 1:
        raise ValueError(f"{name} must lie between 0 and 1, not {fraction}")


def _check_count(name: str, count: int, minimum: int) -> None:
    if count < minimum:
        raise ValueError(f"{name} must be at least {minimum}, not {count}")


def train_test_split(
    rows: DataFrame, test_share: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Set ``data_split`` to ``'test'`` for a random fraction of patients, else to ``'train'``."""
    _check_fraction("test_share", test_share)
    is_test = uniform_draw("split", seed, "patient_id") < test_share
    return rows.withColumn("data_split", F.when(is_test, "test").otherwise("train"))


def bag_samples(
    samples: DataFrame,
    members: int = ENSEMBLE_SIZE,
    ratio: float = BAG_RATIO,
    seed: int = SEED,
) -> DataFrame:
    """Add ``model_ids``, assigning a sample to each ensemble member with probability ``ratio``."""
    _check_count("members", members, 1)
    _check_fraction("ratio", ratio)
    model_ids = F.filter(
        F.expr(f"sequence(0L, {members - 1}L)"),
        lambda model_id: uniform_draw("bag", seed, model_id, "patient_id") < ratio,
    )
    return samples.withColumn("model_ids", model_ids)


def explode_bags(bagged: DataFrame) -> DataFrame:
    """Explode ``model_ids`` into one row per sample and ``model_id``."""
    return bagged.withColumn("model_id", F.explode("model_ids")).drop("model_ids")


def kfold_assign(samples: DataFrame, folds: int = NUM_FOLDS) -> DataFrame:
    """Add ``sample_no`` in ascending ``patient_id`` order and assign contiguous folds.

    If the samples do not divide evenly, the first folds each get one extra sample.
    """
    _check_count("folds", folds, 2)
    fold_size, remainder = divmod(samples.count(), folds)
    fold_sql = f"""
        CASE WHEN sample_no < {remainder * (fold_size + 1)} THEN sample_no DIV {fold_size + 1}
             ELSE (sample_no - {remainder}) DIV {max(fold_size, 1)} END"""
    numbered = add_row_number(samples, "sample_no", ["patient_id"])
    return numbered.withColumn("fold", F.expr(f"int({fold_sql})"))


def shuffle_split_assign(
    samples: DataFrame,
    iterations: int = NUM_FOLDS,
    test_share: float = TEST_FRACTION,
    seed: int = 0,
) -> DataFrame:
    """Replicate samples per ``iteration``, marking exactly ceil(test_share * n) as ``is_test``."""
    _check_count("iterations", iterations, 1)
    _check_fraction("test_share", test_share)
    test_size = math.ceil(Fraction(str(test_share)) * samples.count())
    replicated = samples.selectExpr(
        f"explode(sequence(0, {iterations - 1})) AS iteration", "*"
    ).withColumn("draw", uniform_draw("hold-out", seed, "iteration", "patient_id"))
    ranked = add_row_number(
        replicated, "place", ["draw", "patient_id"], within=["iteration"]
    )
    return ranked.withColumn("is_test", F.expr(f"place < {test_size}")).drop(
        "draw", "place"
    )
