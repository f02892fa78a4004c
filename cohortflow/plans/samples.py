"""Read, write and split labelled sparse samples."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cohortflow.operators import sampling
from cohortflow.schemas import FEATURE_WIDTH
from cohortflow.sources import exports, svmlight
from cohortflow.sources.delimited import read_delimited
from cohortflow.sources.tables import load_table, repartition_small_scan
from cohortflow.workspace import materialize, get_run_folder, run_concurrently


def _load_svmlight_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(load_table(spark, data_dir, "svmlight_lines"))


def well_formed_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the sample table, skipping malformed lines."""
    return svmlight.parse_svmlight(_load_svmlight_lines(spark, data_dir)).accepted


def _load_valid_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid lines, keeping their original text to avoid losing precision."""
    lines = _load_svmlight_lines(spark, data_dir).selectExpr(
        "*", "line_text AS source_text"
    )
    return svmlight.parse_svmlight(lines).accepted.selectExpr(
        "patient_id",
        "data_split",
        "label",
        r"translate(source_text, '\r\n', '  ') AS line_text",
    )


def _load_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    train_df = well_formed_samples(spark, data_dir).where("data_split = 'train'")
    return materialize(train_df.select("patient_id", "label"))


def read_svmlight(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    num_features: int = FEATURE_WIDTH,
) -> DataFrame:
    """Parse SVMLight lines into labelled sparse vectors and quarantine malformed lines."""
    result = svmlight.parse_svmlight(
        _load_svmlight_lines(spark, data_dir), num_features
    )
    return result.quarantine(output or get_run_folder(spark, "sample_quarantine"))


def format_svmlight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format samples as canonical lines: ascending indices, single spaces and six decimals."""
    return svmlight.to_lines(well_formed_samples(spark, data_dir)).drop("label")


def write_svmlight(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write canonical lines per split, with and without ids, and read back those with ids."""
    output = output or get_run_folder(spark, "samples")
    lines = materialize(format_svmlight(spark, data_dir))
    write = partial(svmlight.write_svmlight, lines, by=["data_split"])
    run_concurrently(
        spark,
        [
            partial(write, f"{output}/with_ids", with_ids=True),
            partial(write, f"{output}/without_ids"),
        ],
    )
    text_df = read_delimited(
        spark, f"{output}/with_ids", "line_text string, data_split string"
    )
    return text_df.selectExpr(
        "bigint(substring_index(line_text, ' ', 1)) AS patient_id",
        "data_split",
        "line_text",
    )


def train_test_split(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Reassign all samples to a deterministic 80/20 split and write both sets as text."""
    split_df = sampling.train_test_split(
        materialize(_load_valid_lines(spark, data_dir))
    )
    exports.write_train_and_test(
        split_df, output or get_run_folder(spark, "split"), with_ids=True
    )
    return split_df.selectExpr("patient_id", "label", "data_split AS assigned")


def bag_samples(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    members: int = sampling.ENSEMBLE_SIZE,
    ratio: float = sampling.BAG_RATIO,
) -> DataFrame:
    """Assign training samples to ensemble members and write each bag as text."""
    train_df = _load_valid_lines(spark, data_dir).where("data_split = 'train'")
    bagged = sampling.bag_samples(train_df, members, ratio)
    line_expr = "concat_ws(' ', patient_id, line_text)"
    exports.write_bags(bagged, output or get_run_folder(spark, "bags"), line_expr)
    return bagged.select("patient_id", "label", "model_ids")


def kfold_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number training samples in patient order and assign them to contiguous folds."""
    return sampling.kfold_assign(_load_training_labels(spark, data_dir))


def shuffle_split_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw five independent holdout sets, each exactly a fifth of the training samples."""
    return sampling.shuffle_split_assign(_load_training_labels(spark, data_dir))
