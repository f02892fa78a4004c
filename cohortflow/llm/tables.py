"""Schemas and loading for the Parquet corpus tables, and the tokenizer model location."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "embeddings": "vec_id long, embedding array<float>, label int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
    "conversations": "conv_id long, turn long, role string, text string",
}


def load_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, expected to include the columns in ``TABLE_SCHEMAS``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_sentencepiece_model_path(folder: str | None = None) -> str:
    """Return the SentencePiece model URI in a local ``folder`` (default: ``$TOKENIZER_DIR``)."""
    folder = folder or os.environ[TOKENIZER_DIR_ENV_VAR]
    return f"file:{Path(folder, SENTENCEPIECE_MODEL_FILE).absolute()}"
