"""Unigram model with add-one (Laplace) smoothing, used as a baseline for language model scores."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.llm.frames import materialise
from cohortflow.llm.text import split_words
from cohortflow.llm.tokens import MAX_COMMON_TOKENS, count_tokens, sum_token_values

# Words are never empty, so this sentinel cannot collide with one.
END_TOKEN = ""


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    words, text_indices = split_words(pc.ascii_lower(texts))
    end_tokens = pa.repeat(pa.scalar(END_TOKEN, words.type), len(texts))
    return pa.concat_arrays([words, end_tokens]), np.concatenate(
        [text_indices, np.arange(len(texts))]
    )


@dataclass(frozen=True)
class UnigramModel:
    """Per-token training counts, the total token count and the vocabulary size."""

    counts: DataFrame
    total: int
    distinct: int


def fit_unigram_model(documents: DataFrame) -> UnigramModel:
    """Fit the model by counting ASCII-lowercased words, plus one end token per text."""
    counts = count_tokens(documents, _tokenize, "string")
    total_count, vocabulary_size = counts.agg(F.sum("count"), F.count("*")).first()
    return UnigramModel(counts, total_count or 0, vocabulary_size)


def unigram_scores(
    documents: DataFrame, model: UnigramModel, *, max_common: int = MAX_COMMON_TOKENS
) -> DataFrame:
    """Return ``n_tokens``, ``n_known`` and the log10 probability ``base_score`` by text ``digest``.

    A token's probability is ``(count + 1) / (total + distinct + 1)``. ``n_known`` counts the tokens
    seen in training. A null or empty text contains only the end token.
    """
    oov_log_prob = -math.log10(model.total + model.distinct + 1)
    token_table = model.counts.withColumns(
        {
            "n_known": F.lit(1.0),
            "base_score": F.log10(F.col("count") + 1) + oov_log_prob,
        }
    )
    defaults = {"n_known": 0.0, "base_score": oov_log_prob}
    scores = sum_token_values(documents, _tokenize, token_table, defaults, max_common)
    return materialise(scores.withColumn("n_known", F.round("n_known").cast("long")))
