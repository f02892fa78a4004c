"""Corpus-level token counts and per-document sums of token values from a lookup table.

A *tokenizer* maps an array of texts to a flat array of tokens and the text index of each token.
"""

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.llm.batches import Columns, flat_map_rows
from cohortflow.llm.frames import materialise, text_digest, sanitise_text
from cohortflow.llm.text import to_utf8_bytes
from cohortflow.operators.joins import salted_join

MAX_COMMON_TOKENS = 1 << 22
MAX_COMMON_BYTES = 32
COUNT_BATCH_BYTES = 1 << 22
SUM_BATCH_BYTES = 1 << 20
# Fraction of texts sampled to detect hot join keys.
PROBED_TEXTS = 0.02

Tokenizer = Callable[[pa.Array], tuple[pa.Array, np.ndarray]]


def count_tokens(
    documents: DataFrame, tokenizer: Tokenizer, token_type: str
) -> DataFrame:
    """Return a materialised DataFrame of ``token, count`` over all texts."""

    def count_batch(texts: pa.Array) -> Columns:
        tokens = tokenizer(texts)[0]
        # For integer tokens, sort-based counting is faster than hash-based counting.
        if pa.types.is_integer(tokens.type):
            return dict(
                zip(
                    ("token", "count"), np.unique(tokens.to_numpy(), return_counts=True)
                )
            )
        return dict(zip(("token", "count"), pc.value_counts(tokens).flatten()))

    schema = f"token {token_type}, count long"
    partial_counts = flat_map_rows(
        documents.select(sanitise_text()), count_batch, schema, COUNT_BATCH_BYTES
    )
    return materialise(
        partial_counts.groupBy("token").agg(F.sum("count").alias("count"))
    )


def _collect_common_tokens(token_table: DataFrame, max_common: int) -> pa.Table:
    """Collect short tokens with relative frequency above ``1 / max_common`` (at most that many rows)."""
    total_count = token_table.agg(F.sum("count")).first()[0] or 0
    is_short = F.octet_length(F.col("token").cast("string")) <= MAX_COMMON_BYTES
    return token_table.where(
        (F.col("count") > total_count / max_common) & is_short
    ).toArrow()


def sum_token_values(
    documents: DataFrame,
    tokenizer: Tokenizer,
    token_table: DataFrame,
    defaults: dict[str, float],
    max_common: int = MAX_COMMON_TOKENS,
) -> DataFrame:
    """Return ``digest``, ``n_tokens`` and the sum of each value column over each text's tokens.

    ``token_table`` has ``token``, ``count`` and the value columns named in ``defaults``; missing
    tokens use the defaults. The table can be any size. Its most frequent tokens (fewer than
    ``max_common``) are sent to every task and summed map-side. Only the remaining tokens go through
    a shuffle join, once per text. A long or unknown token can still be a hot key, so the join is
    salted. Neither the split nor the salting affects the sums.
    """
    common_tokens = _collect_common_tokens(token_table, max_common)
    common_index = pd.Index(common_tokens["token"].to_numpy())
    # Tokens missing from the index get position -1, which selects the appended zero.
    common_values = {
        name: np.append(common_tokens[name].to_numpy(), 0.0) for name in defaults
    }

    def pre_aggregate(texts: pa.Array, digests: pa.Array) -> Columns:
        tokens, text_indices = tokenizer(texts)
        tokens = tokens.dictionary_encode()
        unique_tokens = tokens.dictionary
        token_ids = tokens.indices.to_numpy()
        positions = common_index.get_indexer(
            unique_tokens.to_numpy(zero_copy_only=False)
        )[token_ids]
        misses = np.flatnonzero(positions < 0)
        rare_pairs, rare_counts = np.unique(
            (text_indices[misses] << 32) | token_ids[misses], return_counts=True
        )
        # Each text's partial-sum row gets a dummy join key; times = 0 cancels any accidental match.
        dummy_keys = pa.array(to_utf8_bytes(digests)[0].view(np.int64)[::2]).cast(
            unique_tokens.type
        )
        partial_sums = {
            "copies": np.ones(len(texts), np.int64),
            "n_tokens": np.bincount(text_indices, minlength=len(texts)),
            **{
                n: np.bincount(text_indices, v[positions], len(texts))
                for n, v in common_values.items()
            },
        }
        return {
            "digest": pa.concat_arrays([digests, digests.take(rare_pairs >> 32)]),
            "token": pa.concat_arrays(
                [dummy_keys, unique_tokens.take(rare_pairs & 0xFFFFFFFF)]
            ),
            "times": np.pad(rare_counts, (len(texts), 0)),
            **{
                name: np.pad(sums, (0, len(rare_pairs)))
                for name, sums in partial_sums.items()
            },
        }

    token_type = token_table.schema["token"].dataType.simpleString()
    schema = (
        f"digest binary, token {token_type}, times long, copies long, n_tokens long"
    )
    schema += "".join(f", {name} double" for name in defaults)
    partials, probe = (
        flat_map_rows(
            df.select(sanitise_text(), text_digest()),
            pre_aggregate,
            schema,
            SUM_BATCH_BYTES,
        )
        for df in (documents, documents.sample(PROBED_TEXTS, seed=0))
    )
    lookup = token_table.select(
        "token", *(F.col(name).alias(f"each_{name}") for name in defaults)
    )
    sum_exprs = [
        F.sum(F.col(name) + F.col("times") * F.coalesce(f"each_{name}", F.lit(default)))
        for name, default in defaults.items()
    ]
    return (
        salted_join(partials, lookup, ["token"], "left", probe=probe)
        .groupBy("digest")
        .agg(
            F.expr("sum(n_tokens) DIV sum(copies) AS n_tokens"),
            *(
                (total / F.sum("copies")).alias(name)
                for name, total in zip(defaults, sum_exprs)
            ),
        )
    )
