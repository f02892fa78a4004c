"""Detect benchmark items in training documents with size-partitioned MinHash containment search.

The containment of an item in a document is the fraction of the item's distinct shingles that appear
in the document. A short item inside a long document has a very low Jaccard similarity with it, so
no single signature length suits all pairs. As in LSH Ensemble (Zhu et al., 2016), texts are
partitioned by size, and each partition's bounds determine its signature length. A signature is a
bottom-k MinHash: the k smallest hashes of a text's shingles.

- A contained item has at most ``(1 - threshold) * size`` shingles missing from the document. An
  item partition keeps one more hash than that limit at its upper size bound, so the signature
  always includes the smallest shared hash.
- A document signature holding a fraction ``depth`` of its hashes misses all ``s`` shared hashes
  with probability at most ``(1 - depth) ** s``. An item partition's lower size bound determines
  ``s`` and hence the search depth; a document partition's upper size bound converts that depth to a
  signature length.
- Shingles that occur in many items, such as those from a shared instruction, would pair all those
  items with every document containing them. They sort last within an item and are included in its
  signature only if the item could reach the threshold without any of its other shingles.

Only candidate pairs with overlapping signatures are verified against the actual shingles.
Everything runs in the JVM.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.functions.barriers import optimization_barrier
from cohortflow.llm import frames
from cohortflow.operators.joins import lookup_join
from cohortflow.workspace import ScratchScope

WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# Floating-point tolerance for rounding products such as 0.8 * 15 that should be exact integers.
_EPSILON = 1e-9
# A shingle that occurs in more than this many items is treated as common.
ITEM_COUNT_THRESHOLD = 4


@dataclass(frozen=True)
class ContainmentSearch:
    """Leak detection settings: shingle width, containment threshold and per-pair miss rate."""

    shingle_words: int = 5
    threshold: float = 0.8
    miss_rate: float = 1e-6

    def __post_init__(self):
        if not (
            self.shingle_words > 0
            and 0 < self.threshold <= 1
            and 0 < self.miss_rate < 1
        ):
            raise ValueError(f"{self} is out of range")


def _with_shingles(texts: DataFrame, widths: list[int], *, hashed: bool) -> DataFrame:
    """Replace ``text`` with distinct ``shingles`` of each width, optionally hashed, and ``size``."""
    extracted_words = F.regexp_extract_all(F.lower("text"), F.lit(WORD_PATTERN), 0)
    words = F.col("words")

    def build_shingles(width: int) -> Column:
        def build_shingle(start: Column) -> Column:
            shingle = F.concat_ws(
                " ", *(F.get(words, start + offset) for offset in range(width))
            )
            return F.xxhash64(shingle) if hashed else shingle

        start_indices = F.sequence(
            F.lit(0), F.greatest(F.size(words) - width, F.lit(0))
        )
        return F.transform(start_indices, build_shingle)

    all_shingles = reduce(F.concat, map(build_shingles, widths))
    return (
        texts.withColumn("words", optimization_barrier(extracted_words))
        .where(F.size(words) > 0)
        .withColumn("shingles", optimization_barrier(F.array_distinct(all_shingles)))
        .withColumn("size", F.size("shingles"))
        .drop("text", "words")
    )


def _size_partition_upper_bound() -> Column:
    """Return the upper bound of a text's size partition: ``size`` rounded up to a power of two."""
    return F.pow(2, F.ceil(F.log2("size") - _EPSILON))


def _index_items(benchmark: DataFrame, search: ContainmentSearch) -> DataFrame:
    """Materialise the benchmark items with their shingles, signatures and search depths."""
    texts = benchmark.select("item_id", frames.sanitise_text().alias("text")).distinct()
    shingled = _with_shingles(texts, [search.shingle_words], hashed=False)
    items = frames.materialise(
        shingled.withColumn("item", F.monotonically_increasing_id())
    )
    hashes = items.select(
        "item", F.explode(F.transform("shingles", lambda s: F.xxhash64(s)))
    )
    common_hashes = frames.materialise(
        hashes.groupBy("col").count().where(f"count > {ITEM_COUNT_THRESHOLD}")
    )
    sorted_hashes = (
        lookup_join(hashes, common_hashes, "col", "left")
        .groupBy("item")
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "col")))["col"].alias(
                "hashes"
            ),
            F.count("count").alias("n_common"),
        )
    )

    def min_signature_length(size: Column) -> Column:
        return F.floor((1 - search.threshold) * size + _EPSILON) + 1

    size, n_common = F.col("size"), F.col("n_common")
    signature_length = F.greatest(
        F.least(min_signature_length(_size_partition_upper_bound()), size - n_common),
        min_signature_length(size),
    )
    min_overlap = (
        F.ceil(
            search.threshold * (F.floor(_size_partition_upper_bound() / 2) + 1)
            - _EPSILON
        )
        - n_common
    )
    depth = F.when(
        min_overlap > 0, 1 - F.pow(search.miss_rate, 1 / min_overlap)
    ).otherwise(1.0)
    return frames.materialise(
        items.join(sorted_hashes, "item").select(
            "item",
            "item_id",
            "shingles",
            size.alias("n_shingles"),
            F.slice("hashes", 1, signature_length.cast("int")).alias("signature"),
            depth.alias("depth"),
        )
    )


def _shingle_widths(items: DataFrame, search: ContainmentSearch) -> list[int]:
    """Return the configured shingle width and any smaller widths used by short items."""
    item_widths = (
        items.select(F.size(F.split(F.col("shingles")[0], " "))).distinct().collect()
    )
    return sorted({search.shingle_words, *(width for (width,) in item_widths)})


def _find_candidate_pairs(
    texts: DataFrame, items: DataFrame, widths: list[int], search: ContainmentSearch
) -> DataFrame:
    """Return the ``digest, item`` pairs whose signatures overlap within the item's search depth."""
    max_depth = items.agg(F.max("depth")).first()[0] or 0.0
    signature_length = F.ceil(max_depth * F.col("largest")).cast("int")
    signature = F.slice(F.sort_array("shingles"), 1, signature_length)
    signatures = (
        _with_shingles(texts, widths, hashed=True)
        .withColumn("largest", _size_partition_upper_bound())
        .select(
            "digest", "size", "largest", F.posexplode(signature).alias("rank", "hash")
        )
    )
    inverted_index = items.select(
        "item", "n_shingles", "depth", F.explode("signature").alias("hash")
    )
    return (
        lookup_join(signatures, inverted_index, "hash")
        .where(F.col("rank") < F.col("depth") * F.col("largest"))
        .where(F.col("size") / F.col("n_shingles") >= search.threshold)
        .select("digest", "item")
        .distinct()
    )


def _count_shared_shingles(
    texts: DataFrame, items: DataFrame, pairs: DataFrame, widths: list[int]
) -> DataFrame:
    """Count exact shingle matches for each ``digest, item`` pair, omitting pairs with none.

    The cost is linear in the length of each candidate text, counted once, plus each pair's item.
    """
    candidate_texts = lookup_join(
        texts, pairs.select("digest").distinct(), "digest", "left_semi"
    )
    shingled = _with_shingles(candidate_texts.distinct(), widths, hashed=False)
    text_shingles = shingled.select("digest", F.explode("shingles").alias("shingle"))
    benchmark_shingles = items.select(F.explode("shingles").alias("shingle"))
    benchmark_hashes = frames.materialise(
        benchmark_shingles.select(F.xxhash64("shingle").alias("hash")).distinct()
    )
    matched_shingles = lookup_join(
        text_shingles.withColumn("hash", F.xxhash64("shingle")),
        benchmark_hashes,
        "hash",
        "semi",
    )
    item_shingles = items.select(
        "item", "item_id", "n_shingles", F.explode("shingles").alias("shingle")
    )
    return (
        lookup_join(pairs, item_shingles, "item")
        .hint("merge")
        .join(matched_shingles, ["digest", "shingle"], "semi")
        .groupBy("digest", "item", "item_id", "n_shingles")
        .agg(F.count("*").alias("n_shared"))
        .withColumn("containment", F.col("n_shared") / F.col("n_shingles"))
    )


def _select_texts(documents: DataFrame) -> DataFrame:
    return documents.select(frames.text_digest(), frames.sanitise_text().alias("text"))


def _find_text_leaks(
    texts: DataFrame, items: DataFrame, search: ContainmentSearch
) -> DataFrame:
    widths = _shingle_widths(items, search)
    candidates = frames.materialise(_find_candidate_pairs(texts, items, widths, search))
    overlaps = _count_shared_shingles(texts, items, candidates, widths)
    return frames.materialise(overlaps.where(F.col("containment") >= search.threshold))


def _find_residual_leaks(
    documents: DataFrame,
    earlier: DataFrame,
    items: DataFrame,
    search: ContainmentSearch,
) -> DataFrame:
    """Find edited texts that still share a shingle with an item their earlier version contained."""
    old_digests, new_digests = (
        df.select("doc_id", frames.text_digest()) for df in (earlier, documents)
    )
    versions = old_digests.distinct().join(
        new_digests.toDF("doc_id", "now").distinct(), "doc_id"
    )
    changes = frames.materialise(
        versions.where("digest != now").select("digest", "now").distinct()
    )
    old_texts = lookup_join(
        _select_texts(earlier), changes.select("digest").distinct(), "digest", "semi"
    )
    pairs = (
        _find_text_leaks(old_texts, items, search)
        .join(changes, "digest")
        .selectExpr("now AS digest", "item")
    )
    widths = _shingle_widths(items, search)
    return _count_shared_shingles(
        _select_texts(documents), items, frames.materialise(pairs.distinct()), widths
    )


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    search: ContainmentSearch = ContainmentSearch(),
) -> DataFrame:
    """Return ``doc_id, item_id, n_shingles, n_shared, containment`` for each item in a document.

    Words are lower-cased runs of letters and digits, so matching ignores case, punctuation and
    spacing. An item shorter than the shingle width forms a single shingle and matches any document
    containing its words consecutively. Null texts and texts without words never match, and the
    containment threshold is inclusive. Items are deduplicated, but duplicate documents each produce
    their own rows; null ids are preserved. Texts are searched in full regardless of length. Other
    columns are ignored, and empty input gives no rows.
    """
    with ScratchScope(documents.sparkSession) as scratch:
        leaks = scratch.keep(
            _find_text_leaks(
                _select_texts(documents), _index_items(benchmark, search), search
            )
        )
    doc_digests = documents.select("doc_id", frames.text_digest())
    return lookup_join(doc_digests, leaks, "digest").drop("digest", "item")


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    search: ContainmentSearch = ContainmentSearch(),
    *,
    earlier: DataFrame | None = None,
) -> DataFrame:
    """Drop the rows in which :func:`find_leaks` detects a leak, leaving all columns unchanged.

    Editing a text can push a leaked item's containment below the threshold. If ``earlier`` provides
    the previous texts by ``doc_id``, a row is also dropped when its previous version contained an
    item and its current text still shares any shingle with that item.
    """
    with ScratchScope(documents.sparkSession) as scratch:
        items = _index_items(benchmark, search)
        leaks = _find_text_leaks(_select_texts(documents), items, search)
        if earlier is not None:
            leaks = leaks.unionByName(
                _find_residual_leaks(documents, earlier, items, search)
            )
        contaminated_digests = scratch.keep(
            frames.materialise(leaks.select("digest").distinct())
        )
    with_digest = frames.add_working_columns(documents, digest=frames.text_digest())
    return frames.restore_columns(
        lookup_join(with_digest, contaminated_digests, "digest", "left_anti"), documents
    )
