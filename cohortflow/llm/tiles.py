"""Batched vector search, split into tiles to bound memory use.

*Queries* (``visitor`` in the schema) are compared only with the *items* in the same ``cell``. A
cell's queries are partitioned into *blocks* that fit in memory and its items into *lanes*, so a
skewed cell is spread over many tasks. A *tile* holds one block in memory, streams one lane, and
returns only the top items per query. Query-item pairs are never materialised as rows.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import chain, groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortflow.llm.batches import Columns, to_record_batch
from cohortflow.llm.frames import shuffle_partitions, materialise
from cohortflow.operators.joins import lookup_join

# Target number of ``vector`` elements per query block and per streamed item chunk.
BLOCK_VALUES = 1 << 21
CHUNK_VALUES = 1 << 18
# Chunks start small and grow, so that the running top-k can prune most items early.
FIRST_CHUNK_ITEMS = 64
MIN_LANE_ITEMS = 8192
MAX_LANE_ITEMS = 1 << 18
QUERY_BATCH_SIZE = 32
TASKS_PER_PARTITION = 16

TileSearchFn = Callable[[int, pa.StructArray, Iterator[pa.StructArray]], Columns]


class TopKAccumulator:
    """Track the ``k`` smallest keys in each of several lists, breaking ties by the smaller id."""

    def __init__(self, n_lists: int, k: int, sentinel_key: float):
        self.keys = np.full((n_lists, k), sentinel_key)
        self.ids = np.zeros((n_lists, k), np.int64)
        self.filled = np.zeros((n_lists, k), bool)

    def offer(self, rows: np.ndarray, keys: np.ndarray, ids: np.ndarray) -> None:
        """Merge candidate keys and their ids into the top-k lists indexed by ``rows``."""
        eligible = keys <= self.keys[rows, -1]
        existing = self.entries(np.unique(rows[eligible]))
        rows, keys, ids = map(
            np.append, existing, (rows[eligible], keys[eligible], ids[eligible])
        )
        order = np.lexsort((ids, keys, rows))
        ranks = np.arange(len(order)) - np.searchsorted(rows[order], rows[order])
        order, ranks = (array[ranks < self.keys.shape[1]] for array in (order, ranks))
        slots = rows[order], ranks
        self.keys[slots], self.ids[slots], self.filled[slots] = (
            keys[order],
            ids[order],
            True,
        )

    def entries(
        self, rows: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the list index, key and id of each entry in the selected lists (default: all)."""
        rows = np.arange(len(self.keys)) if rows is None else rows
        filled = self.filled[rows]
        list_indices = np.repeat(rows, filled.sum(axis=1))
        return list_indices, self.keys[rows][filled], self.ids[rows][filled]


def slice_query_batches(n_queries: int) -> list[slice]:
    """Split a query block into batches whose pairs with an item chunk fit in the CPU cache."""
    return [
        slice(start, start + QUERY_BATCH_SIZE)
        for start in range(0, n_queries, QUERY_BATCH_SIZE)
    ]


def _split_at_tile_boundaries(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        cells = batch["cell"].to_numpy()
        tile_ids = batch["place"].to_numpy()
        boundaries = (
            np.flatnonzero((cells[1:] != cells[:-1]) | (tile_ids[1:] != tile_ids[:-1]))
            + 1
        )
        yield from (
            batch[start:stop] for start, stop in pairwise([0, *boundaries, len(batch)])
        )


def _iter_item_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.StructArray]:
    chunk_size = FIRST_CHUNK_ITEMS
    for batch in batches:
        items = batch["item"].drop_null()
        while len(items):
            chunk_size = min(
                chunk_size, CHUNK_VALUES // max(len(items.field("vector")[0]), 64) + 1
            )
            yield items[:chunk_size]
            items = items[chunk_size:]
            chunk_size = 3 * chunk_size


def _build_tile_grid(
    items: DataFrame, queries: DataFrame, block_values: int
) -> DataFrame:
    """Materialise the number of ``blocks`` and ``lanes`` per cell with both items and queries."""
    items_per_task = items.count() // shuffle_partitions(items.sparkSession)
    items_per_lane = min(max(items_per_task, MIN_LANE_ITEMS), MAX_LANE_ITEMS)
    lane_counts = items.groupBy("cell").agg(
        F.expr(f"ceil(count(*) / {items_per_lane}) AS lanes")
    )
    block_count = F.expr(
        f"ceil(sum(greatest(size(vector), 64)) / {block_values}) AS blocks"
    )
    return materialise(
        queries.groupBy("cell").agg(block_count).join(lane_counts, "cell")
    )


def search_in_tiles(
    items: DataFrame,
    queries: DataFrame,
    search_fn: TileSearchFn,
    schema: str,
    block_values: int,
) -> DataFrame:
    """Call ``search_fn(cell, queries, item_chunks)`` on tiles that cover each pair exactly once.

    Both inputs need ``cell`` and ``vector`` columns and are scanned twice. Items are identified by
    ``vec_id`` and queries by ``visitor``. All vectors in a cell must have the same dimension.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    grid = _build_tile_grid(items, queries, block_values)
    n_tiles = grid.selectExpr("coalesce(sum(blocks * lanes), 1)").first()[0]
    n_tasks = min(n_tiles, TASKS_PER_PARTITION * shuffle_partitions(items.sparkSession))

    def assign_tiles(
        df: DataFrame, struct_col: str, block_sql: str, lane_sql: str
    ) -> DataFrame:
        packed = df.select("cell", F.struct(*df.drop("cell").columns).alias(struct_col))
        return (
            lookup_join(packed, grid, "cell")
            .selectExpr("*", f"{block_sql} AS block", f"{lane_sql} AS lane")
            .withColumn("place", F.expr("block * lanes + lane"))
            .withColumn(
                "task", F.expr(f"pmod(cell, {n_tasks}) * blocks * lanes + place")
            )
            .withColumn("task", F.expr(f"int(task % {n_tasks})"))
            .select("task", "cell", "place", struct_col)
        )

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_tile = groupby(
            _split_at_tile_boundaries(batches), lambda b: (b["cell"][0], b["place"][0])
        )
        for (cell, _), tile_batches in by_tile:
            query_block = []
            for batch in tile_batches:
                query_block.append(batch["visitor"].drop_null())
                if batch["visitor"].null_count and sum(map(len, query_block)):
                    # The search consumes all remaining batches of this tile.
                    item_chunks = _iter_item_chunks(chain([batch], tile_batches))
                    results = search_fn(
                        cell.as_py(), pa.concat_arrays(query_block), item_chunks
                    )
                    yield to_record_batch(results, arrow_schema)

    all_blocks = "explode(sequence(0, blocks - 1))"
    all_lanes = "explode(sequence(0, lanes - 1))"
    hashed_block = "pmod(xxhash64(visitor.visitor), blocks)"
    hashed_lane = "pmod(xxhash64(item.vec_id, spark_partition_id()), lanes)"
    return (
        assign_tiles(queries, "visitor", hashed_block, all_lanes)
        .unionByName(
            assign_tiles(items, "item", all_blocks, hashed_lane),
            allowMissingColumns=True,
        )
        .repartitionById(n_tasks, "task")
        .sortWithinPartitions("cell", "place", F.isnull("visitor"))
        .mapInArrow(search_partition, schema)
    )
