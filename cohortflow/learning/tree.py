"""A Gini decision tree trained on sparse samples, with one aggregation per level.

Only non-zero values are read. Every split tests whether a feature lies beyond a threshold, on the
side away from zero, so samples without the feature are never enumerated: their counts are derived
by subtraction from the node total. MLlib's tree converts each sample to a dense vector instead,
which takes a hundred times the work and memory for clinical codes.
"""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from cohortflow.sources.tables import from_records, write_folder

DEPTH = 5
# Values that differ by less than about 0.3% share a bin, and no threshold falls between them.
BINS_PER_DOUBLING = 256

_NODE_SCHEMA = (
    "node int, samples bigint, positives bigint, idx bigint, threshold double"
)


class Node(NamedTuple):
    """A node's training sample counts and, for internal nodes, its split feature and threshold."""

    samples: int
    positives: int
    idx: int | None = None
    threshold: float | None = None


def _build_leaf_sql(nodes: dict[int, Node], node_id: int = 1) -> str:
    """Build a SQL expression that returns a sample's leaf id, starting from ``node_id``."""
    *_, idx, threshold = nodes[node_id]
    if idx is None:
        return str(node_id)
    value = f"get(vals, int(array_position(idxs, {idx}L)) - 1)"
    condition = f"{value} {'>=' if threshold > 0 else '<='} {threshold}D"
    return f"if({condition}, {_build_leaf_sql(nodes, 2 * node_id + 1)}, {_build_leaf_sql(nodes, 2 * node_id)})"


def _find_best_splits(
    samples: DataFrame, nodes: dict[int, Node], leaves: list[int]
) -> list[Row]:
    """Return the highest-gain split for each of ``leaves``, omitting leaves with no gain."""
    totals = ", ".join(
        f"{leaf}, array({nodes[leaf].samples}D, {nodes[leaf].positives}D)"
        for leaf in leaves
    )
    bin_window = "OVER (PARTITION BY node, idx, side ORDER BY bin DESC)"
    candidates = (
        samples.selectExpr(f"{_build_leaf_sql(nodes)} AS node", "label", "idxs", "vals")
        .selectExpr("node", "label", "inline(arrays_zip(idxs, vals)) AS (idx, val)")
        .where(f"val <> 0 AND node IN ({', '.join(map(str, leaves))})")
        .groupBy(
            "node",
            "idx",
            F.expr("sign(val) AS side"),
            F.expr(f"floor(log2(abs(val)) * {BINS_PER_DOUBLING}) AS bin"),
        )
        .agg(
            F.expr("count(*) AS samples"),
            F.expr("sum(label) AS positives"),
            F.expr("min(abs(val)) AS low"),
            F.expr("max(abs(val)) AS high"),
        )
        .selectExpr(
            "node",
            "idx",
            f"side * (low - (low - lead(high, 1, 0D) {bin_window}) / 2) AS threshold",
            f"sum(samples) {bin_window} AS samples",
            f"sum(positives) {bin_window} AS positives",
            f"map({totals})[node] AS total",
        )
    )
    # The decrease in Gini impurity is proportional to the label variance between the two children.
    gain = "pow(positives * total[0] - total[1] * samples, 2), samples * (total[0] - samples)"
    return (
        candidates.withColumn("gain", F.expr(f"try_divide({gain})"))
        .where("gain > 0")
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY node ORDER BY gain DESC, idx, threshold) AS place",
        )
        .where("place = 1")
        .collect()
    )


@dataclass(frozen=True)
class DecisionTree:
    """Nodes keyed by id. The root is 1; node n routes samples beyond its threshold to 2n + 1."""

    nodes: dict[int, Node]

    @classmethod
    def fit(cls, train_df: DataFrame, depth: int = DEPTH) -> "DecisionTree":
        """Grow a tree level by level. Pure nodes and nodes with no gain remain leaves."""
        nodes = {
            1: Node(*train_df.selectExpr("count(*)", "count_if(label = 1)").first())
        }
        for level in range(depth):
            impure_leaves = [
                node_id
                for node_id, node in nodes.items()
                if node_id >= 2**level and 0 < node.positives < node.samples
            ]
            for split in (
                _find_best_splits(train_df, nodes, impure_leaves)
                if impure_leaves
                else ()
            ):
                samples, positives, *_ = nodes[split.node]
                nodes[split.node] = Node(samples, positives, split.idx, split.threshold)
                nodes[2 * split.node] = Node(
                    samples - split.samples, positives - split.positives
                )
                nodes[2 * split.node + 1] = Node(split.samples, split.positives)
        return cls(nodes)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "DecisionTree":
        """Load a saved tree."""
        rows = spark.read.schema(_NODE_SCHEMA).parquet(path).collect()
        if not rows:
            raise FileNotFoundError(f"{path} holds no saved tree")
        return cls({node_id: Node(*fields) for node_id, *fields in rows})

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the nodes as a table to ``path``, overwriting any existing tree."""
        records = [(node_id, *node) for node_id, node in self.nodes.items()]
        write_folder(from_records(spark, records, _NODE_SCHEMA).coalesce(1), path)

    def predict(self, samples: DataFrame) -> DataFrame:
        """Return each sample's ``leaf`` and that leaf's majority training label (0 on a tie)."""
        node_predictions = ", ".join(
            f"{node_id}, {int(2 * node.positives > node.samples)}"
            for node_id, node in self.nodes.items()
        )
        return samples.selectExpr(
            "* EXCEPT (idxs, vals)",
            f"{_build_leaf_sql(self.nodes)} AS leaf",
            f"map({node_predictions})[leaf] AS prediction",
        )
