"""Graph algorithms that traverse paths of any length in a logarithmic number of joins.

Each iteration is written to the shared checkpoint directory, which truncates the query plan
and limits recomputation after an executor loss to one iteration.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from shoplake.operators.joins import lookup
from shoplake.scratch import ScratchFolder


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return one row per `node` in the edge list (`a`, `b`), with its `component` label.

    Each iteration maps every node to the lowest-hashed of itself and its neighbours, using a new
    seed, applies one pointer-jumping step, and continues on the contracted graph. The graph shrinks
    by a constant factor on average, whatever its shape, and finished components drop out. This is
    randomised contraction (Bögeholz, Brand and Todor, 2020).

    Nodes with no edge to another node are excluded.
    """
    scratch = ScratchFolder(edges_df.sparkSession, "components").remove_at_exit()
    edges_df, edge_count = scratch.store_measured(
        _normalize_edges(edges_df), count("*")
    )
    mappings: list[DataFrame] = []
    while edge_count:
        mapping_df = scratch.store(
            _assign_component_labels(edges_df, seed=len(mappings))
        )
        mappings.append(mapping_df)
        contracted_df = _normalize_edges(
            _relabel(_relabel(edges_df, "a", mapping_df), "b", mapping_df)
        )
        edges_df, edge_count = scratch.store_measured(contracted_df, count("*"))
    labels_df = mappings.pop() if mappings else edges_df.toDF("node", "component")
    for mapping_df in reversed(mappings):
        labels_df = _relabel(mapping_df, "component", labels_df)
    return labels_df


def _normalize_edges(edges_df: DataFrame) -> DataFrame:
    ordered_df = edges_df.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return ordered_df.filter("a != b").distinct()


def _assign_component_labels(edges_df: DataFrame, seed: int) -> DataFrame:
    def build_sort_key(node_col: str) -> Column:
        return struct(
            xxhash64(lit(str(seed)), node_col).alias("rank"),
            col(node_col).alias("node"),
        )

    labels_df = (
        edges_df.withColumn("choice", least(build_sort_key("a"), build_sort_key("b")))
        .withColumn("node", explode(array("a", "b")))
        .groupBy("node")
        .agg(F.min("choice")["node"].alias("component"))
    )
    return _relabel(labels_df, "component", labels_df)


def _relabel(df: DataFrame, column: str, labels_df: DataFrame) -> DataFrame:
    """Replace the nodes in `column` with their labels, leaving unlabelled nodes unchanged."""
    joined_df = lookup(df, labels_df.toDF(column, "_label"), [column])
    return joined_df.withColumn(column, coalesce("_label", column)).drop("_label")


def root_paths(nodes_df: DataFrame, separator: str) -> DataFrame:
    """Resolve each `node` to its root via `parent` links, concatenating each `label` on the path.

    Returns `node` and `status`, plus `root`, `depth` and `path` when the status is `ok`. The other
    statuses are `orphan` (an ancestor is missing) and `cycle` (the parent links loop).

    Uses pointer jumping: each iteration extends every unresolved path with the path of its topmost
    ancestor, doubling its length. Finite paths have consecutive lengths, so once an iteration
    resolves none, the remaining paths are cycles.
    """
    scratch = ScratchFolder(nodes_df.sparkSession, "root-paths").remove_at_exit()
    is_root = col("parent").isNull()
    is_unresolved = col("above").isNotNull()
    paths_df, unresolved_count = scratch.store_measured(
        nodes_df.select(
            "node",
            col("parent").alias("above"),
            when(is_root, col("node")).alias("root"),
            when(is_root, 0).otherwise(1).alias("depth"),
            col("label").alias("path"),
        ),
        count_if(is_unresolved),
    )
    previous_count = None
    while unresolved_count not in (0, previous_count):
        ancestors_df = paths_df.select(
            col("node").alias("above"), struct("*").alias("upper")
        )
        extended_df = lookup(
            paths_df.filter(is_unresolved), ancestors_df, ["above"]
        ).select(
            "node",
            "upper.above",
            "upper.root",
            (col("upper.depth") + col("depth")).alias("depth"),
            concat("upper.path", lit(separator), "path").alias("path"),
        )
        previous_count = unresolved_count
        paths_df, unresolved_count = scratch.store_measured(
            paths_df.filter(~is_unresolved).unionByName(extended_df),
            count_if(is_unresolved),
        )
    has_root = col("root").isNotNull()
    return paths_df.select(
        "node",
        when(has_root, "ok")
        .when(is_unresolved, "cycle")
        .otherwise("orphan")
        .alias("status"),
        "root",
        when(has_root, col("depth")).alias("depth"),
        when(has_root, col("path")).alias("path"),
    )
