"""Similarity search within candidate groups of any size, one block pair (cell) at a time.

Each group member is a `family` of equivalent sets, with its shared `shingles`, full set `size` and
row count (`weight`). Candidate groups are keyed by `leader`. Each member also lists its smaller
group keys in `earlier`, so two families that share several groups are compared only once.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from shoplake.llm.arrays import get_offsets
from shoplake.llm.corpus import materialize_join_side
from shoplake.llm.divide_skip import InvertedIndex
from shoplake.llm.expressions import positions
from shoplake.operators.balance import repartition_for_parallelism
from shoplake.operators.graphs import connected_components
from shoplake.operators.joins import lookup
from shoplake.scratch import ScratchFolder

CELL_KEY = ("leader", "low", "high")
LINKS_SCHEMA = "family long, root long, links long"
# Below this many blocks, searching all block pairs is cheaper than the two-pass search.
SKEW_THRESHOLD_BLOCKS = 8


def find_link_components(links: DataFrame) -> DataFrame:
    """Return the connected `component` of each `family` that has a link."""
    edges = links.selectExpr("family AS a", "root AS b")
    return connected_components(edges).toDF("family", "component")


@dataclass(frozen=True)
class CandidateGroupSearch:
    """Links members of a candidate group whose Jaccard similarity meets the threshold `least`.

    Results are the materialized output of `_find_links_in_cell`.
    """

    least: Fraction
    block_shingles: int
    scratch: ScratchFolder

    def all_links(self, candidates: DataFrame) -> DataFrame:
        return self._search(candidates, is_open=lit(True))

    def connecting_links(self, candidates: DataFrame) -> DataFrame:
        """Find enough links to give the same components as `all_links`; counts are not valid."""
        block_counts = candidates.groupBy("leader").agg(
            self._block_count(lit(True)).alias("blocks")
        )
        skewed_groups = materialize_join_side(
            block_counts.filter(col("blocks") >= SKEW_THRESHOLD_BLOCKS)
        )
        if skewed_groups.isEmpty():
            return self.all_links(candidates)
        is_sampled = pmod(F.hash("family"), "blocks") == 0
        sampled_links = self._search(
            lookup(candidates, skewed_groups, ["leader"], "inner"), is_sampled
        )

        labelled_df = self.scratch.store(
            lookup(candidates, find_link_components(sampled_links), ["family"])
        )
        largest_components = (
            labelled_df.groupBy("leader", "component")
            .agg(count("component").alias("members"))
            .groupBy("leader")
            .agg(F.max(struct("members", "component"))["component"].alias("largest"))
        )
        is_outside_largest = coalesce(col("component") != col("largest"), lit(True))
        remaining_links = self._search(
            lookup(labelled_df, materialize_join_side(largest_components), ["leader"]),
            is_outside_largest,
        )
        return sampled_links.unionByName(remaining_links)

    def _search(self, candidates: DataFrame, is_open: Column) -> DataFrame:
        """Compare pairs where at least one member satisfies `is_open`. Open blocks sort first."""
        members = candidates.withColumn("is_open", is_open)
        min_similarity = self.least
        is_open = col("is_open")
        num_open = col("opened")
        num_closed = col("closed")
        block_counts = members.groupBy("leader").agg(
            self._block_count(is_open).alias("opened"),
            self._block_count(~is_open).alias("closed"),
        )
        family_hash = xxhash64("family")
        block = when(is_open, pmod(family_hash, num_open)).otherwise(
            num_open + pmod(family_hash, num_closed)
        )
        replication_factor = when(is_open, num_open + num_closed).otherwise(num_open)
        cells = (
            lookup(members, materialize_join_side(block_counts), ["leader"], "inner")
            .withColumn("block", block)
            .withColumn("other", explode(positions(replication_factor)))
            .withColumns(
                {"low": F.least("block", "other"), "high": greatest("block", "other")}
            )
            .select(
                *CELL_KEY, "block", "family", "size", "weight", "shingles", "earlier"
            )
        )
        by_cell = repartition_for_parallelism(cells, *CELL_KEY).groupBy(*CELL_KEY)
        return self.scratch.store(
            by_cell.applyInArrow(
                lambda cell: _find_links_in_cell(cell, min_similarity), LINKS_SCHEMA
            )
        )

    def _block_count(self, condition: Column) -> Column:
        total_shingles = F.sum(when(condition, col("size")).otherwise(0))
        return F.least(ceil(total_shingles / self.block_shingles), count_if(condition))


def _find_links_in_cell(cell: pa.Table, min_similarity: Fraction) -> pa.Table:
    """Index the `low` block and probe it with each member of the `high` block.

    For each linked family, returns `links`, the number of rows it matched, and `root`, the smallest
    family id in its connected component within this cell.
    """
    cell = cell.sort_by("block")
    families, sizes, weights, blocks = (
        cell[name].to_numpy() for name in ("family", "size", "weight", "block")
    )
    sets = cell["shingles"].combine_chunks()
    earlier_groups = cell["earlier"].combine_chunks()
    shingles = sets.values.to_numpy()
    bounds = get_offsets(sets)
    earlier_keys = earlier_groups.values.to_numpy()
    parent_rows = earlier_groups.value_parent_indices().to_numpy()
    shared_counts = np.diff(bounds)
    num_indexed = np.count_nonzero(blocks == cell["low"][0].as_py())
    index = InvertedIndex(shingles[: bounds[num_indexed]], shared_counts[:num_indexed])

    overlap_ratio = min_similarity / (1 + min_similarity)
    roots = families.copy()
    link_counts = np.zeros(len(cell), np.int64)
    for query in np.flatnonzero(blocks == cell["high"][0].as_py()):
        min_overlaps = (
            (sizes + sizes[query]) * overlap_ratio.numerator - 1
        ) // overlap_ratio.denominator + 1
        is_eligible = min_overlaps <= np.minimum(shared_counts, shared_counts[query])
        is_eligible[min(query, num_indexed) :] = False
        is_eligible[
            parent_rows[np.isin(earlier_keys, earlier_keys[parent_rows == query])]
        ] = False
        if not is_eligible.any():
            continue
        query_shingles = shingles[bounds[query] : bounds[query + 1]]
        candidates, overlaps = index.search(
            query_shingles, int(min_overlaps[is_eligible].min()), is_eligible
        )
        matches = candidates[overlaps >= min_overlaps[candidates]]
        link_counts[query] += weights[matches].sum()
        link_counts[matches] += weights[query]
        roots_to_merge = roots[np.append(matches, query)]
        roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    return pa.table({"family": families, "root": roots, "links": link_counts}).filter(
        link_counts > 0
    )
