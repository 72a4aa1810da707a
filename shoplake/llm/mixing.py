"""Mix data sources to target weights using a low-discrepancy schedule.

Each source's documents are shuffled, repeated if its target requires upsampling, and split into
fixed-size blocks. The mix is a sequence of slots. Slot i maps to the point i / GOLDEN_RATIO mod 1
and is assigned to the source whose cumulative weight interval contains that point. A source's k-th
slot holds its k-th block. Any contiguous range of the mix therefore approximates the target
proportions, without the bursts that random sampling produces.

Only ids and sizes are shuffled. No per-source data is collected to the driver and no source is
sorted in a single task, so this scales to millions of sources and to heavily skewed corpora.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    regexp_count,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from shoplake.llm.corpus import (
    WORD_PATTERN,
    document_key,
    materialize_join_side,
    text_or_empty,
    workspace,
)
from shoplake.llm.ordering import with_offsets
from shoplake.operators.joins import lookup
from shoplake.scratch import ScratchFolder, materialize

GOLDEN_RATIO = (1 + math.sqrt(5)) / 2
POINTS_PER_CELL = 1024
COPY_BATCH_SIZE = 100_000

Weights = Mapping[str | None, float] | Sequence[float]


@dataclass(frozen=True)
class MixPlan:
    """A materialized mixing plan. An `item` is a struct of a document's `key` and `origin`.
    `origin` wraps `source` in a struct to make joins on it null-safe.

    - `items`: `item`, `size` in words, and `copies`, the number of identical input rows.
    - `sources`: `origin`, `source_size`, `weight` and `target`.
    - `pieces`: `slot`, `item`, `epoch`, `copy`, and a range of `n_words` starting at `first_word`,
      placed at `slot_offset` in the slot. Ordering by `slot` and `slot_offset` yields the mix.
    """

    items: DataFrame
    sources: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return each input row's source target, number of words `taken` and `first_slot`."""
        usage_stats = self.pieces.groupBy("item", "copy").agg(
            F.sum("n_words").alias("taken"), F.min("slot").alias("first_slot")
        )
        rows = _explode_item_copies(self.items).join(
            usage_stats, ["item", "copy"], "left"
        )
        return lookup(rows, self.sources, ["origin"]).select(
            "item.key.doc_id",
            "size",
            "source_size",
            "target",
            coalesce("taken", lit(0)).alias("taken"),
            "origin.source",
            "first_slot",
        )

    def select(self, documents: DataFrame) -> DataFrame:
        """Return the planned `documents` with all their columns, once per occurrence in the mix.

        Texts are never truncated. The document that crosses a source's target is included if at
        least half of it is used.
        """
        words_taken = self.pieces.groupBy("item").agg(F.sum("n_words").alias("taken"))
        num_copies = F.round(col("taken") / col("size")).cast("long")
        copy_counts = words_taken.join(self.items, "item").select(
            "item", num_copies.alias("copies")
        )
        return (
            documents.select(_item_key().alias("item"), struct("*").alias("row"))
            .dropDuplicates(["item"])
            .join(copy_counts.filter("copies > 0"), "item")
            .transform(_with_copy_number)
            .select("row.*")
        )


def plan_mix(
    documents: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_repeats: int = 3,
    block_words: int = 512,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix whose size is `budget` times the corpus word count.

    `weights` is either a mapping from source to weight (unlisted sources get 0) or a sequence that
    is cycled over the sources in code point order, nulls last. Each target is capped at
    `max_repeats` times the source size, and the excess is redistributed by weight. Each source
    contributes its target rounded to the nearest word, so only its last block can be partial. The
    result is deterministic for a given input and seed.

    Null and empty texts have size 0 and are never selected. Long texts span multiple blocks.
    Duplicate rows count as separate documents; `MixPlan.select` uses one representative row per id,
    text and source. Ids may be null, and other columns are ignored. Empty input gives an empty mix.
    """
    with workspace(documents.sparkSession, "mix") as scratch:
        word_count = regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long")
        item_sizes = documents.select(
            _item_key().alias("item"), word_count.alias("size")
        )
        items = materialize(
            item_sizes.groupBy("item", "size").agg(count("*").alias("copies"))
        )
        source_sizes = items.groupBy("item.origin").agg(
            F.sum(col("size") * col("copies")).alias("source_size")
        )
        weighted_sources = scratch.store(_with_weights(source_sizes, weights, scratch))
        sources = materialize_join_side(
            _with_targets(weighted_sources, budget, max_repeats)
        )
        quotas = sources.select(
            "origin", "source_size", F.round("target").cast("long").alias("quota")
        ).filter("quota > 0")
        pieces = _build_shuffled_blocks(items, quotas, block_words, seed, scratch).join(
            _build_schedule(quotas, block_words, scratch), ["origin", "block"]
        )
        return MixPlan(items, sources, materialize(pieces.drop("origin", "block")))


def _item_key() -> Column:
    return struct(document_key().alias("key"), struct("source").alias("origin"))


def _explode_item_copies(items: DataFrame) -> DataFrame:
    return _with_copy_number(items).select("item", "item.origin", "size", "copy")


def _with_copy_number(rows: DataFrame) -> DataFrame:
    """Explode to one row per `copy` from 1 to `copies`, in two stages to limit array size."""
    batch_starts = sequence(lit(1), "copies", lit(COPY_BATCH_SIZE))
    batch_end = least(col("copy") + (COPY_BATCH_SIZE - 1), "copies")
    batches = rows.withColumn("copy", explode(batch_starts))
    return batches.withColumn("copy", explode(sequence("copy", batch_end)))


def _with_weights(
    sources: DataFrame, weights: Weights, scratch: ScratchFolder
) -> DataFrame:
    values = [
        float(w)
        for w in (weights.values() if isinstance(weights, Mapping) else weights)
    ]
    if not values or min(values) < 0:
        raise ValueError("A mix needs at least one weight, and none may be negative")
    if isinstance(weights, Mapping):
        origins = array(
            *(struct(lit(name).cast("string").alias("source")) for name in weights)
        )
        weight_index = array_position(origins, col("origin")) - 1
    else:
        sources = with_offsets(
            sources.withColumn("is_null", col("origin.source").isNull()),
            lit(1),
            [],
            ["is_null", "origin"],
            scratch,
        )
        weight_index = col("offset") % len(values)
    weight = coalesce(get(lit(values), weight_index.cast("int")), lit(0.0))
    return sources.select("origin", "source_size", weight.alias("weight"))


def _with_targets(sources: DataFrame, budget: float, max_repeats: int) -> DataFrame:
    """Add `target` by water-filling.

    Increases the words per unit of weight until the uncapped sources absorb the remaining budget.
    """
    cap = col("source_size") * max_repeats
    weight = col("weight")
    scale, prev_num_capped = 0.0, None
    while True:
        is_capped = cap < weight * scale
        remaining_budget = budget * F.sum("source_size") - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        num_capped, next_scale = sources.agg(
            count_if(is_capped),
            try_divide(remaining_budget, F.sum(when(~is_capped, weight))),
        ).first()
        if next_scale is None or num_capped == prev_num_capped:
            return sources.withColumn("target", least(cap, weight * scale))
        scale = max(scale, next_scale)
        prev_num_capped = num_capped


def _build_schedule(
    quotas: DataFrame, block_words: int, scratch: ScratchFolder
) -> DataFrame:
    """Return one row per `slot` with its assigned `origin` and `block` index.

    Points are rounded to a lattice with one position per slot. The step is coprime to the slot
    count, so each position is visited once and each source gets exactly its number of blocks.
    """
    block_counts = quotas.selectExpr(
        "origin", f"(quota - 1) DIV {block_words} + 1 AS blocks"
    )
    intervals, slot_count = scratch.store_measured(
        with_offsets(block_counts, col("blocks"), [], ["origin"], scratch),
        F.sum("blocks"),
    )
    candidate_steps = itertools.count(round(slot_count / GOLDEN_RATIO))
    step = next(step for step in candidate_steps if math.gcd(step, slot_count) == 1)
    point = col("id").cast("decimal(19)") * step % max(slot_count, 1)
    points = (
        quotas.sparkSession.range(slot_count)
        .select(col("id").alias("slot"), point.cast("long").alias("point"))
        .withColumn("cell", expr(f"point DIV {POINTS_PER_CELL}"))
    )
    cells = intervals.withColumn("end", col("offset") + col("blocks")).withColumn(
        "cell", _explode_overlapping_blocks(POINTS_PER_CELL)
    )
    in_interval = (col("point") >= col("offset")) & (col("point") < col("end"))
    slots = lookup(points, cells, ["cell"], "inner", in_interval).select(
        "origin", "slot"
    )
    ranked_slots = with_offsets(slots, lit(1), ["origin"], ["slot"], scratch)
    return ranked_slots.withColumnRenamed("offset", "block")


def _build_shuffled_blocks(
    items: DataFrame,
    quotas: DataFrame,
    block_words: int,
    seed: int,
    scratch: ScratchFolder,
) -> DataFrame:
    """Concatenate each source's texts, reshuffled per epoch, and split them at block boundaries."""
    epochs = sequence(lit(0), expr("(quota - 1) DIV source_size"))
    epoch_items = (
        lookup(
            _explode_item_copies(items.filter("size > 0")), quotas, ["origin"], "inner"
        )
        .withColumn("epoch", explode(epochs))
        .withColumn("draw", xxhash64(lit(seed), "epoch", "copy", "item"))
    )
    item_offsets = with_offsets(
        epoch_items, col("size"), ["origin"], ["epoch", "draw", "item", "copy"], scratch
    )
    block_start = col("block") * block_words
    piece_start = greatest("offset", block_start)
    return (
        item_offsets.filter("offset < quota")
        .withColumn("end", least(col("offset") + col("size"), "quota"))
        .withColumn("block", _explode_overlapping_blocks(block_words))
        .select(
            "origin",
            "block",
            "item",
            "epoch",
            "copy",
            (piece_start - block_start).alias("slot_offset"),
            (piece_start - col("offset")).alias("first_word"),
            (least("end", block_start + block_words) - piece_start).alias("n_words"),
        )
    )


def _explode_overlapping_blocks(block_size: int) -> Column:
    """Explode to one row per block of `block_size` that overlaps the range [`offset`, `end`)."""
    return explode(
        expr(f"sequence(offset DIV {block_size}, (end - 1) DIV {block_size})")
    )
