"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Two sets with similarity t or more share at least a fraction t of either set's shingles. Each step
uses this bound to prune work without losing a link (a pair that meets the threshold):

1. Deduplicate documents with identical shingle sets.
2. Prune sets with too many shingles that occur nowhere else. For most texts, a fixed hash range is
   enough to prove this, so only that range is counted across the whole corpus.
3. Reduce the remaining sets to their shared shingles, sorted by ascending frequency. Sets that are
   then equivalent, such as instances of one template, are merged into a single `family`.
4. Apply prefix filtering: linked families must share a shingle in their prefixes. Each such shingle
   assigns the families with it in their prefix to a candidate group, keyed by their smallest id
   (`leader`). Large candidate groups are split into blocks.
5. Each task indexes one block and runs a T-occurrence search for every member of another. It
   returns link counts and a spanning forest, and never materializes the pairs.

Counting the links in a candidate group takes time proportional to their number. If only the
similarity groups are needed, a skewed candidate group is first searched from a single block.
Members connected by that pass needn't be compared with each other, so the cost of a large cluster
of near-duplicates is close to linear in its size.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    first,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from shoplake.llm.corpus import (
    document_key,
    with_document_key,
    materialize_join_side,
    text_or_empty,
    workspace,
)
from shoplake.llm.meetings import CandidateGroupSearch, find_link_components
from shoplake.llm.shingles import shingle_set
from shoplake.operators.joins import lookup
from shoplake.scratch import ScratchFolder, materialize

# Added to the fraction of shingles that must be unique, since a text's hashes aren't evenly spread.
COUNTING_MARGIN = 0.08


def find_similarity_groups(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    count_links: bool = True,
    block_shingles: int = 50_000,
) -> DataFrame:
    """Group documents by linking those whose shingle sets have Jaccard similarity >= `threshold`.

    For each row, returns `key`, `doc_id`, `n_shingles` and `first`, the smallest key in its
    connected component. With `count_links`, `n_links` is the number of rows it is linked to.

    The threshold is inclusive. Null texts and texts without words have no links, and long texts
    are not truncated. Duplicate rows link to each other, and null ids sort first. Other columns
    are ignored. `block_shingles` limits the work per search and doesn't affect the result. Empty
    input returns no rows.
    """
    min_similarity = Fraction(threshold).limit_denominator(1_000_000)
    if not 0 < min_similarity <= 1 or shingle_words < 1:
        raise ValueError("The threshold must lie in (0, 1], and a shingle needs a word")
    texts = documents.select(document_key().alias("key"), text_or_empty().alias("text"))
    with workspace(documents.sparkSession, "jaccard") as scratch:
        sampled_set = shingle_set(
            col("text"), shingle_words, 1 - threshold + COUNTING_MARGIN
        )
        doc_sets = scratch.store(
            texts.select("key", sampled_set.alias("set")).select("key", "set.*")
        )
        sets = scratch.store(_deduplicate_sets(doc_sets))
        shared_shingles = scratch.store(
            _find_shared_shingles(
                _filter_candidate_sets(sets, min_similarity),
                texts,
                shingle_words,
                min_similarity,
                scratch,
            )
        )
        families = scratch.store(_group_equivalent_sets(shared_shingles))
        search = CandidateGroupSearch(min_similarity, block_shingles, scratch)
        candidates = _assign_candidate_groups(families, min_similarity, scratch)
        links = (
            search.all_links(candidates)
            if count_links
            else search.connecting_links(candidates)
        )
        members = scratch.store(
            _members(sets, shared_shingles, families, links, min_similarity)
        )
        min_keys = members.groupBy("component").agg(F.min("key").alias("first"))
        groups_by_digest = lookup(members.drop("key"), min_keys, ["component"])
        groups = lookup(doc_sets.drop("shingles"), groups_by_digest, ["digest"]).select(
            "key",
            "key.doc_id",
            col("size").alias("n_shingles"),
            coalesce("first", "key").alias("first"),
            coalesce("n_links", lit(0)).alias("n_links"),
        )
        return materialize(groups if count_links else groups.drop("n_links"))


def drop_near_duplicates(documents: DataFrame, **settings) -> DataFrame:
    """Keep the row with the smallest id in each similarity group, preserving all columns."""
    groups = find_similarity_groups(documents, count_links=False, **settings)
    canonical_keys = groups.filter("key = first").select("key").distinct()
    return (
        with_document_key(documents)
        .dropDuplicates(["key"])
        .join(canonical_keys, "key")
        .select("row.*")
    )


def _min_overlap(min_similarity: Fraction) -> Column:
    return expr(
        f"(size * {min_similarity.numerator} - 1) DIV {min_similarity.denominator} + 1"
    )


def _deduplicate_sets(doc_sets: DataFrame) -> DataFrame:
    """Return one row per distinct set. Callers must materialize it: `set_id` is nondeterministic."""
    return (
        doc_sets.filter("size > 0")
        .groupBy("digest", "size")
        .agg(
            F.min("key").alias("key"),
            count("*").alias("copies"),
            first("shingles").alias("shingles"),
        )
        .withColumn("set_id", monotonically_increasing_id())
    )


def _filter_candidate_sets(sets: DataFrame, min_similarity: Fraction) -> DataFrame:
    """Prune sets with too many unique sampled shingles to match any other set."""
    unique_counts = (
        sets.select("set_id", explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("set_id").alias("set_id"), count("*").alias("holders"))
        .filter("holders = 1")
        .groupBy("set_id")
        .agg(count("*").alias("unique"))
    )
    return (
        sets.select("set_id", "key", "size", "copies")
        .join(unique_counts, "set_id", "left")
        .filter(
            col("size") - coalesce("unique", lit(0)) >= _min_overlap(min_similarity)
        )
        .drop("unique")
    )


def _find_shared_shingles(
    sets: DataFrame,
    texts: DataFrame,
    shingle_words: int,
    min_similarity: Fraction,
    scratch: ScratchFolder,
) -> DataFrame:
    """Return each set's shared `shingles`, rarest first, dropping sets with too few to link."""
    sets = materialize_join_side(sets)
    full_sets = scratch.store(
        texts.join(sets, "key")
        .dropDuplicates(["set_id"])
        .select(
            "set_id",
            shingle_set(col("text"), shingle_words)["shingles"].alias("shingles"),
        )
    )
    postings = full_sets.select("set_id", explode("shingles").alias("shingle"))
    shingle_counts = postings.groupBy("shingle").count().filter("count > 1")
    rarest_first = sort_array(collect_list(struct("count", "shingle")))["shingle"]
    signature = struct(
        "size", xxhash64("shingles").alias("high"), F.hash("shingles").alias("low")
    )
    return (
        lookup(postings, shingle_counts, ["shingle"], "inner")
        .repartition("set_id")
        .groupBy("set_id")
        .agg(rarest_first.alias("shingles"))
        .join(sets.drop("key"), "set_id")
        .filter(size("shingles") >= _min_overlap(min_similarity))
        .withColumn("look", signature)
    )


def _group_equivalent_sets(shared_shingles: DataFrame) -> DataFrame:
    """Group sets by size and shared shingles, which determine their similarity to any other set."""
    return shared_shingles.groupBy("look", "size").agg(
        F.min("set_id").alias("family"),
        F.sum("copies").alias("weight"),
        first("shingles").alias("shingles"),
    )


def _assign_candidate_groups(
    families: DataFrame, min_similarity: Fraction, scratch: ScratchFolder
) -> DataFrame:
    """Return one row per family and group key (`leader`), with its smaller keys in `earlier`."""
    prefix = F.slice(
        "shingles", 1, (size("shingles") - _min_overlap(min_similarity) + 1).cast("int")
    )
    prefixes = families.select("family", explode(prefix).alias("shingle"))
    group_keys = (
        prefixes.groupBy("shingle")
        .agg(F.min("family").alias("leader"), count("*").alias("holders"))
        .filter("holders > 1")
    )
    assignments = scratch.store(
        lookup(prefixes, group_keys, ["shingle"], "inner")
        .groupBy("family")
        .agg(collect_set("leader").alias("leaders"))
        .join(families.drop("look"), "family")
    )
    return (
        assignments.withColumn("leader", explode("leaders"))
        .withColumn(
            "earlier", F.filter("leaders", lambda group_key: group_key < col("leader"))
        )
        .drop("leaders")
    )


def _members(
    sets: DataFrame,
    shared_shingles: DataFrame,
    families: DataFrame,
    links: DataFrame,
    min_similarity: Fraction,
) -> DataFrame:
    """Return each set's `digest`, smallest `key`, `component` and per-row link count `n_links`.

    Sets in the same family overlap only in their shared shingles, so they may not be linked.
    """
    overlap = size("shingles").cast("long")
    is_similar = (
        overlap * min_similarity.denominator
        >= (2 * col("size") - overlap) * min_similarity.numerator
    )
    family_stats = (
        families.select("look", "family", "weight", is_similar.alias("is_close"))
        .join(
            links.groupBy("family").agg(F.sum("links").alias("outer_links")),
            "family",
            "left",
        )
        .join(find_link_components(links), "family", "left")
    )
    set_stats = lookup(
        shared_shingles.select("set_id", "look"), family_stats, ["look"], "inner"
    )
    intra_family_links = (
        when(col("is_close"), col("weight")).otherwise(col("copies")) - 1
    )
    family_component = when(col("is_close"), col("family"))
    return sets.join(set_stats, "set_id", "left").select(
        "digest",
        "key",
        coalesce("component", family_component, "set_id").alias("component"),
        (intra_family_links + coalesce("outer_links", lit(0))).alias("n_links"),
    )
