"""Tests comparing the distributed operators with brute-force results on skewed inputs."""

from collections import Counter
from itertools import combinations, product
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, sort_array

from shoplake.operators.backups import get_latest_backup
from shoplake.operators.graphs import connected_components, root_paths
from shoplake.operators.joins import broadcast_if_small, lookup
from shoplake.operators.pairs import find_frequent_pairs
from shoplake.operators.ranking import rank_within_group
from shoplake.operators.similar_sets import find_similar_sets
from shoplake.operators.spellings import find_best_within_one_edit
from shoplake.operators.uploads import get_current_files
from shoplake.session import scoped_settings
from shoplake.sources.partitioned import read_backups, overwrite_backups
from shoplake.sources.tables import read_uploads
from tests.support.builders import DAY_1, DAY_2, create_df, silver
from tests.support.compare import assert_rows_equal, plan_of, collect_rows


def test_lookup_uses_skew_join_between_two_aggregations(spark):
    skewed_df = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "if(id % 2 = 0, 0, id) AS key", "id"
    )
    lookup_df = spark.range(60_000).groupBy(col("id").alias("key")).count()
    joined_df = (
        lookup(skewed_df, lookup_df, ["key"])
        .groupBy("key")
        .agg(F.sum("count"), F.max("id"))
    )
    skew_join_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    with scoped_settings(spark, skew_join_settings):
        assert min(joined_df.collect()) == (0, 30_000, 59_998)
    assert "skew=true" in plan_of(joined_df)


@pytest.mark.parametrize(
    "limit, strategy", [(2_000, "BroadcastHashJoin"), (500, "SortMergeJoin")]
)
def test_table_is_broadcast_only_within_size_limit(spark, limit, strategy):
    lookup_df = broadcast_if_small(spark.range(100), limit)
    joined_df = lookup(spark.range(50, 500), lookup_df, ["id"], "inner")
    assert len(joined_df.collect()) == 50
    assert strategy in plan_of(joined_df)


def test_get_current_files_does_not_shuffle_file_contents(spark, data_dirs):
    files_df = get_current_files(read_uploads(spark, data_dirs["odd"]))
    assert "hashpartitioning" not in plan_of(files_df)


def test_get_latest_backup_uses_dynamic_partition_pruning(spark, lake):
    rows = [
        {"entry_date": DAY_1, "bill_id": "old"},
        {"entry_date": DAY_2, "bill_id": "new"},
    ]
    overwrite_backups(silver(spark, "bills", rows), lake.silver("bills"))
    latest_df = get_latest_backup(read_backups(spark, lake.silver("bills")))
    assert [row.bill_id for row in latest_df.collect()] == ["new"]
    assert "dynamicpruning" in plan_of(latest_df)


def test_connected_components_handles_long_chains_and_hubs(spark):
    rng = Random(1)
    edges = (
        [(n, n + 1) for n in range(150)]
        + [(200, n) for n in range(201, 400)]
        + [(999, 999)]
    )
    edges += [(rng.randrange(500, 700), rng.randrange(500, 700)) for _ in range(120)]
    components = []
    for edge in edges:
        overlapping = [nodes for nodes in components if nodes & set(edge)]
        components = [nodes for nodes in components if nodes not in overlapping] + [
            set(edge).union(*overlapping)
        ]

    labels_df = connected_components(create_df(spark, "a int, b int", edges))
    actual_df = (
        labels_df.groupBy("component")
        .agg(sort_array(collect_list("node")))
        .drop("component")
    )
    assert_rows_equal(
        actual_df, [(sorted(nodes),) for nodes in components if len(nodes) > 1]
    )


def test_root_paths_handles_deep_trees_and_distinguishes_cycles_from_orphans(spark):
    def build_chain(start, length, start_parent):
        return [
            (n, n - 1 if n > start else start_parent, str(n))
            for n in range(start, start + length)
        ]

    nodes = (
        build_chain(0, 70, None)
        + build_chain(100, 40, -1)
        + build_chain(200, 9, 204)
        + build_chain(300, 1, 300)
    )
    assert_rows_equal(
        root_paths(create_df(spark, "node int, parent int, label string", nodes), "/"),
        [(n, "ok", 0, n, "/".join(map(str, range(n + 1)))) for n in range(70)]
        + [(n, "orphan", None, None, None) for n in range(100, 140)]
        + [(n, "cycle", None, None, None) for n in (*range(200, 209), 300)],
    )


def test_frequent_pairs_are_exact_with_baskets_containing_all_items(spark):
    rng = Random(2)
    baskets = [
        sorted(rng.sample(range(40), size)) for size in [40, 40, 25, 12, 9] + [3] * 60
    ]
    items = [
        ("shop", basket_id, item)
        for basket_id, basket in enumerate(baskets)
        for item in basket
    ]
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    assert_rows_equal(
        find_frequent_pairs(
            create_df(spark, "shop string, basket int, item int", items), "shop", 3, 4
        ),
        [("shop", *pair, count) for pair, count in pair_counts.items() if count >= 3],
    )


def test_similar_sets_are_exact_with_duplicate_sets_and_elements_shared_by_all(spark):
    rng = Random(3)
    sets = {n: {-1, -2, *rng.sample(range(9), rng.randint(0, 8))} for n in range(60)}
    rows = [
        (owner, element) for owner, elements in sets.items() for element in elements
    ]
    assert_rows_equal(
        find_similar_sets(create_df(spark, "owner int, element int", rows), 70),
        [
            (a, b, len(set_a), len(set_b), len(set_a & set_b) / len(set_a | set_b))
            for (a, set_a), (b, set_b) in combinations(sets.items(), 2)
            if len(set_a & set_b) * 100 >= len(set_a | set_b) * 70
        ],
    )


def test_rank_within_group_assigns_consecutive_ranks_ordered_by_level(spark):
    df = spark.range(3_000).selectExpr("id < 10 AS shop", "id % 7 AS level", "id")
    ranked_df = rank_within_group(df, "shop", col("level"), "id")
    actual = sorted(collect_rows(ranked_df.select("group_size", "rank", "level")))
    assert actual == [
        (len(ids), rank, level)
        for ids in (range(10), range(10, 3_000))
        for rank, level in enumerate(sorted(row_id % 7 for row_id in ids), 1)
    ]


def test_finds_best_spelling_within_edit_distance_one(spark):
    rng, alphabet = Random(4), "ab\U0001d4b3"
    words = [
        "".join(chars)
        for length in range(1, 6)
        for chars in product(alphabet, repeat=length)
    ]
    vocab = {word: (rng.choice("xy"), rng.randint(1, 4)) for word in words}

    def find_best_match(word):
        splits = [
            (word[:n], word[n + width :])
            for n in range(len(word) + 1)
            for width in (0, 1)
        ]
        candidates = {
            left + char + right for left, right in splits for char in ("", *alphabet)
        } & vocab.keys()
        neg_weight, best_match = min(
            (-vocab[c][1], c) for c in candidates if vocab[c][0] == vocab[word][0]
        )
        return best_match, -neg_weight

    rows = [(word, *attrs) for word, attrs in vocab.items()]
    assert_rows_equal(
        find_best_within_one_edit(
            create_df(spark, "text string, family string, weight int", rows)
        ),
        [(word, weight, *find_best_match(word)) for word, _, weight in rows],
    )
