"""Tests comparing the distributed operators with brute-force implementations on inputs with many small partitions."""

import itertools
import random
import statistics
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql.functions import col, desc, timestamp_seconds, unix_seconds

from tests.support import assert_rows_equal
from tillhouse.operators.dedup import dedup
from tillhouse.operators.graph import connected_components, pagerank
from tillhouse.operators.itemsets import frequent_pairs, frequent_sets
from tillhouse.operators.joins import (
    Dimension,
    enrich,
    skew_safe_left_join,
    skew_safe_join,
    star_join,
    weighted_star_join,
)
from tillhouse.operators.quality import summarize_key_uniqueness, null_counts, profile
from tillhouse.operators.running import lower_medians, running_totals
from tillhouse.operators.sessions import sessionize
from tillhouse.operators.spelling import suggest_spellings
from tillhouse.session import overridden
from tillhouse.sources.lookups import literal_table

LABEL_COUNTS_SCHEMA = "column_name string, label string, row_count bigint"


@pytest.fixture(autouse=True)
def many_partitions(spark):
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.fixture
def chance():
    return random.Random(7)


def test_dedup_keeps_smallest_row_regardless_of_input_order(spark, chance):
    rows = [
        ("a", "y"),
        ("a", None),
        ("a", "x"),
        (None, "😀"),
        (None, "\uffff"),
        ("b", None),
        ("b", None),
    ]
    for num_partitions in (1, 3, 7):
        shuffled_df = literal_table(
            spark, chance.sample(rows, len(rows)), "key string, value string"
        )
        assert_rows_equal(
            dedup(shuffled_df.repartition(num_partitions), ["key"]),
            [("a", "x"), (None, "\uffff"), ("b", None)],
        )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_safe_join_matches_standard_join(spark, how):
    left_df = literal_table(
        spark,
        [("a", 1), ("a", 2), ("b", 3), (None, 4), ("", 5)],
        "key string, mine int",
    )
    right_df = literal_table(
        spark, [("a", 6), ("a", 7), (None, 8), ("c", 9)], "key string, theirs int"
    )
    assert_rows_equal(
        skew_safe_join(left_df, right_df, ["key"], how),
        left_df.join(right_df, "key", how).collect(),
    )


def test_skew_safe_left_join_matches_standard_join_with_skewed_right_side(spark):
    left_df = literal_table(
        spark,
        [("a", 1), ("b", 2), ("b", 3), (None, 4), (None, 5)],
        "key string, mine int",
    )
    right_df = literal_table(
        spark,
        [("a", 6), ("a", 6), ("a", None), (None, 8), ("c", 9)],
        "key string, theirs int",
    )
    assert_rows_equal(
        skew_safe_left_join(left_df, right_df, ["key"]),
        left_df.join(right_df, "key", "left").collect(),
    )


def test_mismatched_join_key_types_are_rejected_because_hashes_differ(spark):
    with pytest.raises(TypeError, match="same type"):
        skew_safe_join(spark.range(1), literal_table(spark, [(0,)], "id int"), ["id"])


def test_enrich_fills_defaults_for_unmatched_keys_and_null_values(spark):
    df = literal_table(spark, [("a",), ("b",), ("c",), (None,)], "key string")
    lookup_df = literal_table(
        spark, [("a", "found"), ("b", None), (None, "never")], "key string, name string"
    )
    assert_rows_equal(
        enrich(df, lookup_df, ["key"], {"name": "?"}),
        [("a", "found"), ("b", "?"), ("c", "?"), (None, "?")],
    )


def test_star_joins_fan_out_matches_and_drop_or_flag_orphans(spark):
    fact_df = literal_table(spark, [("a",), ("b",), (None,)], "key string")
    dim_df = literal_table(
        spark,
        [("a", "x"), ("a", "x"), ("a", None), (None, "y")],
        "key string, name string",
    )
    dimensions = [Dimension("name", dim_df, "key", ["name"])]
    matched_rows = [("a", "x"), ("a", "x"), ("a", None)]
    assert_rows_equal(star_join(fact_df, dimensions), matched_rows)
    flagged_rows = [(*row, True) for row in matched_rows] + [
        ("b", None, False),
        (None, None, False),
    ]
    assert_rows_equal(star_join(fact_df, dimensions, keep_orphans=True), flagged_rows)
    weighted_rows = [("a", 2, "x"), ("a", 1, None), ("b", 0, None), (None, 0, None)]
    assert_rows_equal(
        weighted_star_join(fact_df, dimensions, keep_orphans=True), weighted_rows
    )


def test_key_uniqueness_summary_treats_null_as_a_value(spark):
    def summarize_keys(*keys):
        return summarize_key_uniqueness(
            literal_table(spark, [(key,) for key in keys], "key string"), ["key"]
        )

    assert_rows_equal(
        summarize_keys("a", "a", "b", None, None), [("key", 5, 3, 2, 4, False)]
    )
    assert_rows_equal(summarize_keys("a", "A", "a ", None), [("key", 4, 4, 0, 0, True)])
    assert_rows_equal(summarize_keys(), [("key", 0, 0, 0, 0, True)])


def test_profile_counts_code_points_and_normalizes_nan_and_signed_zero(spark):
    nan = float("nan")
    rows = [("😀é", 0.0), ("", -0.0), (None, nan), ("", nan), (None, None)]
    df = literal_table(spark, rows, "name string, x float")
    assert_rows_equal(
        profile(df),
        [("name", 1, "string", 5, 2, 2, 2), ("x", 2, "float", 5, 1, 2, None)],
    )
    assert_rows_equal(
        profile(df.limit(0)),
        [("name", 1, "string", 0, 0, 0, None), ("x", 2, "float", 0, 0, 0, None)],
    )
    assert_rows_equal(null_counts(df, df.columns), [("name", 2), ("x", 1)])


def test_running_totals_carry_across_range_partitions_of_a_hot_key(spark, chance):
    rows = [
        (chance.choice(["hot"] * 6 + ["cold", None]), number, chance.randint(-5, 9))
        for number in range(400)
    ]
    expected = [
        (
            *row,
            sum(
                amount
                for key, number, amount in rows
                if key == row[0] and number >= row[1]
            ),
            sum(amount for key, _, amount in rows if key == row[0]),
        )
        for row in rows
    ]
    df = literal_table(spark, rows, "key string, number int, amount int")
    assert_rows_equal(
        running_totals(df, [desc("number")], {"sum": col("amount")}, ["key"]), expected
    )


def test_lower_medians_are_exact(spark, chance):
    groups = {
        f"of {size}": [float(chance.randint(0, 60)) for _ in range(size)]
        for size in (1, 2, 3, 4, 301, 302)
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    assert_rows_equal(
        lower_medians(
            literal_table(spark, rows, "key string, value double"), ["key"], "value"
        ),
        [
            (key, statistics.median_low(values), len(values))
            for key, values in groups.items()
        ],
    )


def edit_distance(source: str, target: str) -> int:
    previous = list(range(len(target) + 1))
    for i, source_char in enumerate(source, start=1):
        current = [i]
        for j, target_char in enumerate(target):
            current.append(
                min(
                    previous[j] + (source_char != target_char),
                    previous[j + 1] + 1,
                    current[-1] + 1,
                )
            )
        previous = current
    return previous[-1]


@pytest.mark.parametrize("block_size", [1, 3, 256])
def test_spelling_suggestions_match_brute_force_pairwise_comparison(
    spark, chance, block_size
):
    counts = {
        (
            column,
            "".join(chance.choices("abB 😀", k=chance.randint(0, 7))),
        ): chance.choice([1, 2, 3, 4, 9])
        for column in ("one", "two")
        for _ in range(150)
    }
    expected = []
    for (column, label), count in counts.items():
        candidates = [
            (-other_count, other_label)
            for (other_column, other_label), other_count in counts.items()
            if other_column == column
            and other_count >= 2 * count
            and edit_distance(label.strip().lower(), other_label.strip().lower()) <= 1
        ]
        if candidates:
            expected.append(
                (column, label, count, min(candidates)[1], -min(candidates)[0])
            )
    rows = [(*key, count) for key, count in counts.items()] + [("one", None, 99)]
    assert len(expected) > 50
    assert_rows_equal(
        suggest_spellings(
            literal_table(spark, rows, LABEL_COUNTS_SCHEMA), block_size=block_size
        ),
        expected,
    )


def test_long_labels_are_compared_without_truncation(spark):
    prefix = "long text " * 3000
    rows = [("c", prefix + "ab", 4), ("c", prefix + "a", 1), ("c", prefix + "ba", 1)]
    suggestions_df = suggest_spellings(literal_table(spark, rows, LABEL_COUNTS_SCHEMA))
    assert_rows_equal(suggestions_df, [("c", prefix + "a", 1, prefix + "ab", 4)])


@pytest.fixture
def baskets(chance):
    items = [f"item {i}" for i in range(24)]
    sizes = [24, 22, 19, 16, 12, 9, 7, 7] + [chance.randint(1, 5) for _ in range(50)]
    return {
        f"basket {i}": sorted(chance.sample(items, size))
        for i, size in enumerate(sizes)
    }


def create_basket_items_df(spark, baskets):
    return literal_table(
        spark,
        [(key, item) for key in baskets for item in baskets[key]],
        "basket string, item string",
    )


def count_frequent_itemsets(baskets, sizes, min_baskets):
    counts = Counter()
    for items, size in itertools.product(baskets.values(), sizes):
        counts.update(itertools.combinations(items, size))
    return {itemset: count for itemset, count in counts.items() if count >= min_baskets}


@pytest.mark.parametrize(
    ("min_baskets", "tile_size"), [(3, 100), (1, 4), (3, 4), (6, 1)]
)
def test_pair_counts_are_exact_regardless_of_tile_size(
    spark, baskets, min_baskets, tile_size
):
    expected = [
        (*pair, count)
        for pair, count in count_frequent_itemsets(baskets, [2], min_baskets).items()
    ]
    assert expected
    assert_rows_equal(
        frequent_pairs(create_basket_items_df(spark, baskets), min_baskets, tile_size),
        expected,
    )


def test_frequent_sets_match_brute_force_enumeration(spark, baskets):
    expected = [
        (list(itemset), count)
        for itemset, count in count_frequent_itemsets(baskets, [2, 3, 4], 5).items()
    ]
    assert max(len(itemset) for itemset, _ in expected) == 4
    assert_rows_equal(
        frequent_sets(create_basket_items_df(spark, baskets), 5, 4, tile_size=8),
        expected,
    )


def test_connected_components_on_path_star_and_random_graphs(spark, chance):
    path_nodes = chance.sample(range(200), 200)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *[(300, spoke) for spoke in range(250, 350)],
        (999, 999),
    ]
    edges += [
        (chance.randrange(400, 500), chance.randrange(400, 500)) for _ in range(60)
    ]
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    ]
    assert_rows_equal(
        connected_components(literal_table(spark, edges, "src int, dst int")), expected
    )


def test_pagerank_matches_reference_power_iteration(spark):
    edges = [("a", "b", 3), ("b", "c", 1), ("a", "c", 5), ("c", "d", 2), ("x", "y", 9)]
    weights = defaultdict(dict)
    for src, dst, weight in edges:
        weights[src][dst] = weights[dst][src] = weight
    weighted_degree = {
        node: sum(neighbours.values()) for node, neighbours in weights.items()
    }
    scores = dict.fromkeys(weights, 1 / 6)
    for _ in range(6):
        scores = {
            node: 0.15 / 6
            + 0.85
            * sum(
                scores[src] * weight / weighted_degree[src]
                for src, weight in neighbours.items()
            )
            for node, neighbours in weights.items()
        }
    ranks_df = pagerank(
        literal_table(spark, edges, "src string, dst string, weight bigint"),
        iterations=6,
    )
    assert_rows_equal(
        ranks_df,
        [
            (node, len(weights[node]), weighted_degree[node], scores[node])
            for node in weights
        ],
    )


def test_sessionize_matches_sequential_reference_implementation(spark, chance):
    starts = [chance.randrange(-600, 600) for _ in range(150)]
    intervals = [
        (chance.choice("ab"), start, start + chance.choice([0, 0, 0, 35]))
        for start in starts
    ]
    intervals += [("edge", 0, 0), ("edge", 10, 10), ("edge", 21, 21)]
    sessions = []
    for key, start, end in sorted(intervals):
        if (
            sessions
            and sessions[-1]["key"] == key
            and start - sessions[-1]["end"] <= 10
        ):
            sessions[-1].update(
                end=max(end, sessions[-1]["end"]), rows=sessions[-1]["rows"] + 1
            )
        else:
            sessions.append({"key": key, "start": start, "end": end, "rows": 1})

    time_cols = ["session_start", "session_end"]
    df = literal_table(
        spark, intervals, "key string, session_start int, session_end int"
    )
    timestamped_df = df.withColumns(
        {name: timestamp_seconds(name) for name in time_cols}
    )
    result_df = sessionize(timestamped_df, ["key"], timedelta(seconds=10))
    assert_rows_equal(
        result_df.groupBy("key", *map(unix_seconds, time_cols)).count(),
        [session.values() for session in sessions],
    )
