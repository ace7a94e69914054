"""Tests for keyed merges, using explicit cases and a row-by-row reference implementation."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.support import assert_rows_equal
from tillhouse.errors import AmbiguousMergeError
from tillhouse.operators.merge import (
    compare_tables,
    count_matches,
    diff_snapshots,
    insert_missing,
    upsert,
)
from tillhouse.sources.lookups import literal_table

KEY = ["key"]
SMALL_TABLES = st.lists(
    st.tuples(st.sampled_from([None, "", *"abcdefg"]), st.none() | st.integers(0, 3)),
    max_size=6,
)


def create_key_value_df(spark, rows):
    return literal_table(spark, rows, "key string, value int")


@pytest.mark.parametrize(
    ("target", "source", "expected"),
    [
        pytest.param(
            [("a", 1), ("b", 2)],
            [("b", 9), ("c", 3)],
            [("a", 1), ("b", 9), ("c", 3)],
            id="ordinary",
        ),
        pytest.param([("a", 1)], [("a", None)], [("a", None)], id="null overwrites"),
        pytest.param(
            [(None, 1)],
            [(None, 1), (None, 2)],
            [(None, 1), (None, 1), (None, 2)],
            id="null keys",
        ),
        pytest.param(
            [("a", 1)],
            [("A", 2), ("A", 3)],
            [("a", 1), ("A", 2), ("A", 3)],
            id="repeated new key",
        ),
        pytest.param(
            [("a", 1), ("a", 2)],
            [("a", 9)],
            [("a", 9), ("a", 9)],
            id="repeated stored key",
        ),
    ],
)
def test_upsert(spark, target, source, expected):
    assert_rows_equal(
        upsert(
            create_key_value_df(spark, target), create_key_value_df(spark, source), KEY
        ),
        expected,
    )


def test_upsert_rejects_multiple_source_matches_even_if_rows_are_identical(spark):
    with pytest.raises(AmbiguousMergeError):
        upsert(
            create_key_value_df(spark, [("a", 1)]),
            create_key_value_df(spark, [("a", 2), ("a", 2)]),
            KEY,
        )


def test_null_safe_merges_match_null_keys(spark):
    target_df = create_key_value_df(spark, [(None, 1), ("", 1)])
    source_df = create_key_value_df(spark, [(None, 2)])
    assert_rows_equal(
        upsert(target_df, source_df, KEY, null_safe=True), [(None, 2), ("", 1)]
    )
    assert_rows_equal(
        insert_missing(target_df, source_df, KEY, null_safe=True), [(None, 1), ("", 1)]
    )


def test_unmapped_columns_are_preserved_on_update_and_null_on_insert(spark):
    target_df = literal_table(
        spark,
        [("a", 1, "old.csv", "mine")],
        "key string, value int, file string, note string",
    )
    source_df = literal_table(
        spark,
        [("a", 2, "new.csv"), ("b", 3, "new.csv")],
        "key string, value int, origin string",
    )
    update_mapping = {"value": col("value") * 10, "file": "origin"}
    merged_df = upsert(
        target_df,
        source_df,
        KEY,
        update=update_mapping,
        insert={"key": "key", "file": "origin"},
    )
    assert_rows_equal(
        merged_df, [("a", 20, "new.csv", "mine"), ("b", None, "new.csv", None)]
    )


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(target=SMALL_TABLES, source=SMALL_TABLES)
def test_merges_match_reference_implementation(spark, target, source):
    target_keys = {key for key, _ in target} - {None}
    unmatched_rows = [row for row in source if row[0] not in target_keys]
    matched_rows = [row for row in source if row[0] in target_keys]
    dfs = create_key_value_df(spark, target), create_key_value_df(spark, source)

    assert_rows_equal(insert_missing(*dfs, KEY), target + unmatched_rows)
    counts = count_matches(*dfs, KEY)
    assert counts.unmatched_source_rows == len(unmatched_rows)
    assert counts.matched_target_rows == sum(
        key in dict(matched_rows) for key, _ in target
    )
    assert bool(counts.ambiguous_keys) == (len(dict(matched_rows)) < len(matched_rows))
    if not counts.ambiguous_keys:
        updated_rows = [
            (key, dict(matched_rows).get(key, value)) for key, value in target
        ]
        assert_rows_equal(
            upsert(*dfs, KEY, counts=counts), updated_rows + unmatched_rows
        )


def test_snapshot_diff_assigns_change_type_to_every_key(spark):
    schema = "key string, value int, stamp int"
    before = [
        ("same", None, 0),
        ("stamp", 1, 0),
        ("stamp", 1, 0),
        ("value", 1, 0),
        ("value", 2, 0),
        ("gone", 1, 0),
    ]
    after = [
        ("same", None, 0),
        ("stamp", 1, 1),
        ("stamp", 1, 1),
        ("value", 1, 1),
        ("value", 1, 1),
        ("new", 1, 1),
    ]
    assert_rows_equal(
        diff_snapshots(
            literal_table(spark, before, schema),
            literal_table(spark, after, schema),
            KEY,
            ["stamp"],
        ),
        [
            ("same", "untouched", 1, 1),
            ("stamp", "restamped", 2, 2),
            ("value", "changed", 2, 2),
            ("gone", "removed", 1, 0),
            ("new", "inserted", 0, 1),
        ],
    )


def test_compare_tables_matches_each_row_at_most_once(spark):
    left_df = create_key_value_df(spark, [(None, None)] * 3)
    right_df = create_key_value_df(spark, [(None, None), ("a", 1)])
    assert_rows_equal(
        compare_tables(left_df, right_df, left_df.columns), [(3, 2, 2, 1)]
    )
