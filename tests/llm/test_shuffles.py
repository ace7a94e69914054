"""Tests for shared utilities: word splitting, packed-record shuffles, key counting and distributed union-find."""

import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import reference_connected_components, words
from tests.support import assert_rows_equal
from tillhouse.llm.arrays import hash_to_bucket, mix64
from tillhouse.llm.frames import deduplicate_by_id, steps
from tillhouse.llm.parcels import PARCELS_SCHEMA, Buckets, pack, unpack
from tillhouse.llm.shared_keys import SharedKeyCounter, Postings
from tillhouse.llm.union_find import connected_components
from tillhouse.llm.words import split_words
from tillhouse.sources.lookups import literal_table

INT64 = st.integers(-(2**63), 2**63 - 1)


@settings(deadline=None, derandomize=True)
@given(st.lists(st.none() | st.text("ab\x00 \t\x1c\x85é😀", max_size=40), min_size=1))
def test_split_words_matches_regex_and_hashes_are_equal_iff_words_are_equal(texts):
    result = split_words(pa.array(["sliced off", *texts])[1:])
    tokens = [
        result.data[start:end].tobytes().decode()
        for start, end in zip(result.starts, result.ends)
    ]
    assert tokens == [word for text in texts for word in words(text)]
    assert result.counts.tolist() == [len(words(text)) for text in texts]
    assert (
        len(set(tokens))
        == len(set(result.hashes()))
        == len(set(zip(tokens, result.hashes())))
    )


@settings(deadline=None, derandomize=True)
@given(st.lists(st.tuples(st.integers(0, 300), INT64, st.integers(-2, 2)), min_size=1))
def test_pack_unpack_round_trip_returns_records_in_bucket_order(rows):
    records = np.array(rows, np.int64).T
    assert list(zip(*unpack(pack(records, records[0])).tolist())) == sorted(
        rows, key=lambda row: row[0]
    )


def test_multi_level_shuffle_routes_records_to_correct_buckets(spark):
    buckets = Buckets(23, lambda records: mix64(records[0]), fan_out=3)

    def partition_batches(batches):
        return (buckets.deal([batch["id"].to_numpy()]) for batch in batches)

    def tag_with_bucket(bucket, records):
        yield pa.record_batch(
            [records[0], np.full(records.shape[1], bucket)], ["id", "bucket"]
        )

    actual_df = buckets.apply(
        spark.range(2000).mapInArrow(partition_batches, PARCELS_SCHEMA),
        tag_with_bucket,
        "id long, bucket long",
    )
    assert_rows_equal(
        actual_df, enumerate(hash_to_bucket(mix64(np.arange(2000)), 23).tolist())
    )


def test_hot_key_is_distributed_evenly_across_buckets(spark):
    owner_ids = np.arange(80_000)
    zeros = np.zeros(80_000, np.int64)
    key_counter = SharedKeyCounter.sized_for(spark, len(owner_ids))
    bucket_sizes = key_counter.post(Postings(zeros, owner_ids, zeros), zeros)[
        "records"
    ].to_numpy()
    assert bucket_sizes.max() < 1.1 * len(owner_ids) / key_counter.outward.count


def test_union_find_merges_path_and_star_graphs_spanning_multiple_tasks(spark):
    rng = random.Random(1)
    nodes = rng.sample(range(-1000, 1000), 900)
    edges = [
        *zip(nodes[:299], nodes[1:300]),
        *((max(nodes[300:600]), node) for node in nodes[300:600]),
    ]
    edges += [rng.sample(nodes[600:], 2) for _ in range(150)]
    rng.shuffle(edges)
    with steps(spark) as save:
        actual_df = connected_components(
            save(literal_table(spark, edges, "left long, right long")),
            save,
            links_per_union=40,
        )
        assert_rows_equal(
            actual_df,
            [
                (node, root)
                for node, root in reference_connected_components(nodes, edges).items()
                if node != root
            ],
        )


def test_deduplicate_by_id_keeps_first_row_ordered_by_content(spark):
    rows = [
        (1, "b", 1),
        (1, None, 0),
        (1, "a", 3),
        (1, "a", 2),
        (None, "c", 4),
        (2, None, None),
    ]
    actual_df = deduplicate_by_id(
        literal_table(spark, rows, "doc_id long, text string, place int"),
        "doc_id",
        "text",
    )
    assert_rows_equal(actual_df, [(1, "a", 2), (2, None, None)])
