"""Test source mixing and sampling against hand-computed targets."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, xxhash64

from tests.llm.support import with_conflicting_columns, with_duplicate_and_null_ids
from tests.support import assert_rows_equal
from tillhouse.llm.mixing import (
    apply_mix,
    mix_documents,
    plan_mix,
    assign_cyclic_weights,
    water_fill,
)
from tillhouse.sources.lookups import literal_table

DOCS_SCHEMA = "doc_id long, text string, source string"
WEIGHTS_SCHEMA = "source string, weight double"


@pytest.mark.parametrize(
    ("budget", "targets"),
    [
        (40, [25.0, 10.0, 5.0]),
        (300, [30.0, 180.0, 90.0]),
        (1000, [30.0, 300.0, 670.0]),
        (9999, [30.0, 300.0, 3000.0]),
    ],
    ids=["no cap", "one cap", "the excess reaches a second cap", "all caps"],
)
def test_water_fill_redistributes_excess_until_no_source_exceeds_cap(
    spark, budget, targets
):
    sources_df = literal_table(
        spark,
        [(10, 5.0), (100, 2.0), (1000, 1.0), (0, 5.0)],
        "source_size long, weight double",
    )
    result_df = water_fill(sources_df, budget, most_epochs=3).select(
        "source_size", "target"
    )
    assert_rows_equal(result_df, [*zip((10, 100, 1000), targets), (0, 0.0)])


def test_weights_cycle_over_sources_in_code_point_order_with_nulls_last(spark):
    docs = literal_table(
        spark,
        [(0, "", source) for source in (None, "😀", "b", "B", "", "\uffff", "b")],
        DOCS_SCHEMA,
    )
    expected = zip(["", "B", "b", "\uffff", "😀", None], [5.0, 2.0, 1.0] * 2)
    assert_rows_equal(assign_cyclic_weights(docs, (5, 2, 1)), expected)


def test_seeded_sample_meets_targets_regardless_of_partitioning(spark):
    sources = ["rare"] * 20 + ["hot"] * 700 + [None] * 280
    rows = [
        (doc_id, "w " * (doc_id % 10 + 1), source)
        for doc_id, source in enumerate(sources)
    ]
    docs = with_conflicting_columns(
        literal_table(
            spark, [*rows, (1000, None, "hot"), (1001, " ", "blank")], DOCS_SCHEMA
        )
    )
    weights_df = literal_table(
        spark,
        [("rare", 5.0), (None, 3.0), ("hot", 2.0), ("blank", 1.0)],
        WEIGHTS_SCHEMA,
    )
    plan_df = plan_mix(docs, weights_df)

    totals_df = plan_df.groupBy("source", "source_size", "target").agg(
        F.sum("taken").alias("taken")
    )
    targets = [
        ("rare", 110, 330.0),
        (None, 1540, 3102.0),
        ("hot", 3850, 2068.0),
        ("blank", 0, 0.0),
    ]
    assert_rows_equal(totals_df.drop("taken"), targets)
    assert all(abs(row.taken - row.target) <= 5 for row in totals_df.collect())
    repeats_df = plan_df.filter("size > 0").select("source", "repeats").distinct()
    assert_rows_equal(
        repeats_df, [("rare", 3), (None, 2), (None, 3), ("hot", 0), ("hot", 1)]
    )

    assert_rows_equal(
        plan_mix(with_duplicate_and_null_ids(docs).repartition(7), weights_df),
        plan_df.collect(),
    )
    assert set(plan_mix(docs, weights_df, seed=1).collect()) != set(plan_df.collect())
    mixed_df = apply_mix(docs, plan_df)
    assert mixed_df.columns == docs.columns
    assert_rows_equal(
        mixed_df.groupBy("doc_id").count(),
        plan_df.filter("repeats > 0").select("doc_id", "repeats").collect(),
    )
    assert_rows_equal(
        mix_documents(with_duplicate_and_null_ids(docs), weights_df), mixed_df.collect()
    )


def sample_sequentially(sizes, remaining):
    """Return the IDs selected by two greedy passes, plus one final document if it brings the total closer to target.

    ``sizes`` maps document IDs to sizes and must be in sampling order.
    """
    selected_ids = []
    for skip_oversized in (False, True):
        for doc_id in [
            doc_id
            for doc_id in sizes
            if doc_id not in selected_ids
            and not (skip_oversized and sizes[doc_id] > remaining)
        ]:
            if sizes[doc_id] > remaining:
                break
            selected_ids.append(doc_id)
            remaining -= sizes[doc_id]
    candidate_ids = [
        doc_id
        for doc_id in sizes
        if doc_id not in selected_ids and sizes[doc_id] < 2 * remaining
    ]
    return (
        selected_ids
        + sorted(candidate_ids, key=lambda doc_id: abs(sizes[doc_id] - remaining))[:1]
    )


def test_mix_matches_sequential_sampling_without_shuffling_text(spark, capsys):
    rows = [(i, "w " * (1 + i % 7) ** (1 + i % 3), f"s{i % 20}") for i in range(1000)]
    docs = literal_table(spark, rows, DOCS_SCHEMA)
    weights_df = assign_cyclic_weights(docs, (5, 2, 1))
    plan_rows = plan_mix(docs, weights_df).orderBy(xxhash64("doc_id", lit(0))).collect()
    expected = {}
    for source, source_size, target in {
        (row.source, row.source_size, row.target) for row in plan_rows
    }:
        sizes = {row.doc_id: row.size for row in plan_rows if row.source == source}
        sampled_ids = sample_sequentially(sizes, target % source_size)
        expected |= {
            doc_id: int(target // source_size) + (doc_id in sampled_ids)
            for doc_id in sizes
        }
    assert {row.doc_id: row.repeats for row in plan_rows} == expected

    mixed_df = mix_documents(docs, weights_df)
    assert_rows_equal(mixed_df, [row for row in rows for _ in range(expected[row[0]])])
    mixed_df.explain()
    assert "hashpartitioning" not in capsys.readouterr().out


def test_skips_oversized_document_and_sources_without_valid_weight(spark):
    rows = [(doc_id, "w w", "a") for doc_id in range(500)] + [
        (500, "w " * 198_000, "a"),
        (501, "w " * 1000, "b"),
    ]
    weights_df = literal_table(
        spark,
        [("a", 1.0), ("b", None), ("b", float("nan")), ("b", -1.0)],
        WEIGHTS_SCHEMA,
    )
    plan_df = plan_mix(
        literal_table(spark, rows, DOCS_SCHEMA), weights_df, share=0.0045
    )
    assert_rows_equal(plan_df.groupBy("source").sum("taken"), [("a", 900), ("b", 0)])


def test_empty_input_returns_no_rows(spark):
    docs = literal_table(spark, [], DOCS_SCHEMA)
    assert (
        apply_mix(docs, plan_mix(docs, assign_cyclic_weights(docs, (1,)))).collect()
        == []
    )
    assert mix_documents(docs, assign_cyclic_weights(docs, (1,))).collect() == []
