"""Test each corpus pipeline stage using sample documents, synthetic duplicates and edge-case rows."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from corpus_pipeline import STAGES, main, run
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    with_conflicting_columns,
    with_duplicate_and_null_ids,
    words,
)
from tillhouse.llm.files import mounted_path
from tillhouse.llm.frames import keep
from tillhouse.llm.queries import read_table
from tillhouse.sources.lookups import literal_table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, first_id=0):
    rows = [
        (first_id + i, text, None, None, len(text or ""))
        for i, text in enumerate(texts)
    ]
    return literal_table(spark, rows, DOCUMENTS_SCHEMA)


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    pq.write_table(documents(spark, []).toArrow(), corpus_dir / "documents.parquet")
    pq.write_table(
        pa.schema({"doc_id": "int64", "quality": "int32"}).empty_table(),
        corpus_dir / "labels.parquet",
    )
    return str(corpus_dir)


def test_each_stage_transforms_previous_stage_output(spark, sample_dir):
    docs, labels_df = read_table(spark, sample_dir, "documents"), read_table(
        spark, sample_dir, "labels"
    )
    high_quality_texts = [
        row.text
        for row in docs.join(labels_df.filter("quality = 1"), "doc_id")
        .orderBy("doc_id")
        .take(20)
    ]
    # A rewrapped duplicate shares no lines with its original, so only the word-level Jaccard join can detect it.
    rewrapped_texts = [
        "\n".join(
            " ".join(tokens[start : start + 7]) for start in range(0, len(tokens), 7)
        )
        for tokens in map(words, high_quality_texts)
    ]
    duplicate_ids = range(10**6, 10**6 + 20)
    rewrapped_ids = range(10**6 + 20, 10**6 + 40)
    docs, results = (
        docs.union(
            documents(spark, high_quality_texts + rewrapped_texts, duplicate_ids.start)
        ),
        [],
    )
    input_dtypes = docs.dtypes
    input_count = docs.count()
    for _, stage in STAGES:
        assert docs.dtypes == input_dtypes
        docs = keep(stage(spark, docs, sample_dir))
        results.append(docs.collect())
    filtered_ids, line_dedup_ids, doc_dedup_ids, mixed_ids, packed_ids = (
        [row.doc_id for row in rows] for rows in results
    )

    assert (
        0.7 * input_count < len(filtered_ids) < input_count
        and len(set(duplicate_ids) & set(filtered_ids)) >= 15
    )
    assert set(line_dedup_ids) < set(filtered_ids) and not set(duplicate_ids) & set(
        line_dedup_ids
    )
    assert all(row.n_chars == len(row.text) for row in results[1])
    assert len(set(rewrapped_ids) & set(line_dedup_ids) - set(doc_dedup_ids)) >= 10
    assert set(mixed_ids) < set(doc_dedup_ids) < set(line_dedup_ids) and len(
        set(mixed_ids)
    ) < len(mixed_ids)
    assert sorted(row.doc_id for row in results[-1] if row.piece == 0) == sorted(
        mixed_ids
    ) and len(packed_ids) > len(mixed_ids)


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("quality_classifier", [*range(10), *range(10), *[None] * 10]),
        ("line_dedup", [*range(10)]),
        ("ngram_jaccard_join", [0, 1, 2, 3, 5, 6, 8, 9]),
        ("source_mixing", [3, 4, 5, 6, 7, 9]),
        ("best_fit_packing", [*range(10), *range(10), *[None] * 10]),
    ],
)
def test_each_stage_handles_edge_case_rows(spark, empty_dir, name, expected):
    docs = with_duplicate_and_null_ids(
        with_conflicting_columns(
            documents(spark, [*EDGE_CASE_TEXTS, TextGenerator(9).prose(50_000)])
        )
    )
    result_df = dict(STAGES)[name](spark, docs, empty_dir)
    if name == "best_fit_packing":
        result_df = result_df.filter("piece = 0")
    else:
        assert result_df.dtypes == docs.dtypes and set(result_df.collect()) <= set(
            docs.collect()
        )
    assert sorted((row.doc_id for row in result_df.collect()), key=str) == sorted(
        expected, key=str
    )


def test_run_deletes_superseded_stage_outputs_and_preserves_input(
    spark, sample_dir, monkeypatch
):
    input_files, files_exist_by_stage = [], []

    def spy_stage(_, docs, __):
        input_files.append(Path(mounted_path(docs.inputFiles()[0])))
        files_exist_by_stage.append([file.exists() for file in input_files])
        return docs

    monkeypatch.setattr("corpus_pipeline.STAGES", [("watch", spy_stage)] * 4)
    assert (
        run(spark, sample_dir).count()
        == read_table(spark, sample_dir, "documents").count()
    )
    assert files_exist_by_stage[-1] == [True, False, False, True]


def test_cli_writes_nearly_full_sequences_and_rejects_existing_output(
    spark, samples, tmp_path
):
    argv = [str(samples / "sf0.001"), str(tmp_path / "sequences")]
    main(argv)
    token_counts = [len(row.ids) // 4 for row in spark.read.parquet(argv[1]).collect()]
    assert max(token_counts) <= 2048 and sum(token_counts) > 0.9 * 2048 * len(
        token_counts
    )
    with pytest.raises(SystemExit):
        main(argv)


def test_empty_corpus_returns_no_sequences(spark, empty_dir):
    assert run(spark, empty_dir).collect() == []
