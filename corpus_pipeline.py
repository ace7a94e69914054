"""Five-stage pipeline that turns raw documents into packed training sequences."""

from __future__ import annotations

import argparse
from collections.abc import Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, when

from tillhouse.llm.frames import (
    keep,
    deduplicate_by_id,
    steps,
    unwrap_columns,
    wrap_columns,
)
from tillhouse.llm.jaccard_join import drop_near_duplicates
from tillhouse.llm.line_dedup import remove_duplicate_lines
from tillhouse.llm.mixing import mix_documents, assign_cyclic_weights
from tillhouse.llm.packing import pack_sequences, build_training_sequences
from tillhouse.llm.quality import drop_low_quality, train_quality_classifier
from tillhouse.llm.queries import (
    SEQUENCE_TOKENS,
    SOURCE_WEIGHTS,
    read_table,
    get_tokenizer_file,
)
from tillhouse.llm.tokenizing import tokenize_documents
from tillhouse.llm.words import WORD_PATTERN
from tillhouse.session import build_session
from tillhouse.sources.storage import Folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the ``labels`` table in ``sf_dir``.

    Each row is scored on its text only, with null treated as empty. If there are no valid labels, all rows are kept.
    """
    return drop_low_quality(
        docs, train_quality_classifier(docs, read_table(spark, sf_dir, "labels"))
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near-duplicate lines, keeping the first occurrence, and drop documents left with no words.

    ``n_chars`` is recomputed for modified texts. Texts that were already null or empty are kept. Rows with a null
    ID are dropped, and the rest are deduplicated by ID.
    """
    deduped_df = remove_duplicate_lines(wrap_columns(docs, "doc_id", "text"))
    retained_df = deduped_df.filter(
        (col("n_removed") == 0) | col("text").rlike(WORD_PATTERN)
    )
    column_updates = {"text": col("text")}
    if "n_chars" in docs.columns:
        text_length = length("text").cast(docs.schema["n_chars"].dataType)
        column_updates["n_chars"] = when(col("n_removed") > 0, text_length).otherwise(
            col("row.n_chars")
        )
    return unwrap_columns(retained_df, **column_updates)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate group.

    Null and blank texts are never grouped and are kept. Rows with a null ID are dropped, and the rest are
    deduplicated by ID.
    """
    return drop_near_duplicates(docs, threshold=0.8, width=5)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the source weights, capping each source at three epochs.

    A null source is treated as a separate source. Rows with no words or a null ID are dropped, and the rest are
    deduplicated by ID.
    """
    docs = deduplicate_by_id(docs, "doc_id", "text")
    return mix_documents(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), share=1.0, most_epochs=3
    )


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and pack the chunks and their token ``ids`` into training sequences.

    A null text yields only the end-of-text token. Rows with a null ID are packed like any other.
    """
    packed_df = pack_sequences(
        tokenize_documents(docs, get_tokenizer_file(), SEQUENCE_TOKENS), SEQUENCE_TOKENS
    )
    return packed_df.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("ngram_jaccard_join", deduplicate_documents),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all ``STAGES`` to the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    with ExitStack() as stack:
        for _, stage in upstream_stages:
            # Delete each output as soon as the next is written, so at most two copies of the corpus are stored.
            with stack.pop_all():
                docs = stack.enter_context(steps(spark))(stage(spark, docs, sf_dir))
        return keep(final_stage(spark, docs, sf_dir))


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line or spark-submit, and write one row per training sequence."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "corpus", help="a folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the sequences")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    if Folder(spark, args.output).exists():
        parser.error(f"{args.output} exists already")
    build_training_sequences(run(spark, args.corpus)).write.parquet(args.output)


if __name__ == "__main__":
    main()
