"""Queries that run each corpus operator on a directory of Parquet tables with production settings.

The directory contains ``documents``, ``labels``, ``pages`` and ``embeddings``. Results contain digests instead
of texts and token ids, so that two runs are cheap to compare.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    length,
    lit,
    regexp_replace,
    sha2,
    trim,
    when,
)

from tillhouse.llm.embedding_dedup import find_near_duplicate_vectors
from tillhouse.llm.frames import select_texts
from tillhouse.llm.jaccard_join import find_near_duplicate_groups
from tillhouse.llm.language_model import score_texts, train_language_model
from tillhouse.llm.line_dedup import remove_duplicate_lines
from tillhouse.llm.mixing import plan_mix, assign_cyclic_weights
from tillhouse.llm.neighbours import build_index, search
from tillhouse.llm.packing import pack_sequences
from tillhouse.llm.quality import score_quality, train_quality_classifier
from tillhouse.llm.substring_dedup import remove_duplicate_passages
from tillhouse.llm.tokenizing import tokenize_documents
from tillhouse.llm.warc import PAGE_ID_FIELD, read_warc, resolve_revisits, write_warc
from tillhouse.sources.scratch import scratch_folder

SOURCE_WEIGHTS = (5, 2, 1)
SEQUENCE_TOKENS = 2048


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def get_tokenizer_file(tokenizer_dir: str | None = None) -> str:
    """Return the path of the byte-level BPE definition in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
    )


def _is_held_out(num_folds: int) -> Column:
    """Deterministically flag one in ``num_folds`` documents as held out from training for evaluation."""
    return (
        (crc32(col("doc_id").cast("string")) % num_folds)
        .eqNullSafe(1)
        .alias("held_out")
    )


def language_model_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Compute each document's log probability under a Kneser-Ney trigram model trained on 80% of the documents."""
    docs = read_table(spark, corpus_dir, "documents")
    model = train_language_model(docs.filter(~_is_held_out(5)), order=3)
    return score_texts(docs, model).select(
        "doc_id",
        _is_held_out(5),
        "n_tokens",
        "n_known",
        lit(model.words.total).cast("long").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def web_archive_round_trip(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Write all pages to WARC, duplicate payloads as revisits, and read their metadata back with the salvage reader."""
    warc_dir = scratch_folder(spark, "warc")
    write_warc(read_table(spark, corpus_dir, "pages"), warc_dir)
    page_id = col("fields")[PAGE_ID_FIELD].cast("long")
    records = read_warc(spark, warc_dir).records.withColumns(
        {
            "page_id": page_id,
            "stored_page_id": page_id,
            "payload_bytes": length("payload").cast("long"),
        }
    )
    return resolve_revisits(
        records, ["stored_page_id", "payload_bytes", "payload_digest"]
    ).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        when(col("record_type") == "revisit", col("stored_page_id")).alias("refers_to"),
    )


def quality_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, training on the labels of two thirds of them."""
    docs = select_texts(read_table(spark, corpus_dir, "documents"))
    labels = read_table(spark, corpus_dir, "labels")
    classifier = train_quality_classifier(docs, labels.filter(~_is_held_out(3)))
    return score_quality(docs, classifier).select(
        "doc_id", _is_held_out(3), "score", "predicted"
    )


def near_duplicate_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using a Jaccard threshold of 0.8 on five-word shingles."""
    return find_near_duplicate_groups(
        read_table(spark, corpus_dir, "documents"), threshold=0.8, width=5
    )


def deduplicated_lines(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Remove exact and near duplicates of earlier lines; report the removed lines and a digest of each cleaned text."""
    cleaned = remove_duplicate_lines(
        select_texts(read_table(spark, corpus_dir, "documents"))
    )
    text_digest = sha2(coalesce("text", lit("")), 256)
    return cleaned.select(
        "doc_id",
        "n_lines",
        "n_removed",
        "removed_lines",
        text_digest.alias("kept_sha256"),
    )


def deduplicated_passages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Remove 13-grams found in earlier documents; report removed word counts and a digest of the remaining words."""
    cleaned = remove_duplicate_passages(
        select_texts(read_table(spark, corpus_dir, "documents")), window=13
    )
    single_spaced = regexp_replace(
        coalesce("text", lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "
    )
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(trim(single_spaced), 256).alias("kept_sha256"),
        "longest_copy",
    )


def packed_sequences(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize the documents, pack them into 2,048-token sequences and return the placement of each piece."""
    pieces = tokenize_documents(
        read_table(spark, corpus_dir, "documents"),
        get_tokenizer_file(tokenizer_dir),
        SEQUENCE_TOKENS,
    )
    return pack_sequences(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def nearest_neighbours(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every twentieth id, excluding self-matches."""
    embeddings = read_table(spark, corpus_dir, "embeddings")
    return search(
        build_index(embeddings, k=20), embeddings.filter(col("vec_id") % 20 == 0), k=20
    )


def near_duplicate_embeddings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each embedding's links and group at a cosine threshold of 0.9, flagging the one to keep per group."""
    return find_near_duplicate_vectors(
        read_table(spark, corpus_dir, "embeddings"), threshold=0.9
    )


def source_mix(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Plan how many words to take from each document for a corpus-sized mix, capped at three epochs per source."""
    docs = read_table(spark, corpus_dir, "documents")
    plan = plan_mix(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), share=1.0, most_epochs=3
    )
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "repeats"
    )
