"""Remove passages that already occur in an earlier document, using prefix doubling.

A window can occur in two documents only if both its halves do, so only the shortest windows are counted
exhaustively. Adjacent repeated windows are combined into windows of twice the length, level by level, until none
repeats (Karp, Miller and Rosenberg, 1972). Later levels use the repeated windows' hashes and never read the text.
Windows are compared by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from contextlib import ExitStack
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    sort_array,
    struct,
    when,
)

from tillhouse.llm.arrays import (
    combine,
    factorize,
    sizes_to_offsets,
    positions_within_groups,
    concat_ranges,
)
from tillhouse.llm.frames import (
    estimate_word_count,
    keep,
    deduplicate_by_id,
    steps,
    select_texts,
    unwrap_columns,
    wrap_columns,
)
from tillhouse.llm.parcels import PARCELS_SCHEMA, count_records, pack, unpack
from tillhouse.llm.shared_keys import (
    SharedKeyCounter,
    Postings,
    SharedPostings,
    find_shared_keys,
)
from tillhouse.llm.words import split_words, text_chunks, window_hashes
from tillhouse.sources.lookups import literal_table

_SPANS_SCHEMA = "doc_id long, level long, start long, end long"


class _RepeatedWindows(NamedTuple):
    """Repeated windows ordered by document and position. ``is_copy`` flags those also found in an earlier document."""

    key: np.ndarray
    doc_id: np.ndarray
    place: np.ndarray
    block: np.ndarray
    is_copy: np.ndarray


def _to_global_positions(doc_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Encode (document, position) as one sort key, with documents in order of appearance and large gaps between them."""
    return (factorize(doc_ids)[1].astype(np.int64) << 32) + positions


def _build_window_postings(length: int, chunk: pa.RecordBatch) -> Postings:
    words = split_words(chunk["text"])
    counts = np.maximum(words.counts - length + 1, 0)
    keys = window_hashes(words.hashes(), length)[
        concat_ranges(sizes_to_offsets(words.counts)[:-1], counts)
    ]
    return Postings(
        keys,
        np.repeat(chunk["doc_id"].to_numpy(), counts),
        positions_within_groups(counts),
    )


def _pack_in_text_order(found: SharedPostings) -> Iterator[pa.RecordBatch]:
    order = np.argsort(_to_global_positions(found.owner, found.note))
    is_copy = (found.first_owner < found.owner).astype(np.int64)
    windows = _RepeatedWindows(found.key, found.owner, found.note, found.block, is_copy)
    yield pack([field[order] for field in windows], factorize(found.block)[1][order])


def _unpack_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[_RepeatedWindows]:
    for batch in batches:
        for row in range(len(batch)):
            yield _RepeatedWindows(*unpack(batch.slice(row, 1)))


def _extend_windows(
    census: SharedKeyCounter, step: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit a posting for each window combined with the one ``step`` words later, if that one also repeats."""
    for windows in _unpack_blocks(batches):
        positions = _to_global_positions(windows.doc_id, windows.place)
        right = np.searchsorted(positions, positions + step).clip(
            max=len(positions) - 1
        )
        left = np.flatnonzero(positions[right] == positions + step)
        extended = Postings(
            combine(windows.key[left], windows.key[right[left]]),
            windows.doc_id[left],
            windows.place[left],
        )
        yield census.post(extended, windows.block[left])


def _merge_duplicate_windows(
    length: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge overlapping or adjacent duplicate windows into spans."""
    for windows in _unpack_blocks(batches):
        doc_ids = windows.doc_id[windows.is_copy > 0]
        positions = windows.place[windows.is_copy > 0]
        if len(positions):
            breaks = np.flatnonzero(
                np.diff(_to_global_positions(doc_ids, positions)) > length
            )
            first = np.append(0, breaks + 1)
            last = np.append(breaks, len(positions) - 1)
            columns = [
                doc_ids[first],
                np.full(len(first), length),
                positions[first],
                positions[last] + length,
            ]
            yield pa.record_batch(columns, ["doc_id", "level", "start", "end"])


def find_duplicate_spans(
    docs: DataFrame,
    window: int = 13,
    *,
    seed_window: int | None = None,
    passes: int = 2,
) -> DataFrame:
    """Return the word ranges [``start``, ``end``) of each ``doc_id`` that are covered by duplicate windows.

    A window is a duplicate if the same word sequence occurs in a document with a smaller id. Ranges are reported
    per ``level``, the window length: ``window``, twice that and so on. The search starts with windows of
    ``seed_window`` words (default: half of ``window``), counted in ``passes`` passes. Ids must be unique and non-null.
    """
    spark = docs.sparkSession
    texts = select_texts(docs)
    length = math.ceil(window / 2) if seed_window is None else seed_window
    if not 1 <= length <= window:
        raise ValueError("The seed window must have between 1 and window words")

    spans = [literal_table(spark, [], _SPANS_SCHEMA)]
    with ExitStack() as counts_scope:
        save_counts = counts_scope.enter_context(steps(spark))
        build_postings = partial(_build_window_postings, length)
        counter, key_counts = find_shared_keys(
            texts,
            "doc_id",
            build_postings,
            estimate_word_count(texts),
            save_counts,
            passes,
        )
        while num_candidates := count_records(key_counts):
            with steps(spark) as save:
                repeated_windows = save(
                    counter.read(key_counts, _pack_in_text_order, PARCELS_SCHEMA)
                )
                counts_scope.close()
                if length >= window:
                    spans.append(
                        keep(
                            repeated_windows.mapInArrow(
                                partial(_merge_duplicate_windows, length), _SPANS_SCHEMA
                            )
                        )
                    )
                # Overlap the halves once so that one level equals ``window``, the removal threshold.
                step = min(length, window - length) if length < window else length
                counter, length = (
                    SharedKeyCounter.sized_for(spark, num_candidates),
                    length + step,
                )
                postings_df = repeated_windows.mapInArrow(
                    partial(_extend_windows, counter, step), PARCELS_SCHEMA
                )
                key_counts = counts_scope.enter_context(steps(spark))(
                    counter.tally(postings_df)
                )
    return reduce(DataFrame.union, spans)


def _remove_spans_from_chunk(chunk: pa.RecordBatch) -> pa.StructArray:
    words = split_words(chunk["text"])
    spans = chunk["spans"].flatten()
    row = chunk["spans"].value_parent_indices().to_numpy()
    word_offsets = sizes_to_offsets(words.counts)
    start, end = (
        word_offsets[row] + spans.field(name).to_numpy() for name in ("start", "end")
    )
    # Extend each span over its trailing whitespace, up to the next word or the end of its text.
    byte_ends = np.minimum(
        np.append(words.starts, len(words.data))[end], words.text_offsets[row + 1]
    )
    run_lengths = np.diff(
        np.stack([words.starts[start], byte_ends], axis=1).ravel(),
        prepend=0,
        append=len(words.data),
    )
    keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)

    removed_bytes = np.bincount(row, run_lengths[1::2], len(chunk)).astype(np.int64)
    buffers = map(
        pa.py_buffer,
        (words.text_offsets - sizes_to_offsets(removed_bytes), words.data[keep_mask]),
    )
    texts = pa.LargeStringArray.from_buffers(len(chunk), *buffers).cast(pa.string())
    return pa.StructArray.from_arrays([texts, words.counts], ["text", "n_words"])


def _cut(text: Column, spans: Column) -> Column:
    def remove_spans(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        chunks = text_chunks([pa.record_batch([texts, ranges], ["text", "spans"])])
        return pa.concat_arrays([_remove_spans_from_chunk(chunk) for chunk in chunks])

    return arrow_udf(remove_spans, "text string, n_words long")(text, spans)


def remove_duplicate_passages(
    docs: DataFrame,
    window: int = 13,
    *,
    seed_window: int | None = None,
    passes: int = 2,
) -> DataFrame:
    """Remove from each ``text`` every sequence of ``window`` words that also occurs under a smaller ``doc_id``.

    Duplicates are detected on the original input, and repeats within a single document are kept. Adds ``n_words``
    (before removal), ``n_removed``, ``removed_spans`` (word ranges) and ``longest_copy``: the highest level with
    a duplicate window, or 0, which distinguishes a shared footer from a copied article.

    Null and empty texts, and those shorter than a window, are unchanged; long texts are searched in full.
    Rows with a null id are dropped, and the rest are deduplicated by id (see ``deduplicate_by_id``).
    Other columns pass through, unless a result column replaces them. Empty input gives an empty result.
    """
    docs = deduplicate_by_id(docs, "doc_id", "text")
    is_removal_level = col("level") == window
    spans_by_doc = (
        find_duplicate_spans(docs, window, seed_window=seed_window, passes=passes)
        .groupBy("doc_id")
        .agg(
            sort_array(
                collect_list(when(is_removal_level, struct("start", "end")))
            ).alias("spans"),
            F.sum(when(is_removal_level, col("end") - col("start"))).alias("n_removed"),
            F.max("level").alias("longest"),
        )
    )
    docs_with_spans = (
        wrap_columns(docs, "doc_id")
        .join(spans_by_doc, "doc_id", "left")
        .fillna(0, ["n_removed", "longest"])
    )
    return unwrap_columns(
        docs_with_spans.withColumn(
            "cut", _cut(col("row.text").cast("string"), col("spans"))
        ),
        text=when(col("row.text").isNotNull(), col("cut.text")),
        n_words=col("cut.n_words"),
        n_removed=col("n_removed"),
        removed_spans=coalesce("spans", array()),
        longest_copy=col("longest"),
    )
