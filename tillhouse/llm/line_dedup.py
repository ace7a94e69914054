"""Remove exact and near-duplicate lines across a corpus, such as menus, footers and dated notices.

MinHash signatures are computed over each line's character shingles. Lines that match on a full LSH band become
candidates, candidates are verified by the exact Jaccard similarity of their shingle sets, and union-find merges
the verified pairs. Identical lines map to one node, identified by a 64-bit hash of their text.

Variants of a short line often share a band without meeting the threshold, so candidate pairs are never
materialized. Instead, a task verifies a tile (a block of a few hundred lines) with one matrix product and
returns a spanning forest.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    greatest,
    lit,
    ltrim,
    octet_length,
    posexplode,
    replace,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
)

from tillhouse.llm.arrays import (
    factorize,
    hash_tuples,
    to_list_array,
    mix64,
    sizes_to_offsets,
    find_runs,
    slice_by_size,
)
from tillhouse.llm.frames import (
    Save,
    keep,
    deduplicate_by_id,
    steps,
    select_texts,
    unwrap_columns,
    wrap_columns,
)
from tillhouse.llm.linking import link_in_tiles
from tillhouse.llm.shared_keys import Postings, SharedPostings, find_shared_keys
from tillhouse.llm.union_find import union_links, with_roots
from tillhouse.llm.words import WHITE_SPACE, text_chunks
from tillhouse.operators.joins import skew_safe_join

# Characters per MinHash batch, sized so the hashes stay in the CPU cache across all permutations.
_CHARACTERS_PER_BATCH = 1 << 16
_SHINGLE_BASE = 0x2545F4914F6CDD1D
_SHINGLES_PER_BATCH = 4096
# Minimum weight of a line in bytes, so that a tile's weight limit caps both its line count and its text size.
_LINE_OVERHEAD = 1024


@dataclass(frozen=True)
class LineSimilarity:
    """Similarity threshold and MinHash LSH settings for detecting duplicate lines.

    Shingles are character n-grams, compared by 64-bit hash. A line shorter than ``shingle_chars`` is one shingle.
    The defaults give 99.6% recall at the threshold and 99.99% at a similarity of 0.85.
    """

    threshold: float = 0.8
    shingle_chars: int = 5
    bands: int = 24
    rows_per_band: int = 7
    seed: int = 0
    lines_per_tile: int = 512

    def recall_at(self, jaccard: float) -> float:
        """Return the probability that two lines with this Jaccard similarity become candidates."""
        return 1 - (1 - jaccard**self.rows_per_band) ** self.bands

    def shingle_sets(self, lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each line's sorted, distinct shingle hashes as one flat array, and the size of each set."""
        sets, sizes = [], []
        for _, hashes, offsets in self.shingle_hashes(lines):
            for start, end in pairwise(offsets.tolist()):
                hashes[start:end].sort()
            is_first = np.append(True, hashes[1:] != hashes[:-1])
            is_first[offsets[:-1]] = True
            sets.append(hashes[is_first])
            sizes.append(np.add.reduceat(is_first, offsets[:-1], dtype=np.int64))
        return np.concatenate(sets), np.concatenate(sizes)

    def signatures(self, lines: pa.Array) -> np.ndarray:
        """Compute MinHash signatures, with one row per hash function and one column per line.

        Each permutation serves two bands, one with its minimum and one with its maximum (Ji et al., 2013).
        """
        rng = np.random.default_rng(self.seed)
        n_hashes = self.bands * self.rows_per_band
        multipliers = rng.integers(2**32, size=(n_hashes + 1) // 2, dtype=np.uint32) | 1
        signatures = np.empty((2 * len(multipliers), len(lines)), np.uint32)
        for batch, hashes, offsets in self.shingle_hashes(lines):
            hashes, permuted, starts = (
                hashes.astype(np.uint32),
                np.empty(len(hashes), np.uint32),
                offsets[:-1],
            )
            for multiplier, minima, maxima in zip(
                multipliers, signatures[::2, batch], signatures[1::2, batch]
            ):
                np.minimum.reduceat(
                    np.multiply(hashes, multiplier, out=permuted), starts, out=minima
                )
                np.maximum.reduceat(permuted, starts, out=maxima)
        return signatures[:n_hashes]

    def shingle_hashes(
        self, lines: pa.Array
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield each batch's slice of ``lines``, its shingle hashes (with duplicates) and their per-line offsets."""
        lines = pc.utf8_rpad(lines, self.shingle_chars, "\n")
        lengths = pc.utf8_length(lines).to_numpy()
        for batch in slice_by_size(lengths, _CHARACTERS_PER_BATCH):
            code_points = np.frombuffer(
                "".join(lines[batch].to_pylist()).encode("utf-32-le"), "<u4"
            ).astype(np.int64)
            hashes = code_points.copy()
            offsets = sizes_to_offsets(lengths[batch])
            for shift in range(1, self.shingle_chars):
                hashes *= _SHINGLE_BASE
                hashes[:-shift] += code_points[shift:]
            # Replace shingles that cross a line boundary with a copy of the line's first shingle.
            for offset_from_end in range(1, self.shingle_chars):
                hashes[offsets[1:] - offset_from_end] = hashes[offsets[:-1]]
            yield batch, mix64(hashes), offsets


def _build_band_postings(similarity: LineSimilarity, chunk: pa.RecordBatch) -> Postings:
    chunk = chunk.take(factorize(chunk["node"].to_numpy())[0])
    rows = similarity.signatures(chunk["text"]).reshape(similarity.rows_per_band, -1)
    keys = hash_tuples(row.astype(np.int64) for row in rows)
    return Postings(
        keys, np.tile(chunk["node"].to_numpy(), similarity.bands), np.zeros_like(keys)
    )


def _iter_bucket_members(found: SharedPostings) -> Iterator[pa.RecordBatch]:
    """Yield the members of each LSH bucket, deduplicating two-line buckets that hold the same pair."""
    distinct_rows = factorize(found.key ^ found.owner)[0]
    column_names = ["group", "node", "shared_bands"]
    bucket, node, _, _, bucket_sizes, first_node = (
        field[distinct_rows] for field in found
    )
    line_codes = factorize(node)[1]
    shared_bands = np.bincount(line_codes)[line_codes]
    in_large_bucket = bucket_sizes > 2
    yield pa.record_batch(
        [bucket[in_large_bucket], node[in_large_bucket], shared_bands[in_large_bucket]],
        column_names,
    )

    pair_keys = hash_tuples([first_node, node])
    pair_rows = np.flatnonzero(~in_large_bucket & (node != first_node))
    pair_rows = pair_rows[factorize(pair_keys[pair_rows])[0]]
    for member in (first_node, node):
        yield pa.record_batch(
            [pair_keys[pair_rows], member[pair_rows], shared_bands[pair_rows]],
            column_names,
        )


def jaccard_matrix(elements: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute pairwise Jaccard similarity for flattened sets of the given sizes. The diagonal is not meaningful."""
    order = np.argsort(elements, kind="stable")
    _, frequencies = find_runs(elements[order])
    rows = np.repeat(np.arange(len(sizes)), sizes)[
        order[np.repeat(frequencies > 1, frequencies)]
    ]
    frequencies = frequencies[frequencies > 1]
    overlap = np.zeros((len(sizes), len(sizes)))
    start = 0
    for batch_start in range(0, len(frequencies), _SHINGLES_PER_BATCH):
        counts = frequencies[batch_start : batch_start + _SHINGLES_PER_BATCH]
        columns = np.repeat(np.arange(len(counts)), counts)
        incidence = np.zeros((len(sizes), len(counts)), np.float32)
        incidence[rows[start : start + len(columns)], columns] = 1
        overlap += incidence @ incidence.T
        start += len(columns)
    return overlap / (sizes[:, None] + sizes - overlap)


def _iter_complete_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pending: list[pa.RecordBatch] = []
    for chunk in text_chunks(batches):
        buffer = pa.concat_batches([*pending, chunk])
        last_tile_start = int(find_runs(buffer["tile"].to_numpy())[0][-1])
        pending = [buffer[last_tile_start:]]
        if last_tile_start:
            yield buffer[:last_tile_start]
    yield from pending


def _verify_candidates(
    similarity: LineSimilarity, wording: DataFrame, tiles: DataFrame
) -> DataFrame:
    def verify_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_complete_tiles(batches):
            shingles, sizes = similarity.shingle_sets(chunk["text"])
            offsets, edges = sizes_to_offsets(sizes), []
            for start, end in pairwise(
                [*find_runs(chunk["tile"].to_numpy())[0].tolist(), len(chunk)]
            ):
                jaccard = jaccard_matrix(
                    shingles[offsets[start] : offsets[end]], sizes[start:end]
                )
                matches = np.array(np.nonzero(jaccard >= similarity.threshold))
                matches = matches[:, matches[0] < matches[1]]
                edges.append(
                    start
                    + (
                        matches
                        if matches.shape[1] <= end - start
                        else union_links(*matches)
                    )
                )
            yield pa.record_batch(
                list(union_links(*chunk["node"].to_numpy()[np.hstack(edges)])),
                ["left", "right"],
            )

    partitioned = (
        skew_safe_join(tiles, wording, ["node"])
        .repartition("tile")
        .sortWithinPartitions("tile")
    )
    return partitioned.mapInArrow(verify_partition, "left long, right long")


def _lines(texts: DataFrame) -> DataFrame:
    lines = texts.select(
        "doc_id", posexplode(split("text", "\n")).alias("line_no", "text")
    )
    return lines.filter(ltrim("text", lit(WHITE_SPACE)) != "").withColumn(
        "node", xxhash64("text")
    )


def _cluster_similar_lines(
    lines: DataFrame, n_lines: int, similarity: LineSimilarity, save: Save
) -> DataFrame:
    """Cluster ``n_lines`` (node, text) rows by similarity and return the (node, root) connected components."""
    with steps(lines.sparkSession) as save_temp:
        build_postings = partial(_build_band_postings, similarity)
        key_index, key_matches = find_shared_keys(
            lines, "node", build_postings, n_lines * similarity.bands, save_temp
        )
        members = save(
            key_index.read(
                key_matches,
                _iter_bucket_members,
                "group long, node long, shared_bands long",
            ).distinct()
        )
    candidates = skew_safe_join(
        lines, members.select("node").distinct(), ["node"], "left_semi"
    )
    line_texts = save(
        candidates.distinct().withColumn(
            "weight", greatest(octet_length("text"), lit(_LINE_OVERHEAD))
        )
    )
    verify = partial(_verify_candidates, similarity, line_texts.drop("weight"))
    tile_weight = similarity.lines_per_tile * _LINE_OVERHEAD
    # Prefer the line with the most shared bands as leader, since it is most likely the original.
    return link_in_tiles(
        members,
        line_texts.drop("text"),
        tile_weight,
        verify,
        -col("shared_bands"),
        save,
    )


def _drop_lines(text: Column, line_numbers: Column) -> Column:
    def remove_lines(texts: pa.Array, to_remove: pa.Array) -> pa.Array:
        lines = pc.split_pattern(texts.fill_null(""), "\n")
        counts = lines.value_lengths().to_numpy()
        rows = to_remove.value_parent_indices().to_numpy()
        keep_mask = np.ones(counts.sum(), bool)
        keep_mask[sizes_to_offsets(counts)[rows] + to_remove.flatten().to_numpy()] = (
            False
        )
        remaining = to_list_array(
            lines.flatten().filter(keep_mask),
            counts - np.bincount(rows, minlength=len(counts)),
        )
        return pc.binary_join(remaining, pa.scalar("\n", texts.type))

    # Marked nondeterministic only to stop the optimizer from evaluating the UDF twice when a filter uses its result.
    return arrow_udf(remove_lines, "string").asNondeterministic()(text, line_numbers)


def find_duplicate_lines(
    docs: DataFrame, similarity: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """Map each duplicate line (``doc_id``, ``line_no``) to the retained line (``kept_doc_id``, ``kept_line_no``).

    Lines are split on line feeds and numbered from 0. Each connected component of similar lines retains its first
    line by id and line number. Blank lines are never reported. Ids must be unique and non-null.
    """
    lines = _lines(select_texts(docs))
    with steps(docs.sparkSession) as save:
        positions = save(lines.drop("text"))
        roots = _cluster_similar_lines(
            lines.select("node", "text"), positions.count(), similarity, save
        )
        positions = with_roots(positions, "node", roots).select(
            "root", struct("doc_id", "line_no").alias("place")
        )
        first_occurrences = positions.groupBy("root").agg(
            F.min("place").alias("kept"), count("*").alias("lines")
        )
        duplicates = skew_safe_join(
            positions, first_occurrences.filter("lines > 1"), ["root"]
        ).filter("place != kept")
        return keep(
            duplicates.select("place.*", "kept.*").toDF(
                "doc_id", "line_no", "kept_doc_id", "kept_line_no"
            )
        )


def remove_duplicate_lines(
    docs: DataFrame, similarity: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """Remove the lines reported by ``find_duplicate_lines`` from each ``text``.

    Adds ``n_lines`` (before removal), ``n_removed`` and ``removed_lines``.

    Duplicates within a document are also removed. Blank lines and null texts are preserved, and a document with
    all lines removed is kept with empty text. Lines are compared in full, regardless of length. Rows with a null
    id are dropped, and duplicate ids count once (see ``deduplicate_by_id``). Other columns pass through unless an
    output column overwrites them. Empty input returns no rows.
    """
    docs = deduplicate_by_id(docs, "doc_id", "text")
    to_remove = col("lost")
    text = col("row.text").cast("string")
    duplicates = (
        find_duplicate_lines(docs, similarity)
        .groupBy("doc_id")
        .agg(collect_list("line_no").alias("lost"))
    )
    joined = wrap_columns(docs, "doc_id").join(duplicates, "doc_id", "left")
    newline_count = octet_length(text) - octet_length(replace(text, lit("\n")))
    return unwrap_columns(
        joined.withColumn(
            "shortened", _drop_lines(when(to_remove.isNotNull(), text), to_remove)
        ),
        text=when(to_remove.isNotNull(), col("shortened")).otherwise(text),
        n_lines=coalesce(newline_count + 1, lit(0)).cast("long"),
        n_removed=coalesce(array_size(to_remove), lit(0)).cast("long"),
        removed_lines=sort_array(coalesce(to_remove, array())),
    )
