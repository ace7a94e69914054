"""Exact Jaccard self-join on word shingles using vertical partitioning (Rong et al., ICDE 2017).

Shingles are ranked globally by ascending frequency, and the ranks are range-partitioned into fragments of
roughly equal size. Each document's shingle set is split into one segment per fragment. The overlap of two
documents is computed per fragment, and the partial counts are summed per pair.

Three lossless filters keep the cost well below quadratic. Shingles unique to one document cannot overlap, so
they only count toward the set size. Identical sets are deduplicated before the join. Prefix filtering keeps a
pair only if it shares a shingle early enough in the order for the remaining shingles to reach the threshold.
Shingles are compared by 64-bit hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    col,
    expr,
    get,
    least,
    percentile_approx,
    pmod,
    posexplode,
    struct,
)

from tillhouse.llm.arrays import (
    combine,
    hash_tuples,
    to_list_array,
    sizes_to_offsets,
    concat_ranges,
    find_runs,
)
from tillhouse.llm.frames import (
    Save,
    estimate_word_count,
    keep,
    deduplicate_by_id,
    steps,
    select_texts,
)
from tillhouse.llm.linking import link_groups, find_cross_component_pairs
from tillhouse.llm.shared_keys import Postings, SharedPostings, find_shared_keys
from tillhouse.llm.union_find import with_roots
from tillhouse.llm.words import split_words, text_chunks, window_hashes
from tillhouse.operators.joins import skew_safe_join

# A global rank is a log-scale frequency bucket (four per doubling) followed by this many hash bits.
_HASH_BITS = 55
_MAX_RANK = 2**63 - 1


class SimilarPairs(NamedTuple):
    """Result of the similarity self-join.

    ``links`` (left, right, overlap, jaccard) pairs representatives of distinct shingle sets, smaller id first.
    ``copies`` (doc_id, representative) lists documents whose shingle set is identical to that of a smaller id.
    """

    links: DataFrame
    copies: DataFrame


def _build_shingle_sets(width: int, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes as one flat array, and the size of each set."""
    words = split_words(texts, lower=True)
    hashes = words.hashes()
    text_starts = sizes_to_offsets(words.counts)[:-1]
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    shingles = window_hashes(hashes, width)
    for length in range(1, width):
        short_starts = text_starts[words.counts == length]
        shingles[short_starts] = hash_tuples(
            hashes[short_starts + offset] for offset in range(length)
        )
    shingles = shingles[concat_ranges(text_starts, counts)]
    rows = np.repeat(np.arange(len(texts)), counts)

    dedup_keys = combine(shingles, rows)
    order = np.argsort(dedup_keys)
    is_first = np.zeros(len(order), bool)
    is_first[order[find_runs(dedup_keys[order])[0]]] = True
    return shingles[is_first], np.bincount(rows[is_first], minlength=len(texts))


def _build_postings(width: int, chunk: pa.RecordBatch) -> Postings:
    shingles, sizes = _build_shingle_sets(width, chunk["text"])
    return Postings(
        shingles, np.repeat(chunk["doc_id"].to_numpy(), sizes), np.repeat(sizes, sizes)
    )


def _count_shingles(texts: DataFrame, width: int) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            yield pa.record_batch(
                [chunk["doc_id"], _build_shingle_sets(width, chunk["text"])[1]],
                ["doc_id", "n_shingles"],
            )

    return texts.mapInArrow(count_partition, "doc_id long, n_shingles long")


def _build_ranked_sets(
    threshold: Fraction, found: SharedPostings
) -> Iterator[pa.RecordBatch]:
    """Yield the sorted ranks of each document's shared shingles, skipping documents with too few to match."""
    frequency_buckets = (4 * np.log2(found.frequency)).astype(np.int64)
    ranks = (frequency_buckets << _HASH_BITS) | (found.key & (2**_HASH_BITS - 1))
    order = np.argsort(found.owner)
    starts, shared_counts = find_runs(found.owner[order])
    can_match = (
        shared_counts * threshold.denominator
        >= found.note[order[starts]] * threshold.numerator
    )
    starts, shared_counts = starts[can_match], shared_counts[can_match]
    if not len(starts):
        return
    nodes = found.owner[order[starts]]
    sizes = found.note[order[starts]]
    rank_sets = [
        np.sort(ranks[order[start : start + count]])
        for start, count in zip(starts, shared_counts)
    ]
    # A set containing a unique shingle cannot equal another set, so hash its node id instead.
    hash_inputs = [
        rank_set if len(rank_set) == size else node
        for rank_set, size, node in zip(rank_sets, sizes, nodes)
    ]
    digests = [
        hashlib.blake2b(value.tobytes(), digest_size=16).digest()
        for value in hash_inputs
    ]
    columns = [
        nodes,
        sizes,
        digests,
        to_list_array(np.concatenate(rank_sets), shared_counts),
    ]
    yield pa.record_batch(columns, ["node", "size", "digest", "ranks"])


class _PrefixFilterJoin:
    """Prefix-filter join over the materialized segments and prefixes of documents that could have a match."""

    def __init__(
        self,
        texts: DataFrame,
        width: int,
        threshold: float,
        fragments: int,
        passes: int,
        save: Save,
    ):
        if not 0 < threshold <= 1 or width < 1 or fragments < 1:
            raise ValueError(
                "The threshold must lie in (0, 1], and width and fragments must be positive"
            )
        self.threshold = Fraction(threshold).limit_denominator(1_000_000)
        with steps(texts.sparkSession) as save_temp:
            build_postings = partial(_build_postings, width)
            estimated_words = estimate_word_count(texts)
            key_index, key_matches = find_shared_keys(
                texts, "doc_id", build_postings, estimated_words, save_temp, passes
            )
            schema = "node long, size long, digest binary, ranks array<long>"
            sets = save(
                key_index.read(
                    key_matches, partial(_build_ranked_sets, self.threshold), schema
                )
            )

        representatives = sets.groupBy("digest").agg(F.min("node").alias("first"))
        node_mapping = skew_safe_join(
            sets.select("digest", "node"), representatives, ["digest"]
        )
        self.copies = save(
            node_mapping.filter("node != first")
            .select("node", "first")
            .toDF("doc_id", "representative")
        )
        distinct_sets = save(
            sets.drop("digest").join(
                self.copies, col("node") == col("doc_id"), "left_anti"
            )
        )
        self.segments = save(self._cut(distinct_sets, fragments))
        self.prefixes = self._prefixes(distinct_sets)

    @staticmethod
    def _cut(sets: DataFrame, fragments: int) -> DataFrame:
        # The pivots only affect load balancing, so sampling one arbitrary rank per set is enough.
        sampled_rank = get("ranks", pmod(F.hash("node"), F.size("ranks")))
        quantiles = [i / fragments for i in range(fragments)]
        pivots = sets.agg(percentile_approx(sampled_rank, quantiles)).first()[0] or [0]

        def build_segment(low: int, high: int) -> Column:
            return F.filter("ranks", lambda rank: (rank > low) & (rank <= high))

        segments = array(
            *[
                build_segment(low, high)
                for low, high in pairwise([-1, *pivots[1:], _MAX_RANK])
            ]
        )
        return sets.select(
            "node", "size", posexplode(segments).alias("fragment", "ranks")
        ).filter("size(ranks) > 0")

    def _prefixes(self, sets: DataFrame) -> DataFrame:
        """Explode each set's prefix into rows, with ``remain`` counting the shingles from that position onward."""
        min_overlap = expr(
            f"(size * {self.threshold.numerator} - 1) div {self.threshold.denominator} + 1"
        )
        prefix = F.slice("ranks", 1, (F.size("ranks") - min_overlap + 1).cast("int"))
        prefixes = sets.select(
            "node", "size", F.size("ranks").alias("shared"), prefix.alias("prefix")
        )
        exploded = prefixes.select(
            "node", "size", "shared", posexplode("prefix").alias("place", "group")
        )
        return exploded.select(
            "group",
            "node",
            "size",
            (col("shared") - col("place")).cast("long").alias("remain"),
        )

    def _reaches(self, overlap: Column, size_sum: Column) -> Column:
        return (
            overlap * self.threshold.denominator
            >= (size_sum - overlap) * self.threshold.numerator
        )

    def may_link(self, left: Column, right: Column) -> Column:
        """Check whether two sets can meet the threshold if these prefix rows hold their first common shingle."""
        return self._reaches(
            least(left["remain"], right["remain"]), left["size"] + right["size"]
        )

    @staticmethod
    def ideal_partner() -> Column:
        """Aggregate a shingle's prefix rows into a best-case match: minimum ``size`` and maximum ``remain``."""
        return struct(F.min("size").alias("size"), F.max("remain").alias("remain"))

    def links_among(self, pairs: DataFrame) -> DataFrame:
        """Sum each candidate pair's per-fragment overlaps and return the pairs that meet the threshold."""
        left_df = self.segments.toDF("left", "left_size", "fragment", "left_ranks")
        right_df = self.segments.toDF("right", "right_size", "fragment", "right_ranks")
        joined = skew_safe_join(
            skew_safe_join(pairs, left_df, ["left"]), right_df, ["right", "fragment"]
        )
        pair_overlaps = joined.groupBy("left", "right").agg(
            F.sum(F.size(array_intersect("left_ranks", "right_ranks"))).alias(
                "overlap"
            ),
            F.max(col("left_size") + col("right_size")).alias("sizes"),
        )
        overlap = col("overlap")
        size_sum = col("sizes")
        matches = pair_overlaps.filter(self._reaches(overlap, size_sum))
        return matches.select(
            "left",
            "right",
            "overlap",
            (overlap / (size_sum - overlap)).alias("jaccard"),
        )


def find_similar_pairs(
    docs: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    *,
    fragments: int = 8,
    passes: int = 2,
) -> SimilarPairs:
    """Find all similar pairs of distinct shingle sets, using the same rules as ``find_near_duplicate_groups``.

    A cluster of n near-duplicates has up to n * (n - 1) / 2 pairs, so prefer that function if you only need groups.
    """
    with steps(docs.sparkSession) as save:
        join = _PrefixFilterJoin(
            deduplicate_by_id(select_texts(docs), "doc_id", "text"),
            width,
            threshold,
            fragments,
            passes,
            save,
        )
        candidates = find_cross_component_pairs(
            join.prefixes.withColumn("root", col("node")), save, join
        )
        return SimilarPairs(keep(join.links_among(candidates)), keep(join.copies))


def _find_duplicate_roots(
    texts: DataFrame, threshold: float, width: int, fragments: int, passes: int
) -> DataFrame:
    """Map each document (``node``) connected to a smaller id to the smallest id in its component (``root``)."""
    with steps(texts.sparkSession) as save:
        join = _PrefixFilterJoin(texts, width, threshold, fragments, passes, save)
        # Prefer the set with the fewest rarer shingles as leader, since it is most likely the original.
        precedence = -col("remain") / col("size")
        roots = link_groups(join.prefixes, join.links_among, precedence, save, join)
        return keep(
            roots.union(
                with_roots(join.copies, "representative", roots).select(
                    "doc_id", "root"
                )
            )
        )


def find_near_duplicate_groups(
    docs: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    *,
    fragments: int = 8,
    passes: int = 2,
) -> DataFrame:
    """Return ``n_shingles`` and ``component_id`` (the smallest id in the connected component) per ``doc_id``.

    Shingles are the distinct sequences of ``width`` consecutive words in the full ``text``, with A-Z lowercased.
    A shorter text is a single shingle. Two documents match if their Jaccard similarity is at least ``threshold``.
    Shingles are counted in ``passes`` passes; more passes rescan the text but use less shuffle space.

    A null text or one without words has an empty set and matches nothing. Rows with a null id are dropped, and
    duplicate ids count once (see ``deduplicate_by_id``). Other columns are ignored. Empty input returns no rows.
    """
    texts = deduplicate_by_id(select_texts(docs), "doc_id", "text")
    roots = _find_duplicate_roots(texts, threshold, width, fragments, passes)
    return with_roots(_count_shingles(texts, width), "doc_id", roots).withColumnRenamed(
        "root", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    *,
    fragments: int = 8,
    passes: int = 2,
) -> DataFrame:
    """Keep the row with the smallest id per group (see ``find_near_duplicate_groups``), preserving all columns."""
    docs = deduplicate_by_id(docs, "doc_id", "text")
    duplicates = _find_duplicate_roots(
        select_texts(docs), threshold, width, fragments, passes
    )
    return docs.join(duplicates, docs["doc_id"] == duplicates["node"], "left_anti")
