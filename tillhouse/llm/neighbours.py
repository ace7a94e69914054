"""Approximate nearest neighbour search by inner product, using multiprobe p-stable locality-sensitive hashing.

Every row is inserted into each hash table. Buckets are grouped into *cells* of bounded size, and a query is routed
only to the cells containing the buckets it probes. Candidates are scored exactly within each cell, then the top
matches from all tables are merged per query. A cell skewed by many similar vectors is split, and its queries are
replicated to every part. Ties go to the smallest ids, so a search can skip the remaining duplicates of a vector.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    hypot,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tillhouse.llm.arrays import (
    hash_to_bucket,
    to_list_array,
    mix64,
    positions_within_groups,
    find_runs,
    slice_by_size,
)
from tillhouse.llm.frames import keep, get_shuffle_partitions
from tillhouse.llm.stable_hashing import StableHashing
from tillhouse.llm.vectors import (
    filter_valid_vectors,
    row_norms,
    to_matrix,
    paired_dot_products,
    most_common_dimension,
    select_vectors,
)
from tillhouse.operators.joins import skew_safe_join
from tillhouse.operators.running import running_totals

ROWS_PER_CELL = 16_384
_SCORES_PER_BATCH = 1 << 20
_QUERIES_PER_BATCH = 1024
_SHORTLISTS_SCHEMA = "query_id long, vec_ids array<long>, scores array<double>"


class _Matches(NamedTuple):
    query: np.ndarray
    vec_id: np.ndarray
    score: np.ndarray

    @classmethod
    def none(cls) -> _Matches:
        return cls(*np.empty((2, 0), np.int64), np.empty(0))

    def best(self, k: int) -> _Matches:
        """Return the top ``k`` distinct matches per query in rank order, breaking ties by smaller id."""
        order = np.lexsort((self.vec_id, -self.score, self.query))
        is_new = np.ones(len(order), bool)
        is_new[1:] = (np.diff(self.query[order]) != 0) | (
            np.diff(self.vec_id[order]) != 0
        )
        order = order[is_new]
        order = order[positions_within_groups(find_runs(self.query[order])[1]) < k]
        return _Matches(*(field[order] for field in self))

    def shortlists(self) -> pa.RecordBatch:
        starts, sizes = find_runs(self.query)
        list_columns = [
            to_list_array(field, sizes) for field in (self.vec_id, self.score)
        ]
        return pa.record_batch(
            [self.query[starts], *list_columns], ["query_id", "vec_ids", "scores"]
        )


def _rerank(
    queries: pa.Table,
    rows: pa.Table,
    blocks: Iterable[tuple[np.ndarray, np.ndarray]],
    k: int,
) -> _Matches:
    """Return the top ``k`` matches per query. Each block is a (query indices, row indices) pair to score."""
    query_matrix = to_matrix(queries["embedding"])
    row_matrix = to_matrix(rows["embedding"])
    vec_ids = rows["vec_id"].to_numpy()
    # The matrix product is only a prefilter, with a tolerance for rounding error. Final scores are computed per pair.
    tolerance = 1e-9 * row_norms(query_matrix).ravel() * row_norms(row_matrix).max()
    thresholds = np.full(len(query_matrix), -np.inf)
    buffered = [_Matches.none()]
    num_pending = 0
    for query_indices, row_indices in blocks:
        for batch_slice in slice_by_size(
            np.full(len(query_indices), len(row_indices)), _SCORES_PER_BATCH
        ):
            batch_indices = query_indices[batch_slice]
            scores = query_matrix[batch_indices] @ row_matrix[row_indices].T
            if len(row_indices) > k:
                thresholds[batch_indices] = np.maximum(
                    thresholds[batch_indices], np.partition(scores, -k, axis=1)[:, -k]
                )
            query_idx, row_idx = np.nonzero(
                scores
                >= (thresholds[batch_indices] - tolerance[batch_indices])[:, None]
            )
            query_idx = batch_indices[query_idx]
            row_idx = row_indices[row_idx]
            buffered.append(
                _Matches(
                    query_idx,
                    vec_ids[row_idx],
                    paired_dot_products(query_matrix, query_idx, row_matrix, row_idx),
                )
            )
            num_pending += len(query_idx)
            if num_pending > _SCORES_PER_BATCH:
                buffered = [_Matches(*map(np.concatenate, zip(*buffered))).best(k)]
                num_pending = 0
    candidates = _Matches(*map(np.concatenate, zip(*buffered)))
    meets_threshold = candidates.score >= (thresholds - 2 * tolerance)[candidates.query]
    top_k = _Matches(*(field[meets_threshold] for field in candidates)).best(k)
    return top_k._replace(query=queries["vec_id"].to_numpy()[top_k.query])


def _merged(shortlists: DataFrame, k: int, exclude_own: bool) -> DataFrame:
    """Merge and rank each query's shortlists. A task holds only one batch and one incomplete query in memory."""

    def to_ranked_batch(matches: _Matches) -> pa.RecordBatch:
        ranks = (
            positions_within_groups(find_runs(matches.query)[1]).astype(np.int32) + 1
        )
        return pa.record_batch(
            [matches.query, ranks, *matches[1:]],
            ["query_id", "rank", "vec_id", "score"],
        )

    def merge_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = _Matches.none()
        for batch in batches:
            query_ids = batch["query_id"].to_numpy()
            sizes = batch["vec_ids"].value_lengths().to_numpy()
            flattened = (
                batch[name].flatten().to_numpy() for name in ("vec_ids", "scores")
            )
            incoming = _Matches(np.repeat(query_ids, sizes), *flattened)
            is_allowed = (incoming.query != incoming.vec_id) | (not exclude_own)
            top_k = _Matches(
                *(
                    np.append(old, new[is_allowed])
                    for old, new in zip(pending, incoming)
                )
            ).best(k)
            is_last_query = top_k.query == query_ids[-1]
            pending = _Matches(*(field[is_last_query] for field in top_k))
            yield to_ranked_batch(_Matches(*(field[~is_last_query] for field in top_k)))
        yield to_ranked_batch(pending)

    by_query = shortlists.repartition("query_id").sortWithinPartitions("query_id")
    return by_query.mapInArrow(
        merge_batches, "query_id long, rank int, vec_id long, score double"
    )


def _find_exact_neighbours(rows: DataFrame, sample: pa.Table, k: int) -> DataFrame:
    """Find the exact nearest neighbours for a bounded sample of queries in a single scan of all rows."""

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _rerank(
                sample, batch, [(np.arange(len(sample)), np.arange(len(batch)))], k + 1
            ).shortlists()

    return _merged(
        rows.mapInArrow(score_batches, _SHORTLISTS_SCHEMA), k, exclude_own=True
    )


def _sample_vectors(vectors: DataFrame, sample_size: int, seed: int) -> pa.Table:
    return (
        vectors.orderBy(xxhash64("vec_id", lit(seed)), "vec_id")
        .limit(sample_size)
        .toArrow()
        .sort_by("vec_id")
    )


def _with_duplicate_rank(vectors: DataFrame) -> DataFrame:
    """Add ``equals_before``, the number of rows with a smaller id and the same 64-bit embedding hash."""
    digests = vectors.select("vec_id", xxhash64("embedding").alias("digest"))
    ranked = running_totals(digests, ["vec_id"], {"place": lit(1)}, ["digest"])
    duplicates = keep(
        ranked.filter("place > 1").selectExpr("vec_id", "place - 1 AS equals_before")
    )
    return vectors.join(duplicates, "vec_id", "left").fillna(0, ["equals_before"])


@dataclass(frozen=True)
class NeighbourIndex:
    """The indexed ``rows`` and their ``entries`` in all hash tables. Both include the ``equals_before`` column."""

    hashing: StableHashing
    dimension: int
    cells: int
    rows_per_cell: int
    rows: DataFrame
    entries: DataFrame


def _assign_cells(buckets: np.ndarray, table: int, num_cells: int) -> np.ndarray:
    return table * num_cells + hash_to_bucket(mix64(buckets), num_cells)


def build_index(
    embeddings: DataFrame,
    k: int = 20,
    *,
    recall: float = 0.96,
    tables: int = 8,
    max_probes: int = 128,
    tuning_queries: int = 256,
    rows_per_cell: int = ROWS_PER_CELL,
    seed: int = 0,
) -> NeighbourIndex:
    """Index (vec_id, embedding) rows, tuning the hashing for a target ``recall`` of the ``k`` nearest neighbours.

    Tuning compares a seeded sample of ``tuning_queries`` rows against all rows; only the sample and its true
    neighbours are collected to the driver. Vectors are excluded if they are null or zero, differ from the most
    common dimension, or contain a null or non-finite component. Rows with a null id are dropped, and the rest are
    deduplicated by id (see ``deduplicate_by_id``). Other columns are ignored. Empty input produces an empty index.
    """
    spark = embeddings.sparkSession
    vectors = select_vectors(embeddings)
    dimension = most_common_dimension(vectors)
    rows = keep(_with_duplicate_rank(filter_valid_vectors(vectors, dimension)))
    norm = aggregate("embedding", lit(0.0), lambda acc, x: hypot(acc, x))
    row_count, max_norm = rows.agg(count("*"), F.max(norm)).first()

    hashing = StableHashing(max_norm or 1.0, tables, probes=max_probes, seed=seed)
    if row_count > 1:
        sample = _sample_vectors(rows, tuning_queries, seed)
        exact_neighbours = broadcast(
            keep(
                _find_exact_neighbours(
                    rows.filter(col("equals_before") <= k), sample, k
                )
            )
        )
        ground_truth = (
            rows.join(exact_neighbours, "vec_id")
            .toArrow()
            .sort_by([("query_id", "ascending"), ("rank", "ascending")])
        )
        query_indices = np.searchsorted(
            sample["vec_id"].to_numpy(), ground_truth["query_id"].to_numpy()
        )
        hashing = hashing.tuned(
            to_matrix(sample["embedding"]),
            query_indices,
            to_matrix(ground_truth["embedding"]),
            row_count,
            recall,
        )
    num_cells = max(
        math.ceil(2 * row_count / rows_per_cell),
        math.ceil(get_shuffle_partitions(spark) / tables),
    )

    def build_entries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = hashing.lift_rows(to_matrix(batch["embedding"]))
            for table in range(hashing.tables):
                buckets = hashing.buckets(points, table)
                yield pa.record_batch(
                    [*batch.columns, buckets, _assign_cells(buckets, table, num_cells)],
                    entry_schema.names,
                )

    entry_schema = rows.select(
        "*", *[lit(None).cast("long").alias(name) for name in ("bucket", "cell")]
    ).schema
    return NeighbourIndex(
        hashing,
        dimension,
        num_cells,
        rows_per_cell,
        rows,
        keep(rows.mapInArrow(build_entries, entry_schema)),
    )


def _plan_probes(
    queries: DataFrame, hashing: StableHashing, num_cells: int
) -> DataFrame:
    """Return one row per query and probed cell, listing the buckets to probe there in priority order."""
    probe_columns = [
        lit(None).cast("long").alias("cell"),
        lit(None).cast("array<long>").alias("buckets"),
    ]
    schema = queries.select("*", *probe_columns).schema

    def generate_probes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (
            chunk
            for input_batch in batches
            for chunk in pa.table(input_batch).to_batches(_QUERIES_PER_BATCH)
        ):
            points = hashing.lift_queries(to_matrix(batch["embedding"]))
            for table in range(hashing.tables):
                sequences = hashing.probe_sequences(points, table)
                buckets = sequences.ravel()
                query_idx = np.repeat(np.arange(len(batch)), sequences.shape[1])
                group_keys = (
                    _assign_cells(buckets, table, num_cells) * len(batch) + query_idx
                )
                order = np.argsort(group_keys, kind="stable")
                starts, sizes = find_runs(group_keys[order])
                cell_ids, query_idx = np.divmod(group_keys[order[starts]], len(batch))
                columns = [
                    *batch.take(query_idx).columns,
                    cell_ids,
                    to_list_array(buckets[order], sizes),
                ]
                yield pa.record_batch(columns, schema.names)

    return queries.mapInArrow(generate_probes, schema)


def search(
    index: NeighbourIndex, queries: DataFrame, k: int = 20, *, exclude_own: bool = True
) -> DataFrame:
    """Return the top ``k`` matches found for each (vec_id, embedding) query as query_id, rank, vec_id and score.

    The score is the exact inner product in double precision, and ties are broken by smaller id. With
    ``exclude_own``, the indexed row with the query's id is excluded. A query whose probes find fewer than
    ``k`` matches falls back to a full scan, so it gets ``k`` results whenever the index has enough rows.
    Queries are validated and deduplicated in the same way as rows in ``build_index``.
    """
    queries = keep(filter_valid_vectors(select_vectors(queries), index.dimension))
    shortlist_size = k + exclude_own

    def probe_cell(cell_queries: pa.Table, cell_entries: pa.Table) -> pa.Table:
        if not len(cell_queries) or not len(cell_entries):
            return pa.table(_Matches.none().shortlists())
        cell_entries = cell_entries.sort_by("bucket")
        probes = cell_queries["buckets"].combine_chunks()
        entry_buckets = cell_entries["bucket"].to_numpy()
        probed_buckets = probes.flatten().to_numpy()
        order = np.argsort(probed_buckets, kind="stable")
        starts, _ = find_runs(probed_buckets[order])
        queries_by_bucket = np.split(
            probes.value_parent_indices().to_numpy()[order], starts[1:]
        )
        lows, highs = (
            np.searchsorted(entry_buckets, probed_buckets[order[starts]], side)
            for side in ("left", "right")
        )
        # Score large buckets first, since they raise the pruning threshold the most for later candidates.
        by_size = np.argsort(lows - highs)
        blocks = (
            (queries_by_bucket[i], np.arange(lows[i], highs[i]))
            for i in by_size
            if lows[i] < highs[i]
        )
        return pa.table(
            _rerank(cell_queries, cell_entries, blocks, shortlist_size).shortlists()
        )

    def search_cells(probe_plan: DataFrame, entries: DataFrame) -> DataFrame:
        """Cogroup and score each cell's queries and index entries, splitting both sides into bounded blocks."""
        entries = entries.filter(col("equals_before") < shortlist_size).drop(
            "equals_before"
        )
        num_blocks = ceil(count("*") / index.rows_per_cell)
        query_block_counts = probe_plan.groupBy("cell").agg(num_blocks.alias("shifts"))
        block_counts = keep(
            query_block_counts.join(
                entries.groupBy("cell").agg(num_blocks.alias("parts")), "cell"
            )
        )
        sides = []
        for df, salt_col, other_salt_col in (
            (probe_plan, "shift", "part"),
            (entries, "part", "shift"),
        ):
            salted = skew_safe_join(df, block_counts, ["cell"]).withColumn(
                salt_col, pmod(xxhash64("vec_id"), f"{salt_col}s")
            )
            replicated = salted.withColumn(
                other_salt_col,
                explode(sequence(lit(0).cast("long"), col(f"{other_salt_col}s") - 1)),
            )
            sides.append(
                replicated.drop("shifts", "parts").groupBy("cell", "part", "shift")
            )
        return sides[0].cogroup(sides[1]).applyInArrow(probe_cell, _SHORTLISTS_SCHEMA)

    probe_plan = keep(_plan_probes(queries, index.hashing, index.cells))
    matches = keep(_merged(search_cells(probe_plan, index.entries), k, exclude_own))
    complete_ids = matches.filter(col("rank") == k).select(
        col("query_id").alias("vec_id")
    )
    fallback_queries = keep(queries.join(complete_ids, "vec_id", "left_anti"))
    if fallback_queries.isEmpty():
        return matches

    bucket = lit(0).cast("long")
    all_rows = index.rows.withColumns(
        {"bucket": bucket, "cell": pmod(xxhash64("vec_id"), lit(index.cells))}
    )
    replicated_queries = fallback_queries.withColumn(
        "cell", explode(sequence(bucket, bucket + index.cells - 1))
    )
    scan_results = search_cells(
        replicated_queries.withColumn("buckets", array(bucket)), all_rows
    )
    return matches.join(
        fallback_queries, matches["query_id"] == fallback_queries["vec_id"], "left_anti"
    ).union(_merged(scan_results, k, exclude_own))


def measure_recall(
    index: NeighbourIndex,
    queries: DataFrame,
    matches: DataFrame,
    k: int = 20,
    *,
    sample_size: int = 1000,
    seed: int = 1,
) -> float:
    """Estimate recall@k of ``matches`` by brute-force search over a sample of queries, excluding self-matches."""
    sample = _sample_vectors(
        filter_valid_vectors(select_vectors(queries), index.dimension),
        sample_size,
        seed,
    )
    if not len(sample):
        return 1.0
    hits = (
        _find_exact_neighbours(index.rows, sample, k)
        .drop("rank")
        .join(matches, ["query_id", "vec_id"], "left")
    )
    return hits.agg(
        coalesce(avg(col("rank").isNotNull().cast("double")), lit(1.0))
    ).first()[0]
