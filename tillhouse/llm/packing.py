"""Bin-pack document pieces into as few training sequences as possible, without splitting them further.

Pieces are distributed round-robin into batches of bounded size, each with an even mix of lengths. Every batch is
packed by an island-model grouping genetic algorithm, with the islands arranged in a ring and run in separate tasks.
Between epochs, a shuffle migrates each island's best packing to the next island. The initial population includes a
plain best-fit decreasing solution and the best packing is always retained, so no batch does worse than that baseline.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    sort_array,
    struct,
)

from tillhouse.llm.arrays import sizes_to_offsets, find_runs
from tillhouse.llm.frames import (
    keep,
    get_shuffle_partitions,
    steps,
    unwrap_columns,
    wrap_columns,
)
from tillhouse.llm.genetic import Island

_POPULATION_SCHEMA = "batch long, island int, born_on int, rank int, sequences int, lengths binary, packing binary"
_INITIAL_ORDER_NOISE = 0.02


@dataclass(frozen=True)
class EvolutionConfig:
    """Genetic algorithm search budget for each batch. ``generations`` is per island per epoch."""

    pieces_per_batch: int = 4000
    islands: int = 3
    population: int = 4
    epochs: int = 3
    generations: int = 12
    seed: int = 0


def _evolve_island(
    evolution: EvolutionConfig, capacity: int, epoch: int, arrivals: pa.Table
) -> pa.Table:
    """Return an island's next population, plus a copy of its best packing to migrate to the next island."""
    rows = arrivals.sort_by(
        [("born_on", "ascending"), ("rank", "ascending")]
    ).to_pylist()
    batch_id = rows[0]["batch"]
    island_id = rows[0]["island"]
    lengths = rows[0]["lengths"]
    rng = np.random.default_rng([evolution.seed, batch_id, island_id, epoch])
    island = Island(np.frombuffer(lengths, "<i4").astype(np.int64), capacity, rng)
    if epoch:
        packings = [
            np.frombuffer(row["packing"], "<i4").astype(np.int64) for row in rows
        ]
    else:
        packings = [
            island.founder(_INITIAL_ORDER_NOISE * (island_id + i))
            for i in range(evolution.population)
        ]
    survivors = island.evolve(packings, evolution.population, evolution.generations)

    assignments = [
        *((island_id, packing) for packing in survivors),
        ((island_id + 1) % evolution.islands, survivors[0]),
    ]
    return pa.Table.from_pylist(
        [
            rows[0]
            | {"island": target_island, "born_on": island_id, "rank": rank}
            | {
                "sequences": packing.max() + 1,
                "packing": packing.astype("<i4").tobytes(),
            }
            for rank, (target_island, packing) in enumerate(assignments)
        ],
        arrivals.schema,
    )


def _gather_batch(members: pa.Table) -> pa.Table:
    members = members.sort_by("item")
    items = members["item"].to_numpy().astype("<i8")
    lengths = members["length"].to_numpy().astype("<i4")
    return pa.table(
        {
            "batch": members["batch"][:1],
            "items": [items.tobytes()],
            "lengths": [lengths.tobytes()],
        }
    )


def _assign_offsets(champion: pa.Table) -> pa.Table:
    """Assign contiguous offsets within each sequence, using the id of its first item as the sequence id."""
    best_row = champion.sort_by(
        [("sequences", "ascending"), ("born_on", "ascending")]
    ).to_pylist()[0]
    packing = np.frombuffer(best_row["packing"], "<i4")
    order = np.argsort(packing, kind="stable")
    items = np.frombuffer(best_row["items"], "<i8")[order]
    offsets = sizes_to_offsets(np.frombuffer(best_row["lengths"], "<i4")[order])
    starts = np.repeat(*find_runs(packing[order]))
    return pa.table(
        {
            "item": items,
            "sequence_id": items[starts],
            "offset": offsets[:-1] - offsets[starts],
        }
    )


def _compute_placements(
    items: DataFrame, capacity: int, evolution: EvolutionConfig
) -> DataFrame:
    """Return (item, sequence_id, offset) for (item, length) rows whose ids increase with length in each partition."""
    num_partitions = get_shuffle_partitions(items.sparkSession)
    num_batches = max(math.ceil(items.count() / evolution.pieces_per_batch), 1)
    # The upper bits of an item id hold its partition id. Hash them to vary each partition's round-robin starting batch.
    batched_items = items.withColumn(
        "batch", pmod(col("item") + F.hash(shiftright("item", 33)), lit(num_batches))
    )
    with steps(items.sparkSession) as save:
        batches = save(
            batched_items.groupBy("batch").applyInArrow(
                _gather_batch, "batch long, items binary, lengths binary"
            )
        )
        population = batches.selectExpr(
            "batch",
            f"explode(sequence(0, {evolution.islands - 1})) AS island",
            *[f"int(NULL) AS {name}" for name in ("born_on", "rank", "sequences")],
            "lengths",
            "binary(NULL) AS packing",
        )
        for epoch in range(evolution.epochs):
            # The rows are small but expensive to process, so repartition explicitly regardless of data size.
            islands = population.repartition(num_partitions, "batch", "island").groupBy(
                "batch", "island"
            )
            evolve = partial(_evolve_island, evolution, capacity, epoch)
            population = save(
                islands.applyInArrow(
                    lambda arrivals: evolve(arrivals), _POPULATION_SCHEMA
                )
            )
        best_packings = population.filter("rank = 0").join(
            batches.select("batch", "items"), "batch"
        )
        return keep(
            best_packings.groupBy("batch").applyInArrow(
                _assign_offsets, "item long, sequence_id long, offset long"
            )
        )


def pack_sequences(
    pieces: DataFrame,
    capacity: int = 2048,
    evolution: EvolutionConfig = EvolutionConfig(),
) -> DataFrame:
    """Assign each row a ``sequence_id`` and ``offset`` so that no sequence's total ``length`` exceeds ``capacity``.

    Offsets are contiguous from 0. Duplicate rows are packed independently. Rows whose length is null, negative
    or above the capacity cannot be packed and get nulls. Other columns, such as the ids from ``tokenize_documents``,
    pass through unless an output column overwrites them. Empty input returns an empty result.
    """
    by_length = wrap_columns(
        pieces, col("length").cast("long").alias("length")
    ).sortWithinPartitions("length")
    # Materialise the generated ids so that they remain stable if executors are lost.
    items = keep(by_length.withColumn("item", monotonically_increasing_id()))
    short_items = items.filter(col("length").between(0, capacity - 1)).select(
        "item", "length"
    )
    is_full = col("length").eqNullSafe(capacity)
    full_items = items.filter(is_full).withColumns(
        {"sequence_id": col("item"), "offset": lit(0).cast("long")}
    )
    packed_items = items.filter(~is_full).join(
        _compute_placements(short_items, capacity, evolution), "item", "left"
    )
    return unwrap_columns(
        full_items.unionByName(packed_items),
        sequence_id=col("sequence_id"),
        offset=col("offset"),
    )


def build_training_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated token ``ids``, plus ``doc_ids`` and ``offsets`` for masking."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed.filter("sequence_id IS NOT NULL")
        .groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )
