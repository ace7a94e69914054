"""Incrementally maintain large tables by reading and rewriting only the affected partitions."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, length, lit

from tillhouse.errors import TableError
from tillhouse.model.layers import OPS_LAYER
from tillhouse.operators.dedup import dedup
from tillhouse.operators.joins import skew_safe_join
from tillhouse.operators.merge import differing_rows
from tillhouse.operators.sizing import (
    estimate_tasks_from_count,
    repartition_by_size,
    estimate_tasks_from_files,
)
from tillhouse.sources.scratch import workspace
from tillhouse.sources.warehouse import Table


def refresh_distinct_values(
    source: Table, suffix: str, columns: Sequence[Column | str]
) -> DataFrame:
    """Return the distinct values of ``columns`` seen since ``source`` was last overwritten.

    The values are stored in a summary table, which each call updates incrementally from newly written files only.
    """
    summary = source.warehouse.table(OPS_LAYER, f"{source.name}_{suffix}")
    current = source.version()
    last_processed = summary.properties.get("through", 0)
    checkpoint = {"through": current.number}
    if last_processed < current.replaced_in:
        return summary.replace(
            source.read().select(*columns).distinct(), properties=checkpoint
        )
    if current.folders.keys() - source.version(last_processed).folders.keys():
        with workspace(source.spark) as save:
            new_values = save(
                source.written_since(last_processed)
                .select(*columns)
                .distinct()
                .subtract(summary.read())
            )
            if new_values.isEmpty():
                summary.set_properties(checkpoint)
            else:
                summary.append(new_values, properties=checkpoint)
    return summary.read()


def _id_prefix(key: str) -> Column:
    """Drop an id's last two characters. 100 consecutive ids usually share a day, so they need only one index entry."""
    return F.left(key, length(key) - 2).alias("block")


def id_partition_index(table: Table, key: str) -> DataFrame:
    """Refresh and return a compact (block, partition) index that maps string id prefixes to partitions."""
    return refresh_distinct_values(
        table, "ids", [_id_prefix(key), table.version().label().alias("partition")]
    )


def find_candidate_partitions(table: Table, key: str, keys_df: DataFrame) -> set[str]:
    """Return the partitions that may contain an id in ``keys_df``. Ids with an unindexed prefix match none."""
    matches = skew_safe_join(
        id_partition_index(table, key),
        keys_df.select(_id_prefix(key)).distinct(),
        ["block"],
        null_safe=True,
    )
    return {
        partition for (partition,) in matches.select("partition").distinct().collect()
    }


def filter_by_keys(df: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key is in ``keys_df``, using a null-safe semi join."""
    return skew_safe_join(
        df, keys_df.select(*keys).distinct(), keys, "left_semi", null_safe=True
    )


def intersect_keys(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the distinct keys present in both DataFrames, using null-safe equality."""
    return (
        left.select(*keys)
        .repartition(*keys)
        .intersect(right.select(*keys).repartition(*keys).distinct())
    )


def split_by_keys(df: DataFrame, keys_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into (matched, unmatched) rows with a null-safe join on ``keys_df``.

    No shuffle is needed when ``keys_df`` is small and materialized.
    """
    join = partial(skew_safe_join, df, keys_df, keys_df.columns, null_safe=True)
    return join("left_semi"), join("left_anti")


def replace_rows(
    table: Table,
    keys: Sequence[str],
    old_df: DataFrame,
    new_df: DataFrame,
    *,
    added: tuple[DataFrame, Collection[str]] | None = None,
    clustered: bool = False,
    stamps: Collection[str] = (),
    properties: Mapping[str, Any] | None = None,
) -> None:
    """Replace the existing rows ``old_df`` with the materialized rows ``new_df`` for the same keys.

    ``added`` holds rows with new keys, which are inserted without comparison, and their candidate partitions.
    They are shuffled by partition unless they are already ``clustered``.
    Any other partition is rewritten only if its rows change, ignoring the audit columns in ``stamps``.
    """
    partitions = table.partitions_of(
        differing_rows(old_df, new_df, [c for c in new_df.columns if c not in stamps])
    )
    if added:
        partitions.update(added[1])
    upserts = new_df.filter(table.version().label().isin(partitions))
    if added and clustered:
        upserts = table.cluster(upserts).unionByName(added[0])
    else:
        upserts = table.cluster(upserts.unionByName(added[0]) if added else upserts)
    # Unchanged rows are read from per-partition files, so they are already clustered.
    _, unchanged = split_by_keys(
        table.read(partitions), old_df.select(*keys).distinct()
    )
    merged = unchanged.unionByName(upserts, allowMissingColumns=True)
    table.replace_partitions(merged, partitions, clustered=True, properties=properties)


@dataclass(frozen=True)
class MergeRule:
    """Merge keys, row precedence and storage layout for an upsert. The rule name is saved as a table property.

    ``derive`` adds computed columns to the deduplicated rows, row by row. It must preserve its input columns
    so that existing rows can be ranked again in later merges; ``hidden`` columns are not exposed to SQL.
    If a key can move between partitions, ``moves_with`` is a non-null numeric expression that identifies each
    incoming row's partition. Otherwise ``partition_by`` must depend only on the key.
    """

    name: str
    keys: Sequence[str]
    precedence: Sequence[Column]
    derive: Callable[[DataFrame], DataFrame]
    partition_by: str
    moves_with: Column | None = None
    hidden: Sequence[str] = ()

    @property
    def moves(self) -> bool:
        """Whether rows with the same key may belong to different partitions."""
        return self.moves_with is not None


def _conflicting_keys(
    incoming: DataFrame, existing: DataFrame | None, rule: MergeRule, num_tasks: int
) -> DataFrame:
    """Return the incoming keys that already exist or whose rows span multiple partitions."""
    key_partitions = incoming.select(
        *rule.keys, (rule.moves_with if rule.moves else lit(0)).alias("_home")
    )
    if existing is not None:
        key_partitions = key_partitions.unionByName(
            existing.select(*rule.keys), allowMissingColumns=True
        )
        num_tasks = max(num_tasks, estimate_tasks_from_files(existing))
    incoming_count = count("_home")
    has_conflict = (incoming_count > 0) & (
        (incoming_count < count("*")) | (F.min("_home") != F.max("_home"))
    )
    keys_df = (
        repartition_by_size(key_partitions, rule.keys, num_tasks)
        .groupBy(*rule.keys)
        .agg(has_conflict.alias("_is_contested"))
    )
    return keys_df.filter("_is_contested").select(*rule.keys)


def _dedup_and_cluster(df: DataFrame, rule: MergeRule, num_tasks: int) -> DataFrame:
    """Deduplicate by precedence and add derived columns. All rows for a key must belong to one partition.

    A single shuffle co-locates each key's rows and clusters them by partition, before ``derive`` widens them.
    """
    keys = ["_home", *rule.keys]
    keyed_df = df.withColumn(
        "_home", rule.moves_with if rule.moves else expr(rule.partition_by)
    )
    return rule.derive(
        dedup(
            repartition_by_size(keyed_df, keys, num_tasks, in_order=True),
            keys,
            rule.precedence,
        ).drop("_home")
    )


def upsert_by_rule(
    table: Table,
    incoming: DataFrame,
    rule: MergeRule,
    *,
    rebuild: bool = False,
    properties: Mapping[str, Any] | None = None,
) -> None:
    """Upsert into ``table``, creating it if needed, and keep the highest-precedence row per key (null-safe).

    Merges are order-independent and idempotent: repeating one writes nothing. ``rebuild`` discards the
    existing rows, and is required to take over a table built by another job.
    """
    properties = {**(properties or {}), "rule": rule.name, "hidden": list(rule.hidden)}

    def deduplicate(candidates: DataFrame) -> DataFrame:
        return dedup(candidates, rule.keys, rule.precedence, few_repeats=True)

    is_first_load = rebuild or not table.exists()
    if not is_first_load and table.properties.get("rule") != rule.name:
        raise TableError(
            f"{table.name} was not built by the rule {rule.name!r} and must be rebuilt before a merge"
        )
    num_tasks = estimate_tasks_from_count(incoming)
    with workspace(table.spark) as save:
        if is_first_load:
            if rule.moves:
                multi_partition, single_partition = split_by_keys(
                    incoming, save(_conflicting_keys(incoming, None, rule, num_tasks))
                )
                incoming = single_partition.unionByName(deduplicate(multi_partition))
            deduped = _dedup_and_cluster(incoming, rule, num_tasks)
            table.replace(
                deduped,
                partition_by=rule.partition_by,
                clustered=True,
                properties=properties,
            )
        else:
            partitions = (
                find_candidate_partitions(table, rule.keys[0], incoming)
                if rule.moves
                else table.partitions_of(incoming)
            )
            existing = table.read(partitions)
            # Shuffle only the keys to detect conflicts, then materialize and compare only the conflicting rows.
            conflicting_keys = save(
                _conflicting_keys(incoming, existing, rule, num_tasks)
            )
            updates, inserts = split_by_keys(incoming, conflicting_keys)
            old_df = save(split_by_keys(existing, conflicting_keys)[0])
            new_df = save(
                rule.derive(
                    deduplicate(updates.unionByName(old_df.select(*updates.columns)))
                )
            )
            added = _dedup_and_cluster(inserts, rule, num_tasks), table.partitions_of(
                rule.derive(inserts)
            )
            replace_rows(
                table,
                rule.keys,
                old_df,
                new_df,
                added=added,
                clustered=True,
                properties=properties,
            )
    if rule.moves:
        id_partition_index(table, rule.keys[0])


def sync_derived_partitions(
    target: Table,
    source: Table,
    transform: Callable[..., DataFrame],
    partition_by: str,
    lookups: Sequence[Table] = (),
    *,
    relabel: Callable[[str], str] = str,
    clustered: bool = False,
) -> None:
    """Incrementally refresh ``target`` by applying ``transform`` to ``source`` and the lookup tables.

    The transform must map each source partition to the target partition given by ``relabel``. The target
    records the input versions it has processed, so only changed partitions are read and the next run
    completes an interrupted one. A change to any lookup table triggers a full recompute.
    """
    versions = {table.name: table.version().number for table in (source, *lookups)}
    lookup_dfs = [lookup.read(version=versions[lookup.name]) for lookup in lookups]
    checkpoint = target.properties.get("inputs", {})
    options = {"clustered": clustered, "properties": {"inputs": versions}}
    current = source.version(versions[source.name])
    previous = source.version(checkpoint.get(source.name, 0))
    if previous.number < current.replaced_in or any(
        checkpoint.get(t.name) != versions[t.name] for t in lookups
    ):
        target.replace(
            transform(source.read(version=current.number), *lookup_dfs),
            partition_by=partition_by,
            **options,
        )
    elif stale_partitions := {
        partition for _, partition in current.folders.items() ^ previous.folders.items()
    }:
        df = transform(
            source.read(stale_partitions, version=current.number), *lookup_dfs
        )
        target.replace_partitions(df, set(map(relabel, stale_partitions)), **options)
