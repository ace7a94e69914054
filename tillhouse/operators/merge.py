"""Keyed merges with the semantics of SQL's MERGE, expressed as joins, and their audits."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, least, lit, struct, when

from tillhouse.errors import AmbiguousMergeError
from tillhouse.functions.measures import total
from tillhouse.operators.joins import skew_safe_join
from tillhouse.sources.scratch import materialize

# Target column -> source column or expression over the source.
Assignments = Mapping[str, Column | str]


@dataclass(frozen=True)
class MergeCounts:
    """What merging a source into a target would do, and the stored ``matched_keys`` that it would update."""

    target_rows: int
    source_rows: int
    unmatched_source_rows: int
    matched_target_rows: int
    ambiguous_keys: int
    matched_keys: DataFrame | None = field(default=None, compare=False)


def _counts_by_side(
    first: DataFrame, second: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Each distinct value of ``columns``, nulls equal, with its row counts ``_first`` and ``_second``."""
    both = first.select(*columns, lit(True).alias("_is_first")).unionByName(
        second.select(*columns, lit(False).alias("_is_first"))
    )
    return both.groupBy(*columns).agg(
        count_if("_is_first").alias("_first"),
        count_if(~col("_is_first")).alias("_second"),
    )


def count_matches(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    *,
    null_safe: bool = False,
) -> MergeCounts:
    """Size up a merge in one pass over the key columns."""
    in_target = col("_first")
    in_source = col("_second")
    matched = (in_target > 0) & (in_source > 0)
    if not null_safe:
        for key in keys:
            matched &= col(key).isNotNull()
    per_key = materialize(_counts_by_side(target, source, keys))
    counts = per_key.agg(
        total(in_target).alias("target_rows"),
        total(in_source).alias("source_rows"),
        total(when(~matched, in_source)).alias("unmatched_source_rows"),
        total(when(matched, in_target)).alias("matched_target_rows"),
        count_if(matched & (in_source > 1)).alias("ambiguous_keys"),
    )
    return MergeCounts(
        **counts.first().asDict(), matched_keys=per_key.filter(matched).select(*keys)
    )


def _resolve_assignments(
    target: DataFrame, assignments: Assignments | None
) -> dict[str, Column]:
    """Assignments as expressions of the target's types; by default each column takes its namesake."""
    if assignments is None:
        assignments = {name: name for name in target.columns}
    return {
        name: (col(value) if isinstance(value, str) else value)
        .cast(target.schema[name].dataType)
        .alias(name)
        for name, value in assignments.items()
    }


def insert_missing(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    *,
    insert: Assignments | None = None,
    null_safe: bool = False,
    counts: MergeCounts | None = None,
) -> DataFrame:
    """The target plus every source row whose key it lacks, repeats included.

    Columns that ``insert`` leaves out are null. Null keys never match, unless ``null_safe`` is set.
    With ``counts`` that the caller already took, the target's keys are not read again.
    """
    known = counts.matched_keys if counts else target.select(*keys).distinct()
    unseen = skew_safe_join(source, known, keys, "left_anti", null_safe=null_safe)
    return target.unionByName(
        unseen.select(*_resolve_assignments(target, insert).values()),
        allowMissingColumns=True,
    )


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    *,
    update: Assignments | None = None,
    insert: Assignments | None = None,
    null_safe: bool = False,
    counts: MergeCounts | None = None,
) -> DataFrame:
    """Update every matched target row from its source row, and insert as ``insert_missing`` does.

    An update writes nulls too, and leaves the keys and any column that ``update`` omits as they are.
    Raises ``AmbiguousMergeError`` if the source repeats a key that the target has. That check runs
    a job, unless the caller passes the ``counts`` it already took.
    """
    counts = counts or count_matches(target, source, keys, null_safe=null_safe)
    if counts.ambiguous_keys:
        raise AmbiguousMergeError(
            f"{counts.ambiguous_keys} stored keys occur more than once in the source"
        )
    changes = {
        name: value
        for name, value in _resolve_assignments(target, update).items()
        if name not in keys
    }
    # Only keys without a match can still repeat, and a hot one would otherwise land in a single task.
    updates = skew_safe_join(
        source, counts.matched_keys, keys, "left_semi", null_safe=null_safe
    )
    offers = updates.select(*keys, struct(*changes.values()).alias("_new"))
    matched = col("_new").isNotNull()
    updated = (
        skew_safe_join(target, offers, keys, "left", null_safe=null_safe)
        .withColumns(
            {
                name: when(matched, col("_new")[name]).otherwise(col(name))
                for name in changes
            }
        )
        .drop("_new")
    )
    return insert_missing(
        updated, source, keys, insert=insert, null_safe=null_safe, counts=counts
    )


def diff_snapshots(
    before: DataFrame, after: DataFrame, keys: Sequence[str], stamps: Sequence[str]
) -> DataFrame:
    """Label each key as removed, inserted, changed, restamped or untouched, with its row counts.

    A key is changed if its set of distinct rows differs outside the ``stamps`` columns, and restamped
    if only those differ. Nulls are equal throughout.
    """
    payload = [name for name in before.columns if name not in (*keys, *stamps)]
    on_one_side = (col("_first") == 0) | (col("_second") == 0)
    contents = (
        _counts_by_side(before, after, before.columns)
        .groupBy(*keys, *payload)
        .agg(
            F.sum("_first").alias("_first"),
            F.sum("_second").alias("_second"),
            bool_or(on_one_side).alias("_restamped"),
        )
    )
    status = (
        when(F.sum("_second") == 0, "removed")
        .when(F.sum("_first") == 0, "inserted")
        .when(bool_or(on_one_side), "changed")
        .when(bool_or("_restamped"), "restamped")
        .otherwise("untouched")
    )
    return contents.groupBy(*keys).agg(
        status.alias("status"),
        F.sum("_first").alias("rows_before"),
        F.sum("_second").alias("rows_after"),
    )


def differing_rows(
    first: DataFrame, second: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """The distinct values of ``columns`` that the two tables do not hold equally often, nulls being equal."""
    return (
        _counts_by_side(first, second, columns)
        .filter("_first != _second")
        .select(*columns)
    )


def compare_tables(
    first: DataFrame, second: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """One row: both sizes, and how many rows of each have no equal partner of their own in the other."""
    partnered = least("_first", "_second")
    return _counts_by_side(first, second, columns).agg(
        total("_first").alias("first_rows"),
        total("_second").alias("second_rows"),
        total(col("_first") - partnered).alias("only_in_first"),
        total(col("_second") - partnered).alias("only_in_second"),
    )
