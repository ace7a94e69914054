"""Compute exact connected components from candidate groups without comparing all pairs in a large group.

``members`` has one row per ``node`` per ``group``, such as an LSH bucket. Any two nodes in a group form a
candidate pair. Each node is first compared with one leader, the member with the lowest ``precedence``, which
merges a cluster of near-duplicates in linear time. A second pass checks only the candidates that could still
merge two components.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tillhouse.llm.frames import Save
from tillhouse.llm.union_find import connected_components, with_roots
from tillhouse.operators.joins import skew_safe_join

Verify = Callable[[DataFrame], DataFrame]


class CandidateFilter(Protocol):
    """A cheap prefilter on member rows, passed as structs, with no false negatives."""

    def may_link(self, left: Column, right: Column) -> Column:
        """Check whether two members of a group could match."""

    def ideal_partner(self) -> Column:
        """Aggregate a group into a synthetic best-case member that passes ``may_link`` whenever a real one does."""


def _pair_with_leaders(members: DataFrame, precedence: Column) -> DataFrame:
    """Pair each node with the most frequent leader of its groups, excluding self-pairs."""
    top_member = F.min(struct(precedence.alias("precedence"), "node"))
    leaders = members.groupBy("group").agg(top_member["node"].alias("leader"))
    pairs = skew_safe_join(members.select("group", "node"), leaders, ["group"]).filter(
        "node != leader"
    )
    pair_counts = pairs.groupBy("node", "leader").count()
    return (
        pair_counts.groupBy("node")
        .agg(F.min(struct(-col("count"), "leader"))["leader"])
        .toDF("left", "right")
    )


def _filter_multi_component_groups(members: DataFrame) -> DataFrame:
    """Return members of groups with more than one ``root``, adding the most frequent root as ``largest``."""
    counts = members.groupBy("group", "root").count()
    largest = F.max(struct("count", "root"))["root"].alias("largest")
    mixed_groups = (
        counts.groupBy("group")
        .agg(largest, count("*").alias("parts"))
        .filter("parts > 1")
        .drop("parts")
    )
    return skew_safe_join(members, mixed_groups, ["group"])


def find_cross_component_pairs(
    members: DataFrame, save: Save, prefilter: CandidateFilter
) -> DataFrame:
    """Return the distinct candidate pairs that have different ``root`` values and pass ``prefilter``.

    One side of the join excludes each group's largest component, so no pairs are generated within it. Members
    that only share boilerplate are pruned before the join, since they fail even against the best-case member.
    """
    candidates = save(_filter_multi_component_groups(members))
    best_cases = candidates.groupBy("group").agg(
        prefilter.ideal_partner().alias("ideal")
    )
    can_match = prefilter.may_link(struct(*candidates.columns), col("ideal"))
    candidates = save(
        skew_safe_join(candidates, best_cases, ["group"])
        .filter(can_match)
        .drop("ideal")
    )
    minority_members = candidates.filter("root != largest").select(
        "group", struct("*").alias("one")
    )
    all_members = candidates.select("group", struct("*").alias("other"))
    pairs = skew_safe_join(all_members, minority_members, ["group"]).filter(
        "other.root = other.largest OR other.root < one.root"
    )
    pairs = pairs.filter(prefilter.may_link(col("one"), col("other")))
    node_cols = ["one.node", "other.node"]
    return pairs.select(
        least(*node_cols).alias("left"), greatest(*node_cols).alias("right")
    ).distinct()


def link_groups(
    members: DataFrame,
    verify: Verify,
    precedence: Column,
    save: Save,
    prefilter: CandidateFilter,
) -> DataFrame:
    """Return (node, root) connected components. ``verify`` filters (left, right) candidates to true matches."""
    leader_pairs = save(_pair_with_leaders(members, precedence))
    roots = connected_components(
        save(verify(leader_pairs).select("left", "right")), save
    )
    candidates = find_cross_component_pairs(
        with_roots(members, "node", roots), save, prefilter
    )
    checked = leader_pairs.select(
        least("left", "right"), greatest("left", "right")
    ).toDF("left", "right")
    new_edges = save(
        verify(save(candidates.join(checked, ["left", "right"], "left_anti"))).select(
            "left", "right"
        )
    )
    return (
        roots
        if new_edges.isEmpty()
        else connected_components(roots.union(new_edges), save)
    )


def _assign_tile(tile_count_col: str) -> Column:
    return pmod(xxhash64("node"), tile_count_col)


def _build_leader_tiles(leader_pairs: DataFrame, tile_weight: int) -> DataFrame:
    counts = leader_pairs.groupBy("leader").agg(
        ceil(F.sum("weight") / tile_weight).alias("tiles")
    )
    tile = xxhash64("leader", _assign_tile("tiles"))
    nodes = explode(array("node", "leader"))
    return (
        skew_safe_join(leader_pairs, counts, ["leader"])
        .select(tile.alias("tile"), nodes.alias("node"))
        .distinct()
    )


def _build_cross_component_tiles(members: DataFrame, tile_weight: int) -> DataFrame:
    """Hash-partition each group into blocks, and pair each block outside its largest component with every other."""
    is_minority = col("root") != col("largest")
    n_minority_blocks = col("outer")
    n_largest_blocks = col("inner")
    counts = members.groupBy("group").agg(
        ceil(F.sum(when(is_minority, col("weight"))) / tile_weight).alias("outer"),
        ceil(F.sum(when(~is_minority, col("weight"))) / tile_weight).alias("inner"),
        # Fingerprint the membership so that identical groups share tiles and are compared only once.
        bit_xor(xxhash64("node")).alias("roster"),
    )
    block = when(is_minority, _assign_tile("outer")).otherwise(
        n_minority_blocks + _assign_tile("inner")
    )
    other_blocks = sequence(
        lit(0).cast("long"),
        when(is_minority, n_minority_blocks + n_largest_blocks).otherwise(
            n_minority_blocks
        )
        - 1,
    )
    exploded = skew_safe_join(members, counts, ["group"]).withColumns(
        {"own": block, "other": explode(other_blocks)}
    )
    tile = xxhash64("roster", least("own", "other"), greatest("own", "other"))
    return exploded.filter("own != other").select(tile.alias("tile"), "node").distinct()


def link_in_tiles(
    members: DataFrame,
    weights: DataFrame,
    tile_weight: int,
    verify: Verify,
    precedence: Column,
    save: Save,
) -> DataFrame:
    """Compute components like ``link_groups``, for nodes that are cheaper to compare in batches than pair by pair.

    ``verify`` takes (tile, node) rows and returns (left, right) edges that connect all matches within each tile.
    A tile's total weight is at most about twice ``tile_weight``, based on the (node, weight) rows in ``weights``.
    """
    leader_pairs = skew_safe_join(
        _pair_with_leaders(members, precedence).toDF("node", "leader"),
        weights,
        ["node"],
    )
    roots = connected_components(
        save(verify(_build_leader_tiles(save(leader_pairs), tile_weight))), save
    )
    labeled = skew_safe_join(
        members.select("group", "node"), with_roots(weights, "node", roots), ["node"]
    )
    new_edges = save(
        verify(
            _build_cross_component_tiles(
                save(_filter_multi_component_groups(labeled)), tile_weight
            )
        )
    )
    return (
        roots
        if new_edges.isEmpty()
        else connected_components(roots.union(new_edges), save)
    )
