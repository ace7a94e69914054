"""Find rare labels within edit distance 1 of a frequent label, without pairwise comparison."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    desc,
    explode,
    least,
    left,
    lit,
    monotonically_increasing_id,
    right,
    sequence,
    sha2,
    substr,
    unhex,
    xxhash64,
)

from tillhouse.functions.text import normalize
from tillhouse.operators.joins import skew_safe_join
from tillhouse.sources.scratch import materialize


def _blocking_keys(text: Column) -> Column:
    """Return prefix and suffix hashes. Strings one edit apart share at least one, as an edit leaves one half intact."""
    shorter_lengths = [F.length(text), F.length(text) - 1]
    return array(
        *[
            xxhash64(
                "column_name",
                length,
                lit(side),
                substring_fn(text, (length / 2).cast("int")),
            )
            for length in shorter_lengths
            for side, substring_fn in enumerate((left, right))
        ]
    )


def _filter_candidate_labels(labels: DataFrame, factor: int) -> DataFrame:
    """Keep labels that share a blocking key with a label at least ``factor`` times more or less frequent.

    This prefilter generates four rows per label and keeps most free text out of the next step,
    which generates two rows per character.
    """
    label_keys = labels.select(
        "id", "row_count", explode(_blocking_keys(col("text"))).alias("half")
    )
    count_bounds = label_keys.groupBy("half").agg(
        F.min("row_count").alias("rarest"), F.max("row_count").alias("commonest")
    )
    count = col("row_count")
    candidates = skew_safe_join(label_keys, count_bounds, ["half"]).filter(
        (col("commonest") >= count * factor) | (count >= col("rarest") * factor)
    )
    return labels.join(candidates, "id", "left_semi")


def _remove_substring(text: Column, start: Column, length: Column) -> Column:
    return concat(left(text, start), substr(text, start + length + 1))


def _single_edit_signatures(labels: DataFrame, block_size: int) -> DataFrame:
    """Generate a (position, hash) signature for each way to delete zero or one character from a label.

    Two labels share a signature if and only if they are equal or one edit apart. Text outside the block
    containing the position is hashed once per block rather than once per position, which keeps long labels cheap.
    """
    text = col("text")
    start = col("start")
    offset = col("offset")
    skipped = col("skipped")
    blocks = (
        labels.withColumn(
            "start", explode(sequence(lit(0), F.length(text), lit(block_size)))
        )
        .withColumn("skipped", explode(lit([0, 1])))
        .withColumn(
            "outside", sha2(_remove_substring(text, start, skipped + block_size), 256)
        )
        .withColumn("block", substr(text, start + 1, skipped + block_size))
    )
    offsets = sequence(lit(0), least(F.length("block"), lit(block_size - 1)))
    remainder_hash = unhex(
        sha2(concat("outside", _remove_substring(col("block"), offset, skipped)), 256)
    )
    positions = blocks.withColumn("offset", explode(offsets))
    return positions.select(
        "id", "column_name", (start + offset).alias("cut"), remainder_hash.alias("rest")
    )


def suggest_spellings(
    counts: DataFrame, factor: int = 2, block_size: int = 256
) -> DataFrame:
    """Add a spelling ``suggestion`` to rows of (column_name, label, row_count).

    The suggestion is the most frequent label in the same column within one insertion, deletion or substitution,
    ignoring case and surrounding spaces. It must have at least ``factor`` times the count; ties resolve to the
    smallest label. Labels without a suggestion are dropped.
    """
    # After a global sort the ids follow the order of preference, so the best label has the smallest id.
    labels = materialize(
        counts.dropna(subset=["label"])
        .orderBy(desc("row_count"), "label")
        .withColumn("id", monotonically_increasing_id())
    ).withColumn("text", normalize(col("label"), trim=True, case="lower"))

    signature_keys = ["column_name", "cut", "rest"]
    signatures = materialize(
        _single_edit_signatures(_filter_candidate_labels(labels, factor), block_size)
    )
    best_per_signature = signatures.groupBy(*signature_keys).agg(
        F.min("id").alias("best")
    )
    best_matches = (
        skew_safe_join(signatures, best_per_signature, signature_keys)
        .groupBy("id")
        .agg(F.min("best").alias("best"))
    )
    suggestions = labels.select(
        col("id").alias("best"),
        col("label").alias("suggestion"),
        col("row_count").alias("suggestion_count"),
    )
    return (
        skew_safe_join(labels.join(best_matches, "id"), suggestions, ["best"])
        .filter(col("suggestion_count") >= col("row_count") * factor)
        .select("column_name", "label", "row_count", "suggestion", "suggestion_count")
    )
