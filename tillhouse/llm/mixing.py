"""Mix sources to target weights using capped water-filling. Sizes are word counts, and everything runs in Spark SQL."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    regexp_count,
    struct,
    when,
    xxhash64,
)

from tillhouse.functions.measures import total
from tillhouse.llm.frames import Save, keep, deduplicate_by_id, steps, wrap_columns
from tillhouse.llm.words import WORD_PATTERN
from tillhouse.operators.joins import skew_safe_join
from tillhouse.operators.running import running_totals


def _source_column() -> Column:
    return col("source").cast("string").alias("source")


def _size(text: Column) -> Column:
    return coalesce(regexp_count(text.cast("string"), lit(WORD_PATTERN)), lit(0)).cast(
        "long"
    )


def _get_doc_sizes(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", _source_column(), _size(col("text")).alias("size"))


def _sampling_key(seed: int) -> Column:
    """Return the seeded sort key used to sample documents for a fractional epoch."""
    return struct(xxhash64("doc_id", lit(seed)).alias("draw"), "doc_id")


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Return (source, weight) rows by cycling ``pattern`` over the sources, sorted by code point with nulls last."""
    ranked = running_totals(
        docs.select(_source_column()).distinct(),
        [col("source").asc_nulls_last()],
        {"place": lit(1)},
    )
    weights = array(*[lit(float(weight)) for weight in pattern])
    return ranked.select(
        "source",
        get(weights, ((col("place") - 1) % len(pattern)).cast("int")).alias("weight"),
    )


def water_fill(sources: DataFrame, budget: float, most_epochs: float) -> DataFrame:
    """Add a ``target`` column to (source_size, weight) rows with each source's capped share of ``budget``.

    Each source is capped at ``most_epochs`` times its size. The remaining budget is redistributed by weight
    until no share exceeds its cap. If the caps sum to less than the budget, every source reaches its cap.
    """
    cap = col("source_size") * float(most_epochs)
    weight = col("weight")
    level, prev_capped_count = 0.0, -1
    while True:
        is_capped = weight * level > cap
        capped_count, capped_total, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if capped_count <= prev_capped_count or not uncapped_weight:
            return sources.withColumn("target", least(weight * level, cap))
        level = (budget - (capped_total or 0)) / uncapped_weight
        prev_capped_count = capped_count


def _sample_fractional_epoch(candidates: DataFrame, save: Save) -> DataFrame:
    """Return one row per source with the cutoffs that select documents, in ``draw`` order, to fill its ``gap``.

    The first pass stops at ``first_end``, before the document that would overshoot. To prevent one long
    document from leaving a large gap, a second pass continues to ``second_end``, skipping documents larger
    than ``second_size``. The remaining gap is filled by the single best-fitting document, ``closing_id``.
    """
    size = col("size")
    gap = col("gap")
    cumulative_size = col("reached")

    def run_pass(df: DataFrame, is_eligible: Column) -> tuple[DataFrame, DataFrame]:
        amounts = {"reached": when(is_eligible, size).otherwise(0)}
        with_totals = running_totals(df, ["draw", "doc_id"], amounts, ["source"])
        flagged = save(
            with_totals.select(
                *df.columns, (is_eligible & (cumulative_size <= gap)).alias("is_taken")
            )
        )
        selected_sizes = flagged.groupBy("source").agg(
            total(when(col("is_taken"), size)).alias("filled")
        )
        remaining = skew_safe_join(
            flagged.filter("NOT is_taken"), selected_sizes, ["source"], null_safe=True
        )
        remaining = (
            remaining.withColumn("gap", gap - col("filled"))
            .filter(size < 2 * gap)
            .select(*df.columns)
        )
        selected = flagged.filter("is_taken").groupBy("source")
        return (
            selected.agg(
                F.max(struct("draw", "doc_id")).alias("end"), F.max(size).alias("size")
            ),
            remaining,
        )

    first_pass, remaining = run_pass(candidates, lit(True))
    second_pass, remaining = run_pass(save(remaining), size <= gap)
    best_fit = remaining.groupBy("source").agg(
        F.min(struct(F.abs(size - gap), "draw", "doc_id"))["doc_id"]
    )
    cutoffs = first_pass.drop("size").toDF("source", "first_end")
    for pass_cutoffs in (
        second_pass.toDF("source", "second_end", "second_size"),
        best_fit.toDF("source", "closing_id"),
    ):
        cutoffs = cutoffs.unionByName(pass_cutoffs, allowMissingColumns=True)
    return cutoffs.groupBy("source").agg(
        *[F.max(name).alias(name) for name in cutoffs.columns[1:]]
    )


def _build_sampling_rules(
    doc_sizes: DataFrame,
    weights: DataFrame,
    share: float,
    most_epochs: float,
    seed: int,
) -> DataFrame:
    """Build one rule per source from saved ``_get_doc_sizes`` output, for ``_repeats`` to apply to each document."""
    if share < 0 or most_epochs < 0:
        raise ValueError("The share and the epochs must not be negative")
    weight = col("weight").cast("double")
    valid_weights = weights.filter((weight > 0) & (weight < float("inf")))
    weights = valid_weights.groupBy(_source_column()).agg(F.max(weight).alias("weight"))

    with steps(doc_sizes.sparkSession) as save:
        sources = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        sources = save(
            skew_safe_join(sources, weights, ["source"], "left", null_safe=True).fillna(
                0, ["weight"]
            )
        )
        budget = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
        epochs = floor(col("target") / greatest("source_size", lit(1)))
        targets = water_fill(sources, budget, most_epochs).withColumn("epochs", epochs)

        gaps = targets.selectExpr(
            "source", "target - epochs * source_size AS gap"
        ).filter("gap > 0")
        candidates = skew_safe_join(
            doc_sizes.filter("size > 0"), gaps, ["source"], null_safe=True
        )
        cutoffs = _sample_fractional_epoch(
            candidates.withColumn("draw", _sampling_key(seed)["draw"]), save
        )
        return keep(
            skew_safe_join(targets, cutoffs, ["source"], "left", null_safe=True)
        )


def _repeats(has_words: Column, size: Column, seed: int) -> Column:
    """Return a document's repeat count under its source's rule. Only the few second-pass documents need ``size``."""
    in_second_pass = (_sampling_key(seed) <= col("second_end")) & (
        size <= col("second_size")
    )
    is_sampled = (
        (_sampling_key(seed) <= col("first_end"))
        | in_second_pass
        | (col("doc_id") == col("closing_id"))
    )
    return when(has_words, col("epochs") + when(is_sampled, 1).otherwise(0)).otherwise(
        0
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    *,
    share: float = 1.0,
    most_epochs: float = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute a repeat count per (doc_id, text, source) row, for a mix of ``share`` times the total word count.

    Returns doc_id, source, size, source_size, target (per source, see ``water_fill``), repeats and taken
    (size times repeats). Each document is repeated once per full epoch of its source's target, and a seeded
    sample is repeated once more to cover the fractional epoch. Documents are never truncated, and the plan is
    deterministic regardless of partitioning. A fractional ``most_epochs`` caps sources, not individual documents.

    ``weights`` has (source, weight) rows. A null source is treated as a regular source. Sources without a
    positive weight are not sampled, and if a source has several weights, the largest is used. Text that is null
    or has no words gets size 0 and is not sampled. Rows with a null id are dropped, and the rest are deduplicated
    by id (see ``deduplicate_by_id``). Other columns are ignored. Empty input returns an empty result.
    """
    with steps(docs.sparkSession) as save:
        doc_sizes = save(_get_doc_sizes(deduplicate_by_id(docs, "doc_id", "text")))
        size = col("size")
        rules = _build_sampling_rules(doc_sizes, weights, share, most_epochs, seed)
        with_rules = skew_safe_join(doc_sizes, rules, ["source"], null_safe=True)
        with_repeats = with_rules.withColumn("repeats", _repeats(size > 0, size, seed))
        sampled_size = expr("repeats * size AS taken")
        return keep(
            with_repeats.select(
                "doc_id",
                "source",
                "size",
                "source_size",
                "target",
                "repeats",
                sampled_size,
            )
        )


def mix_documents(
    docs: DataFrame,
    weights: DataFrame,
    *,
    share: float = 1.0,
    most_epochs: float = 3,
    seed: int = 0,
) -> DataFrame:
    """Repeat the rows of ``docs``, keeping all columns, with the same counts and edge-case handling as ``plan_mix``.

    Each row is joined only to its source's rule, so no text is shuffled as long as the rules are small enough
    for Spark to broadcast. With more sources than that, the join shuffles and splits the skewed sources.
    """
    docs = deduplicate_by_id(docs, "doc_id", "text")
    text = col("row.text").cast("string")
    with steps(docs.sparkSession) as save:
        rules = _build_sampling_rules(
            save(_get_doc_sizes(docs)), weights, share, most_epochs, seed
        )
    with_rules = skew_safe_join(
        wrap_columns(docs, "doc_id", _source_column()),
        rules,
        ["source"],
        null_safe=True,
    )
    return _repeat_rows(
        with_rules, _repeats(text.rlike(WORD_PATTERN), _size(text), seed)
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Like ``mix_documents``, but apply a stored or edited ``plan_mix`` result. A large plan causes a text shuffle."""
    selected_docs = wrap_columns(
        deduplicate_by_id(docs, "doc_id", "text"), "doc_id"
    ).join(plan.filter("repeats > 0"), "doc_id")
    return _repeat_rows(selected_docs, col("repeats"))


def _repeat_rows(df: DataFrame, repeats: Column) -> DataFrame:
    return df.select(
        "row", explode(array_repeat(lit(True), repeats.cast("int")))
    ).select("row.*")
