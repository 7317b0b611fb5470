"""Resample sources to target word shares by entropy balancing, using only Spark SQL functions.

Among all document sampling rates that meet every source's target, entropy balancing (Hainmueller,
2012) picks those closest in relative entropy to a uniform rate of 1. The rates have the form
``min(max_copies, exp(tilt * size))``, where each source's tilt minimizes a convex dual. Newton's
method solves for all tilts at once on a histogram of document counts by source and size.
Nothing is collected to the driver per source or per document, so both counts are unbounded.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from registry_lake.functions.columns import ColumnOrName, sum_or_zero
from registry_lake.llm.frames import (
    collection_literal,
    with_row_index,
    quote_column_name,
    unique_column_name,
    sanitize_text,
)
from registry_lake.scratch import Workspace, checkpoint
from registry_lake.session import get_parallelism

# A source has converged once it is within half a word, or this relative tolerance, of its target.
_TOLERANCE = 1e-6
_MAX_NEWTON_STEPS = 200

# Number of starting offsets tried per source when rounding. The one closest to the target is used.
_OFFSETS = 64


@dataclass(frozen=True)
class MixOptions:
    """``budget`` is the ratio of output to input words; ``max_copies`` caps copies per document."""

    budget: float = 1.0
    max_copies: int = 3
    seed: int = 0


def word_count(text: ColumnOrName) -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null."""
    return F.regexp_count(sanitize_text(text), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def assign_cyclic_weights(
    docs: DataFrame, weights: Sequence[float], *, source: str = "source"
) -> DataFrame:
    """Assign each source a ``weight`` round-robin from ``weights``, in sort order, nulls last."""
    sources = docs.select(F.col(source).alias("name")).distinct()
    weight_index = (F.col("position") % len(weights)).cast("int")
    weight = collection_literal(list(weights), "array<double>")[weight_index]
    with Workspace(docs.sparkSession, "weights") as workspace:
        ordered = with_row_index(sources, [F.asc_nulls_last("name")], workspace)
        return checkpoint(
            ordered.select(F.col("name").alias(source), weight.alias("weight"))
        )


def with_copies(
    docs: DataFrame,
    weights: DataFrame,
    options: MixOptions = MixOptions(),
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    into: str = "mix",
) -> DataFrame:
    """Add a struct of each document's ``size``, ``source_size``, ``target``, ``rate``, ``copies``.

    ``weights`` maps each source to a ``weight``; missing sources default to 0. The budget is split
    by weight, with each target capped at ``max_copies`` times the source's size and the excess
    redistributed. ``copies`` is the rate rounded up or down so that a source misses its target by
    at most half its longest document. The result is independent of row order and partitioning.

    A null source is treated as a regular source. A null or empty text has size 0 and gets no
    copies. Duplicate rows and rows with null ids each count as a separate document.
    """
    # Serialize to JSON so that a source of any type becomes a non-null string join key.
    source_key = F.to_json(F.array(source))
    size = word_count(text)
    doc_hash = F.xxhash64(doc_id, text, F.lit(options.seed))
    # Bucket by hash range (the "lane" column) so that ranking needs no window over a whole source.
    bucket = F.shiftright(
        doc_hash, 64 - get_parallelism(docs.sparkSession).bit_length()
    )
    key_exprs = {"source": source_key, "size": size, "lane": bucket}
    with Workspace(docs.sparkSession, "mix") as workspace:
        bucket_counts = workspace.stage(
            docs.groupBy(*key_exprs.values()).count().toDF(*key_exprs, "count")
        )
        size_counts = workspace.stage(
            bucket_counts.groupBy("source", "size").agg(F.sum("count").alias("docs"))
        )
        source_weights = weights.groupBy(source_key.alias("source")).agg(
            F.max("weight").alias("weight")
        )
        targets = _targets(size_counts, source_weights, options, workspace)
        rates = size_counts.join(
            _solve_tilts(size_counts, targets, options, workspace), "source"
        )
        rates = rates.withColumn("rate", _sampling_rate(options))
        quotas = checkpoint(
            _allocate_bucket_quotas(bucket_counts, _round_rates(rates, workspace))
        )

    # The join and the window share one shuffle, which includes the text only if the caller uses it.
    *join_keys, hash_col, quota_col = (
        unique_column_name(docs, f"_{name}") for name in (*key_exprs, "draw", "quota")
    )
    keyed = docs.withColumns(
        {**dict(zip(join_keys, key_exprs.values())), hash_col: doc_hash}
    )
    rank = F.row_number().over(Window.partitionBy(*join_keys).orderBy(hash_col, doc_id))
    quota = F.col(quota_col)
    mix = F.struct(
        F.col(join_keys[1]).alias("size"),
        *(quota[name].alias(name) for name in ("source_size", "target", "rate")),
        (F.floor(quota["rate"]) + (rank <= quota["extra"]).cast("long")).alias(
            "copies"
        ),
    )
    joined = keyed.join(quotas.toDF(*join_keys, quota_col), join_keys, "left")
    passthrough_cols = (
        quote_column_name(name) for name in docs.columns if name.lower() != into.lower()
    )
    return joined.select(*passthrough_cols, mix.alias(into))


def resample_documents(
    docs: DataFrame,
    weights: DataFrame,
    options: MixOptions = MixOptions(),
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """Repeat each row of ``docs``, unchanged, by the copy count from ``with_copies``."""
    mix_col = unique_column_name(docs, "_mix")
    planned = with_copies(
        docs, weights, options, doc_id=doc_id, text=text, source=source, into=mix_col
    )
    copies = F.array_repeat(F.lit(0), F.col(mix_col)["copies"].cast("int"))
    return planned.withColumn(mix_col, F.explode(copies)).drop(mix_col)


def _targets(
    size_counts: DataFrame,
    weights: DataFrame,
    options: MixOptions,
    workspace: Workspace,
) -> DataFrame:
    """Return ``(source, source_size, target)``, allocating the word budget by water-filling."""
    sources = workspace.stage(
        size_counts.groupBy("source")
        .agg(F.sum(F.col("docs") * F.col("size")).alias("source_size"))
        .join(weights, "source", "left")
        .withColumn("weight", F.greatest(F.col("weight").cast("double"), F.lit(0.0)))
    )
    max_words = F.col("source_size") * float(options.max_copies)
    words_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = max_words <= words_per_weight * F.col("weight")
        num_capped, remaining_budget, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            options.budget * sum_or_zero("source_size")
            - sum_or_zero(F.when(is_capped, max_words)),
            sum_or_zero(F.when(~is_capped, F.col("weight"))),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            target = F.least(max_words, words_per_weight * F.col("weight"))
            return sources.select("source", "source_size", target.alias("target"))
        words_per_weight = remaining_budget / uncapped_weight
        prev_num_capped = num_capped


def _sampling_rate(options: MixOptions) -> Column:
    """Return the rate for a size and tilt. A tilt of -inf gives 0 and +inf gives ``max_copies``."""
    exponent = F.col("tilt") * F.col("size")
    return (
        F.when(F.col("size") == 0, 0.0)
        .when(exponent >= math.log(options.max_copies), float(options.max_copies))
        .otherwise(F.exp(exponent))
    )


def _solve_tilts(
    size_counts: DataFrame,
    targets: DataFrame,
    options: MixOptions,
    workspace: Workspace,
) -> DataFrame:
    """Add the ``tilt`` at which the dual's gradient (sampled words minus target) is zero.

    The sampled word count grows almost exponentially with the tilt, so Newton's method is applied
    to its logarithm. A step that leaves the interval bracketing the root falls back to bisection.
    """
    target = F.col("target")
    tilt = F.col("tilt")
    sampled_words = F.col("taken")
    is_excluded = target <= 0
    is_capped = target >= F.col("source_size") * options.max_copies
    state = workspace.stage(
        targets.withColumns(
            {
                "tilt": F.when(is_excluded, -math.inf)
                .when(is_capped, math.inf)
                .otherwise(0.0),
                "low": F.least(
                    F.ln(F.try_divide(target, F.col("source_size"))), F.lit(0.0)
                ),
                "high": F.lit(math.log(options.max_copies)),
                "settled": is_excluded | is_capped,
            }
        )
    )
    rate = _sampling_rate(options)
    expected_words = F.col("docs") * F.col("size") * rate
    is_unclipped = (rate < options.max_copies) | (tilt == 0)
    agg_exprs = (
        _exact_sum(expected_words).alias("taken"),
        _exact_sum(F.when(is_unclipped, expected_words * F.col("size"))).alias(
            "hessian"
        ),
    )
    tolerance = F.greatest(target * _TOLERANCE, F.lit(0.5))
    converged = F.col("settled") | (F.abs(sampled_words - target) <= tolerance)
    low = F.when(sampled_words < target, tilt).otherwise(F.col("low"))
    high = F.when(sampled_words > target, tilt).otherwise(F.col("high"))
    newton_tilt = tilt + F.try_divide(
        F.ln(F.try_divide(target, sampled_words)) * sampled_words, F.col("hessian")
    )
    bracketed_tilt = F.when(
        (newton_tilt > low) & (newton_tilt < high), newton_tilt
    ).otherwise((low + high) / 2)
    next_tilt = F.when(converged, tilt).otherwise(bracketed_tilt)
    updates = {"tilt": next_tilt, "low": low, "high": high, "settled": converged}
    for _ in range(_MAX_NEWTON_STEPS):
        if not state.agg(F.count_if(~F.col("settled"))).first()[0]:
            return state.select(*targets.columns, "tilt")
        totals = (
            size_counts.join(state, "source").groupBy(state.columns).agg(*agg_exprs)
        )
        state = workspace.stage(totals.withColumns(updates).select(state.columns))
    raise ArithmeticError(
        f"the mix is not balanced after {_MAX_NEWTON_STEPS} Newton steps"
    )


def _exact_sum(value: Column) -> Column:
    """Sum as decimals so that, unlike with doubles, the result is independent of row order."""
    return F.sum(value.cast("decimal(38, 6)")).cast("double")


def _round_rates(rates: DataFrame, workspace: Workspace) -> DataFrame:
    """Add ``extra``, the number of documents per source and size whose rate is rounded up.

    Uses systematic sampling ordered by size: a document is rounded up whenever the cumulative sum
    of fractional rates crosses an integer, so rounding errors of similar size cancel out.
    """
    size_window = Window.partitionBy("source").orderBy(F.desc("size"))
    expected_extra = F.col("docs") * (F.col("rate") - F.floor("rate"))
    cumulative = workspace.stage(
        rates.withColumn("after", F.sum(expected_extra).over(size_window)).withColumn(
            "before", F.lag("after", 1, 0.0).over(size_window)
        )
    )
    offset = F.col("offset") / _OFFSETS
    num_crossings = F.floor(F.col("after") + offset) - F.floor(F.col("before") + offset)
    extra = F.least(num_crossings, F.col("docs"))
    best_offsets = (
        cumulative.withColumn(
            "offset", F.explode(F.sequence(F.lit(0), F.lit(_OFFSETS - 1)))
        )
        .groupBy("source", "offset")
        .agg(_exact_sum((extra - expected_extra) * F.col("size")).alias("surplus"))
        .groupBy("source")
        .agg(F.min(F.struct(F.abs("surplus"), "offset", "surplus")).alias("best"))
        .select("source", "best.offset", "best.surplus")
    )
    return _correct_rounding_surplus(
        cumulative.join(best_offsets, "source").withColumn("extra", extra)
    )


def _correct_rounding_surplus(rounded_rates: DataFrame) -> DataFrame:
    """Flip the rounding of the document, if any, that best cancels each source's ``surplus``."""
    extra, surplus = F.col("extra"), F.col("surplus")
    delta = F.when(surplus > 0, -1).otherwise(1)
    can_adjust = (extra + delta).between(0, F.col("docs")) & (
        F.col("rate") > F.floor("rate")
    )
    gain = F.when(can_adjust, F.abs(surplus) - F.abs(surplus + delta * F.col("size")))
    is_best = (
        F.row_number().over(Window.partitionBy("source").orderBy(gain.desc(), "size"))
        == 1
    )
    return rounded_rates.withColumn(
        "extra", F.when(is_best & (gain > 0), extra + delta).otherwise(extra)
    )


def _allocate_bucket_quotas(
    bucket_counts: DataFrame, rounded_rates: DataFrame
) -> DataFrame:
    """Allocate the ``extra`` copies per source and size across buckets, lowest hashes first."""
    bucket_window = Window.partitionBy("source", "size").orderBy("lane")
    remaining = F.col("extra") - (F.sum("count").over(bucket_window) - F.col("count"))
    return bucket_counts.join(rounded_rates, ["source", "size"]).select(
        "source",
        "size",
        "lane",
        F.struct("source_size", "target", "rate", remaining.alias("extra")).alias(
            "quota"
        ),
    )
