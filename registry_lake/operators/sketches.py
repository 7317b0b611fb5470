"""Approximate aggregations based on mergeable sketches and sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registry_lake import scratch
from registry_lake.functions import keys, times
from registry_lake.operators import layout, payloads
from registry_lake.sources.buckets import ReadableBucket

# 2**15 HyperLogLog registers give a standard error of 0.6%.
HLL_LOG_REGISTERS = 15

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def estimate_distinct_ids_by_day(
    requests: DataFrame, window_days: int = 7
) -> DataFrame:
    """Count requests per UTC day and estimate distinct ids for the day and its trailing window.

    Request counts are exact. Window estimates merge the daily sketches, so requests are not
    rescanned for each window.
    """
    dated_requests = requests.dropna(subset="partida").withColumn(
        "day", times.utc_date("requested_at")
    )
    # Hash the ids first because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("partida"), HLL_LOG_REGISTERS)
    window_end_dates = F.sequence("day", F.date_add("day", window_days - 1))
    daily_estimate = F.when(
        F.col("day") == F.col("request_date"), F.hll_sketch_estimate("sketch")
    )
    estimates = (
        dated_requests.groupBy("day")
        .agg(sketch.alias("sketch"))
        .withColumn("request_date", F.explode(window_end_dates))
        .groupBy("request_date")
        .agg(
            F.max(daily_estimate).alias("ids_day"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("ids_week"),
        )
    )
    # Count separately: in a single aggregation, Spark would keep a sketch for every request id.
    exact_counts = dated_requests.groupBy(F.col("day").alias("request_date")).agg(
        F.count_distinct("request_id").alias("requests")
    )
    return exact_counts.join(estimates, "request_date")


def estimate_size_quantiles(listing: DataFrame) -> DataFrame:
    """Return the exact count and approximate p50, p90 and p99 size for each object kind."""
    percentiles = {"p50_bytes": 0.5, "p90_bytes": 0.9, "p99_bytes": 0.99}
    sizes = F.percentile_approx(
        "size_bytes", list(percentiles.values()), QUANTILE_ACCURACY
    )
    return listing.groupBy(keys.classify_key("object_key").alias("kind")).agg(
        F.count("*").alias("objects"),
        *(sizes[i].alias(name) for i, name in enumerate(percentiles)),
    )


def find_most_requested(
    requests: DataFrame, share_denominator: int = 1000
) -> DataFrame:
    """Return the ids with at least ``1 / share_denominator`` of all requests, and their counts.

    The counts are exact. Deduplicating requests needs a full shuffle anyway, after which
    counting is cheaper than the second pass that a frequent-items sketch would need.
    """
    counts = scratch.checkpoint(
        requests.dropna(subset="partida")
        .groupBy("partida")
        .agg(F.count_distinct("request_id").alias("est_requests"))
    )
    total_requests = counts.agg(F.sum("est_requests")).scalar()
    return counts.filter(F.col("est_requests") * share_denominator >= total_requests)


def estimate_invalid_fraction(
    bucket: ReadableBucket, sample_size: int = 1000, seed: int = 0
) -> DataFrame:
    """Estimate the fraction of legacy records that would fail to migrate, reading only a sample.

    Taking the ids with the smallest hashes gives a uniform, deterministic sample.
    """
    ids = scratch.checkpoint(layout.list_legacy_ids(bucket))
    sample = ids.orderBy(F.xxhash64(F.lit(seed), "partida"), "partida").limit(
        sample_size
    )
    sample_counts = layout.validate_legacy_records(bucket, sample).agg(
        F.count("*").alias("sampled"),
        F.count_if(F.col("verdict") != payloads.OK).alias("sample_failed"),
    )
    return sample_counts.select(
        ids.agg(F.count("*")).scalar().alias("legacy_count"),
        "*",
        F.try_divide("sample_failed", "sampled").alias("est_share"),
    )
