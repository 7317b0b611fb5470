"""Decide which OCR requests are served by a cached output and which need a work order."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registry_lake.functions import times
from registry_lake.operators import inventory, probes
from registry_lake.operators.as_of import as_of_join
from registry_lake.operators.records import get_stored_ids
from registry_lake.operators.skew import find_hot_keys, salted_lookup_join


def classify_requests(
    requests: DataFrame, records: DataFrame, listing: DataFrame
) -> DataFrame:
    """Deduplicate requests and add ``outcome``: ``cached``, ``incomplete``, or null if due."""
    keyed_requests = probes.with_output_key(requests)
    outputs = listing.select("object_key", "last_modified")
    complete_ids = inventory.filter_documents(listing).join(
        get_stored_ids(records), "partida", "left_semi"
    )
    complete_ids = complete_ids.select("partida", F.lit(True).alias("is_complete"))
    enriched = keyed_requests.distinct()
    for join_key, lookup in (("object_key", outputs), ("partida", complete_ids)):
        enriched = salted_lookup_join(
            enriched, lookup, [join_key], hot=find_hot_keys(keyed_requests, [join_key])
        )
    is_fresh = times.within_ttl("last_modified", "requested_at", F.col("ttl_seconds"))
    outcome = F.when(is_fresh, "cached").when(
        F.col("is_complete").isNull(), "incomplete"
    )
    output_key = F.col("object_key").alias("output_key")
    classified = enriched.withColumn("outcome", outcome)
    return classified.select(
        "request_id", "partida", output_key, "requested_at", "outcome"
    )


def create_orders(due_requests: DataFrame, valid_seconds: int) -> DataFrame:
    """Create an order for each request made while its output has no open order.

    This needs a sequential scan, so each output's requests are first deduplicated to one per
    second. Even for a hot key, a task then streams at most one row per second of the request log.
    """

    def throttle_requests(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        current_key, expiry = None, 0
        for batch in batches:
            is_new_order = []
            for key, second in zip(
                batch["output_key"].to_pylist(), batch["second"].to_pylist()
            ):
                is_new_order.append(key != current_key or second >= expiry)
                if is_new_order[-1]:
                    current_key, expiry = key, second + valid_seconds
            yield batch.filter(pa.array(is_new_order, pa.bool_()))

    earliest = F.min(F.struct("requested_at", "request_id", "partida")).alias(
        "earliest"
    )
    candidates = (
        due_requests.groupBy(
            "output_key", F.unix_seconds("requested_at").alias("second")
        )
        .agg(earliest)
        .select("output_key", "second", "earliest.request_id", "earliest.partida")
        .repartition("output_key")
        .sortWithinPartitions("output_key", "second")
    )
    return candidates.mapInArrow(throttle_requests, candidates.schema).select(
        F.col("request_id").alias("order_id"),
        "partida",
        "output_key",
        F.timestamp_seconds("second").alias("signed_at"),
        F.timestamp_seconds(F.col("second") + valid_seconds).alias("expires_at"),
    )


def assign_orders(requests: DataFrame, orders: DataFrame) -> DataFrame:
    """Match each due request from :func:`classify_requests` to its order.

    Only the request that created the order gets the presigned URLs.
    """
    due_requests = requests.filter(F.col("outcome").isNull())
    order = F.struct("expires_at", "order_id").alias("order")
    order_events = orders.select(
        "output_key", F.col("signed_at").alias("requested_at"), order
    )
    urls = orders.select(
        F.col("order_id").alias("request_id"), "download_url", "upload_url"
    )
    outcome = F.when(F.col("request_id") == F.col("order.order_id"), "dispatched")
    assigned = as_of_join(
        due_requests,
        order_events,
        ["output_key"],
        "requested_at",
        "order",
        guide=due_requests,
    ).select(
        "request_id",
        "output_key",
        outcome.otherwise("pending").alias("outcome"),
        "order.order_id",
        "order.expires_at",
    )
    resolved = requests.dropna(subset="outcome").select(
        "request_id", "output_key", "outcome"
    )
    return assigned.join(urls, "request_id", "left").unionByName(
        resolved, allowMissingColumns=True
    )
