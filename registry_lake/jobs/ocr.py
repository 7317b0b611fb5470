"""Dispatch OCR work orders for requests that need them, and load the resulting outputs."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registry_lake.functions import keys, times
from registry_lake.lake import Lake, Run
from registry_lake.operators import links, ocr, orders
from registry_lake.scratch import Workspace
from registry_lake.sources import locations
from registry_lake.sources.tables import Table


@dataclass(frozen=True)
class DispatchResult:
    """The ``answers`` (one per request), work ``orders`` and ``reports`` folder containing both."""

    answers: DataFrame
    orders: DataFrame
    reports: str


@dataclass(frozen=True)
class LoadedTexts:
    """The OCR ``texts`` table, and the ``quarantine`` table of failed outputs with a ``reason``."""

    texts: Table
    quarantine: Table


def dispatch(
    lake: Lake,
    requests: DataFrame,
    signer: links.Signer,
    valid_seconds: int = times.DAY,
) -> DispatchResult:
    """Process requests chronologically, keeping at most one open work order per output.

    A request is ``cached`` if a fresh output exists, ``incomplete`` if its record or PDF is
    missing, ``pending`` if an order is already open, and ``dispatched`` otherwise. An order is
    signed at its request time, to the second, and stays open until its signed URLs expire. Only
    reports are written.
    """
    run = Run.start(lake.reports, "dispatch")
    with Workspace(lake.table.spark, "dispatch") as workspace:
        classified_df = workspace.stage(
            orders.classify_requests(requests, lake.table.read(), lake.bucket.listing())
        )
        orders_df = workspace.stage(
            orders.create_orders(
                classified_df.filter(F.col("outcome").isNull()), valid_seconds
            )
        )
        signed_df = run.save(
            "orders", links.with_order_urls(orders_df, signer, valid_seconds)
        )
        return DispatchResult(
            run.save("answers", orders.assign_orders(classified_df, signed_df)),
            signed_df,
            run.folder,
        )


def load_texts(
    lake: Lake,
    location: str,
    ttl_seconds: int = times.YEAR,
    as_of: datetime | None = None,
) -> LoadedTexts:
    """Publish the text of all OCR outputs under ``location``, replacing the previous run's tables.

    ``is_fresh`` marks outputs within their TTL at ``as_of`` (default: now). An invalid output that
    is still fresh prevents its record from being reprocessed.
    """
    now = times.timestamp_literal(as_of or datetime.now(timezone.utc))
    outputs_df = ocr.texts(lake.bucket.read_where(keys.is_output_key("object_key")))
    flagged_df = outputs_df.withColumn(
        "is_fresh", times.within_ttl("last_modified", now, ttl_seconds)
    )

    def publish_table(name: str, df: DataFrame) -> Table:
        table = Table(lake.table.spark, locations.join(location, name), df.schema)
        table.publish(df)
        return table

    with Workspace(lake.table.spark, "ocr-texts") as workspace:
        staged_df = workspace.stage(flagged_df)
        is_valid = F.col("reason").isNull()
        return LoadedTexts(
            publish_table("texts", staged_df.filter(is_valid).drop("reason", "detail")),
            publish_table("quarantine", staged_df.filter(~is_valid).drop("ocr_text")),
        )
