"""Read a snapshot of the lake's table, objects and call logs, each stored as ``<name>.parquet``."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from registry_lake import scratch
from registry_lake.schema import RECORD_SCHEMA, RECORD_ID, prune_schema
from registry_lake.sources import locations
from registry_lake.sources.buckets import LISTING_SCHEMA, ScratchBucket, TableBucket
from registry_lake.sources.tables import Table

# In the five call logs, the first column is the deduplication key: it identifies one call.
SCHEMAS = {
    "partidas": RECORD_SCHEMA,
    "bucket_objects": "object_key string, size_bytes bigint, last_modified timestamp,"
    " content_type string, content binary",
    "earlier_listing": LISTING_SCHEMA,
    "record_saves": "save_seq bigint, partida string, payload string,"
    " saved_at timestamp, logged_at timestamp",
    "document_uploads": "upload_seq bigint, partida string, pdf_bytes binary,"
    " uploaded_at timestamp, logged_at timestamp",
    "ocr_uploads": "upload_seq bigint, partida string, output_prefix string, body string,"
    " uploaded_at timestamp, logged_at timestamp",
    "lookup_requests": "request_id bigint, partida string, output_prefix string,"
    " ttl_seconds bigint, requested_at timestamp",
    "key_requests": "request_id bigint, object_key string, ttl_seconds bigint,"
    " requested_at timestamp",
}

# Approximate micro-batch size per core. A stream commits its progress after each micro-batch.
_BATCH_BYTES_PER_CORE = 512 * 2**20


@dataclass(frozen=True)
class Snapshot:
    """Reads the tables in a snapshot folder with their predefined schemas."""

    spark: SparkSession
    folder: str

    def location(self, name: str) -> str:
        """Return the path of a table's Parquet file or folder."""
        return locations.join(self.folder, f"{name}.parquet")

    def table(self, name: str) -> DataFrame:
        """Read a table as a batch DataFrame."""
        reader = (
            self.spark.read.schema(SCHEMAS[name])
            if name in SCHEMAS
            else self.spark.read
        )
        return reader.parquet(locations.literal(self.location(name)))

    def stream(self, name: str) -> DataFrame:
        """Read a table as a streaming DataFrame without copying its files."""
        # The file source accepts a single file as well as a folder only when the path is a glob.
        pattern = locations.literal(self.location(name)).removesuffix("t") + "[t]"
        batch_bytes = self.spark.sparkContext.defaultParallelism * _BATCH_BYTES_PER_CORE
        reader = self.spark.readStream.option("maxBytesPerTrigger", batch_bytes)
        return reader.schema(SCHEMAS[name]).parquet(pattern)

    def records(self, *field_paths: str) -> DataFrame:
        """Read the curated records, pruned to the ID and the dotted field paths if any are given."""
        schema = (
            prune_schema([RECORD_ID, *field_paths]) if field_paths else RECORD_SCHEMA
        )
        return locations.read_parquet(self.spark, schema, self.location("partidas"))

    def listing(self) -> DataFrame:
        """Read the bucket listing, without object contents."""
        return locations.read_parquet(
            self.spark, LISTING_SCHEMA, self.location("bucket_objects")
        )

    def bucket(self) -> TableBucket:
        """Return a read-only bucket backed directly by the snapshot."""
        return TableBucket(self.table("bucket_objects"))

    def scratch_bucket(self) -> ScratchBucket:
        """Materialize the bucket as scratch files for jobs that list, copy, write or delete them."""
        return ScratchBucket.holding(self.table("bucket_objects"))

    def scratch_table(self) -> Table:
        """Return the curated table, with new versions written to scratch, not the snapshot."""
        location = scratch.new_scratch_path(self.spark, "curated")
        return Table(
            self.spark, location, RECORD_SCHEMA, initial=self.location("partidas")
        )
