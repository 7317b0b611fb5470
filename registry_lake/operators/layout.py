"""List the ids in each storage layout and reconcile the new layout against the legacy one."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from registry_lake.functions import keys
from registry_lake.functions.columns import coalesce_false
from registry_lake.operators import payloads
from registry_lake.schema import RECORD_ID
from registry_lake.sources.buckets import ReadableBucket

# Maps each migration check to the `check_id_presence` column that it tests.
RECONCILIATION_CHECKS = {"table": "in_table", "documents": "in_documents"}
SAMPLE_SIZE = 5


def list_legacy_ids(
    bucket: ReadableBucket, reserved: Sequence[str] = keys.RESERVED_FOLDERS
) -> DataFrame:
    """Return the bucket's top-level folder names as ``partida``, excluding reserved folders."""
    folders = bucket.folders()
    return folders.filter(~folders.folder.isin(*reserved)).select(
        folders.folder.alias("partida")
    )


def get_document_ids(listing: DataFrame) -> DataFrame:
    """Return the distinct ids parsed from the current PDFs' object keys, as ``partida``."""
    documents = listing.filter(F.col("object_key").startswith(keys.DOCUMENT_PREFIX))
    ids = documents.select(keys.listed_document_id("object_key").alias("partida"))
    return ids.dropna().distinct()


def paginate_ids(ids: DataFrame, limit: int | None, offset: int = 0) -> DataFrame:
    """Skip ``offset`` ids in listing order and return the next ``limit``, or all if it is None."""
    sorted_ids = ids.orderBy(keys.listing_sort_key("partida"))
    if limit is not None:
        return sorted_ids.offset(offset).limit(limit)
    # An offset without a limit would send all the remaining ids through a single task.
    return ids.join(sorted_ids.limit(offset), "partida", "left_anti") if offset else ids


def with_listing_position(limited_ids: DataFrame, offset: int = 0) -> DataFrame:
    """Add ``pos``, the 1-based listing position, to a small set of rows selected by a limit."""
    window = Window.orderBy(keys.listing_sort_key("partida"))
    return limited_ids.select((F.row_number().over(window) + offset).alias("pos"), "*")


def filter_metadata_files(objects: DataFrame) -> DataFrame:
    """Keep only the legacy JSON metadata files and add each one's record id as ``partida``."""
    candidates = objects.filter(F.col("object_key").endswith(keys.METADATA_SUFFIX))
    with_id = candidates.withColumn("partida", keys.legacy_id("object_key"))
    return with_id.filter(F.col("object_key") == keys.metadata_key("partida"))


def read_metadata(
    bucket: ReadableBucket,
    ids: DataFrame | None = None,
    reserved: Sequence[str] = keys.RESERVED_FOLDERS,
) -> DataFrame:
    """Return the JSON file's ``content`` or read ``error`` for the given legacy ids, or for all."""
    if ids is None:
        files = bucket.read_per_folder(keys.METADATA_SUFFIX).withColumnRenamed(
            "folder", "partida"
        )
        return files.filter(~F.col("partida").isin(*reserved))
    requests = ids.withColumn("object_key", keys.metadata_key("partida"))
    return bucket.read(requests, suffix=keys.METADATA_SUFFIX)


def validate_legacy_records(
    bucket: ReadableBucket,
    ids: DataFrame | None = None,
    reserved: Sequence[str] = keys.RESERVED_FOLDERS,
) -> DataFrame:
    """Read and validate the legacy records for the given ids, or for all ids by default."""
    return validate_legacy_files(read_metadata(bucket, ids, reserved))


def validate_legacy_files(files: DataFrame) -> DataFrame:
    """Run ``payloads.validate_payloads`` on legacy files; failed reads get ``read_error``."""
    error = F.col("error") if "error" in files.columns else F.lit(None)
    return payloads.validate_payloads(files, "content").select(
        "partida",
        F.when(error.isNotNull(), payloads.READ_ERROR)
        .otherwise(F.col("verdict"))
        .alias("verdict"),
        F.coalesce(error, "detail").alias("detail"),
        "misfits",
        "record",
        F.col("content").alias("payload"),
    )


def build_record_keys(records: DataFrame, root: str, output_prefix: str) -> DataFrame:
    """Build each stored id's object keys and document URI, whether or not the objects exist."""
    document_key = keys.document_key(RECORD_ID)
    ids = records.select(RECORD_ID).distinct()
    return ids.select(
        RECORD_ID,
        keys.metadata_key(RECORD_ID).alias("metadata_key"),
        keys.legacy_pdf_key(RECORD_ID).alias("legacy_pdf_key"),
        document_key.alias("document_key"),
        keys.output_key(F.lit(keys.LINKED), RECORD_ID).alias("linked_key"),
        keys.output_key(F.lit(output_prefix), RECORD_ID).alias("output_key"),
        keys.object_uri(root, document_key).alias("document_uri"),
    )


def check_id_presence(
    listing: DataFrame,
    records: DataFrame,
    reserved: Sequence[str] = keys.RESERVED_FOLDERS,
) -> DataFrame:
    """Return one row per id, flagging its presence in the legacy folders, table and documents.

    ``at_document_key`` is stricter than ``in_documents``: the PDF must be at its exact key.
    ``objects`` and ``total_bytes`` describe the legacy folder. Needs one scan and one shuffle.
    """
    legacy_id = keys.legacy_id("object_key", reserved)
    listed_id = keys.listed_document_id("object_key")
    bucket_ids = listing.select(
        F.coalesce(legacy_id, listed_id).alias("partida"),
        F.when(legacy_id.isNotNull(), F.col("size_bytes")).alias("legacy_bytes"),
        listed_id.isNotNull().alias("in_documents"),
        (listed_id == keys.document_id("object_key")).alias("at_document_key"),
    )
    table_ids = records.select(
        F.col(RECORD_ID).alias("partida"), F.lit(True).alias("in_table")
    )
    all_ids = bucket_ids.unionByName(table_ids, allowMissingColumns=True).dropna(
        subset="partida"
    )
    presence = all_ids.groupBy("partida").agg(
        (F.count("legacy_bytes") > 0).alias("in_legacy"),
        coalesce_false(F.max("in_table")).alias("in_table"),
        coalesce_false(F.max("in_documents")).alias("in_documents"),
        coalesce_false(F.max("at_document_key")).alias("at_document_key"),
        F.count("legacy_bytes").alias("objects"),
        F.sum("legacy_bytes").alias("total_bytes"),
    )
    is_migrated = F.col("in_table") & F.col("in_documents")
    return presence.withColumn("blocks_cleanup", F.col("in_legacy") & ~is_migrated)


def reconcile(presence: DataFrame) -> DataFrame:
    """Return one row per check with the count and a sample of the missing legacy ids.

    The comparison is one-way and by id only. ``presence`` is read several times; persist it first.
    """
    checks = []
    for name, presence_col in RECONCILIATION_CHECKS.items():
        is_missing = F.col("in_legacy") & ~F.col(presence_col)
        sample = presence.filter(is_missing).orderBy("partida").limit(SAMPLE_SIZE)
        sample_ids = sample.agg(
            F.array_join(F.array_sort(F.collect_list("partida")), ",")
        )
        counts = presence.agg(
            F.count_if("in_legacy").alias("legacy_count"),
            F.count_if(presence_col).alias("present_count"),
            F.count_if(is_missing).alias("missing_count"),
        )
        checks.append(
            counts.select(
                F.lit(name).alias("check_name"),
                "*",
                (F.col("missing_count") == 0).alias("passed"),
                sample_ids.scalar().alias("sample_ids"),
            )
        )
    return checks[0].unionByName(checks[1])
