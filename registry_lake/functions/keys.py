"""Build object keys from record ids, and parse record ids from object keys.

=====================================  ==============
``{id}/metadata.json``                 legacy record
``{id}/partida_{id}.pdf``              legacy PDF
``documents/partida_{id}.pdf``         current PDF
``{prefix}/{prefix}_ocr_{id}.json``    OCR output
=====================================  ==============

Ids are strings and are inserted into keys verbatim. A null id produces a null key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from registry_lake.functions.columns import ColumnOrName, as_column

# Top-level folders that do not contain a legacy record.
RESERVED_FOLDERS = (
    "runs",
    "curated",
    "documents",
    "linked",
    "primary",
    "athena-results",
)

# OCR output types. Requests that do not specify one default to LINKED.
LINKED = "linked"
PRIMARY = "primary"
OUTPUT_PREFIXES = (LINKED, PRIMARY)

DOCUMENT_PREFIX = "documents/partida_"
METADATA_SUFFIX = "/metadata.json"

# Content types for documents and OCR outputs.
PDF_CONTENT_TYPE = "application/pdf"
JSON_CONTENT_TYPE = "application/json"


def metadata_key(partida: ColumnOrName) -> Column:
    """Return the key of a record's JSON metadata in the legacy layout."""
    return F.concat(partida, F.lit(METADATA_SUFFIX))


def legacy_pdf_key(partida: ColumnOrName) -> Column:
    """Return the key of a record's PDF in the legacy layout."""
    return F.concat(partida, F.lit("/partida_"), partida, F.lit(".pdf"))


def document_key(partida: ColumnOrName) -> Column:
    """Return the key of a record's PDF in the current layout."""
    return F.concat(F.lit(DOCUMENT_PREFIX), partida, F.lit(".pdf"))


def output_key(prefix: ColumnOrName, partida: ColumnOrName) -> Column:
    """Return the key of a record's OCR output under the given prefix."""
    return F.concat(prefix, F.lit("/"), prefix, F.lit("_ocr_"), partida, F.lit(".json"))


def prefix_or_default(prefix: ColumnOrName) -> Column:
    """Return the requested OCR output prefix, defaulting to ``LINKED`` when null."""
    return F.coalesce(prefix, F.lit(LINKED))


def object_uri(root: str, key: ColumnOrName) -> Column:
    """Return a key's full URI under a bucket root such as ``s3://name``."""
    return F.concat(F.lit(root.rstrip("/") + "/"), key)


def top_level_folder(key: ColumnOrName) -> Column:
    """Return the first path segment of a key, or null for a root-level file."""
    return F.when(as_column(key).contains("/"), F.substring_index(key, "/", 1))


def legacy_id(key: ColumnOrName, reserved: Sequence[str] = RESERVED_FOLDERS) -> Column:
    """Return the id of the legacy folder containing a key at any depth, or null if there is none."""
    folder = top_level_folder(key)
    return F.when(~folder.isin(*reserved), folder)


def listing_sort_key(partida: ColumnOrName) -> Column:
    """Return a sort key that puts legacy ids in bucket listing order: ``7P-/`` before ``7P/``."""
    return F.concat(partida, F.lit("/"))


def classify_key(key: ColumnOrName) -> Column:
    """Classify a key as ``root``, the name of its reserved folder, or ``legacy``."""
    folder = top_level_folder(key)
    return (
        F.when(folder.isNull(), "root")
        .when(folder.isin(*RESERVED_FOLDERS), folder)
        .otherwise("legacy")
    )


def document_id(key: ColumnOrName) -> Column:
    """Parse the id from a key, exactly inverting :func:`document_key`; null for any other key."""
    return _substring_between(as_column(key), F.lit(DOCUMENT_PREFIX), ".pdf")


def listed_document_id(key: ColumnOrName) -> Column:
    """Parse the id from a PDF's file name, which is how verification matches PDFs to records.

    Unlike :func:`document_id`, this returns ``y`` for ``documents/partida_x/partida_y.pdf``.
    """
    file_name = F.substring_index(key, "/", -1)
    return F.when(
        as_column(key).startswith(DOCUMENT_PREFIX),
        _substring_between(file_name, F.lit("partida_"), ".pdf"),
    )


def parse_output_id(key: ColumnOrName) -> Column:
    """Invert :func:`output_key`, using the top-level folder as the prefix; null for other keys."""
    folder = top_level_folder(key)
    return _substring_between(
        as_column(key), F.concat(folder, F.lit("/"), folder, F.lit("_ocr_")), ".json"
    )


def is_output_key(key: ColumnOrName) -> Column:
    """Check whether a key is an OCR output key, under any prefix, with a well-formed id."""
    return (top_level_folder(key) != "") & is_well_formed_id(parse_output_id(key))


def is_well_formed_id(partida: ColumnOrName) -> Column:
    """Check that an id parsed from a key is non-empty and contains no path separator."""
    return (as_column(partida) != "") & ~as_column(partida).contains("/")


def _substring_between(text: Column, prefix: Column, suffix: str) -> Column:
    inner = F.substring(
        text, F.length(prefix) + 1, F.length(text) - F.length(prefix) - len(suffix)
    )
    return F.when(text.startswith(prefix) & text.endswith(suffix), inner)
