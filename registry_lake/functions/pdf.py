"""Checks on the raw bytes of a PDF."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from registry_lake.functions.columns import ColumnOrName

# A PDF starts with the header and has the trailer within its last few bytes.
HEADER = b"%PDF-"
TRAILER = b"%%EOF"
TRAILER_BYTES = 16


def has_header(content: ColumnOrName) -> Column:
    """Check whether the content starts with the PDF header."""
    return F.startswith(content, F.lit(HEADER))


def has_trailer(content: ColumnOrName) -> Column:
    """Check for the PDF end-of-file marker near the end, which indicates a complete download."""
    return F.contains(
        F.substring(content, -TRAILER_BYTES, TRAILER_BYTES), F.lit(TRAILER)
    )


def page_count(content: ColumnOrName) -> Column:
    """Return the first ``/Count`` value, or null if it is missing or has more than nine digits."""
    # Latin-1 maps every byte to one character, so binary image data cannot cause decoding errors.
    digits = F.regexp_extract(F.decode(content, "ISO-8859-1"), r"/Count (\d+)", 1)
    return parse_page_number(digits)


def parse_page_number(text: Column) -> Column:
    """Parse one to nine ASCII digits as an integer, returning null for any other input."""
    return F.when(text.rlike(r"\A\d{1,9}\z"), text.cast("int"))
