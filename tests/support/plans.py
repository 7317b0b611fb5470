"""Helpers for inspecting Spark physical plans."""

import contextlib
import io
import re

from pyspark.sql import DataFrame

from registry_lake.session import overriding


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan without truncation."""
    no_truncation_conf = {
        "spark.sql.maxMetadataStringLength": "9999",
        "spark.sql.debug.maxToStringFields": "999",
    }
    buffer = io.StringIO()
    with overriding(df.sparkSession, no_truncation_conf), contextlib.redirect_stdout(
        buffer
    ):
        df.explain("formatted")
    return buffer.getvalue()


def get_scanned_fields(df: DataFrame) -> set[str]:
    """Return the names of all fields read by the plan's scans, including nested fields."""
    schemas = re.findall(r"^ReadSchema: (.*)$", get_physical_plan(df), re.MULTILINE)
    return set(re.findall(r"(\w+):", " ".join(schemas)))


def steps(df: DataFrame, node_type: str) -> list[str]:
    """Return the descriptions of all plan nodes of the given type, such as ``Exchange``."""
    return [
        node
        for node in get_physical_plan(df).split("\n\n")
        if re.match(rf"\s*\(\d+\) {node_type}\b", node)
    ]
