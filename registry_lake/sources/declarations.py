"""External SQL tables that track the current version of a versioned table.

Marker directories under the table root record the SQL tables registered for it, so any writer
that shares the catalog can keep them up to date. Each SQL table in turn stores the root it was
last registered for in a table property.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from registry_lake.sources import locations

_DECLARATIONS_FOLDER = "_declared"
_OWNER_PROPERTY = "registry_lake.table"


def declare_external_table(
    spark: SparkSession, name: str, schema: StructType, table_root: str, data_path: str
) -> None:
    """Create or update an external table to read ``data_path``, the current version's files.

    ``name`` must already be quoted. ``table_root`` is the versioned table's root directory.
    """
    if not spark.catalog.tableExists(name):
        qualified_path = locations.qualify_path(spark, data_path)
        spark.catalog.createTable(
            name, path=qualified_path, source="parquet", schema=schema
        )
    elif spark.catalog.getTable(name).tableType == "EXTERNAL":
        _set_table_location(spark, name, data_path)
    else:
        raise ValueError(f"{name} exists and is not an external table")
    owner = quote_literal(locations.qualify_path(spark, table_root))
    spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ('{_OWNER_PROPERTY}' = {owner})")
    locations.make_folder(
        spark, locations.join(table_root, _DECLARATIONS_FOLDER, name.encode().hex())
    )


def update_table_locations(
    spark: SparkSession, table_root: str, data_path: str
) -> None:
    """Point every SQL table that is still registered for ``table_root`` at ``data_path``."""
    for marker in locations.list_names(
        spark, locations.join(table_root, _DECLARATIONS_FOLDER)
    ):
        name = bytes.fromhex(marker).decode()
        if spark.catalog.tableExists(name):
            owner = spark.sql(
                f"SHOW TBLPROPERTIES {name} ('{_OWNER_PROPERTY}')"
            ).first()["value"]
            if owner == locations.qualify_path(spark, table_root):
                _set_table_location(spark, name, data_path)


def quote_identifier(identifier: str) -> str:
    """Escape and quote a SQL identifier with backticks."""
    return "`" + identifier.replace("`", "``") + "`"


def quote_literal(value: str) -> str:
    """Escape and quote a value as a SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _set_table_location(spark: SparkSession, name: str, data_path: str) -> None:
    spark.sql(
        f"ALTER TABLE {name} SET LOCATION {quote_literal(locations.qualify_path(spark, data_path))}"
    )
    spark.catalog.refreshTable(name)
