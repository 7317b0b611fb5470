"""The record schema. Validation, normalization and the SQL table are all derived from it.

A record (*partida*) has three sections: entries (*asientos*), cards (*fichas*) and book leaves
(*folios*). Field names match those sent by the registry, including misspellings.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    IntegerType,
    StringType,
    StructType,
)

RECORD_ID = "partida_registral"

PAGE_SCHEMA = StructType().add("pagina", StringType()).add("nroPagRef", StringType())

ENTRY_SCHEMA = (
    StructType()
    .add("codActo", StringType())
    .add("codRubro", StringType())
    .add("aaTitu", StringType())
    .add("numTitu", StringType())
    .add("descActo", StringType())
    .add("nsAsiento", StringType())
    .add("nsAsiePlaca", StringType())
    .add("numPlaca", StringType())
    .add("fgExonPub", StringType())
    .add("fgExonJud", StringType())
    .add("numPag", IntegerType())
    .add("idImgAsiento", IntegerType())
    .add("letraRubro", StringType())
    .add("nombreRubro", StringType())
    .add("fechaInscripcion", StringType())
    .add("numRef", StringType())
    .add("numPagRef", StringType())
    .add("listPag", ArrayType(PAGE_SCHEMA))
    .add("nroPagTotalAiento", StringType())
    .add("refNumPart", StringType())
    .add("oficRegId", StringType())
    .add("regPubId", StringType())
    .add("areaRegId", StringType())
    .add("numPartida", StringType())
    .add("esSARP", BooleanType())
)

CARD_SCHEMA = (
    StructType()
    .add("numFicha", StringType())
    .add("fichaBis", StringType())
    .add("idImgFicha", IntegerType())
    .add("numPag", IntegerType())
    .add("listPag", ArrayType(PAGE_SCHEMA))
)

LEAF_SCHEMA = (
    StructType()
    .add("nuFoja", StringType())
    .add("nuTomo", StringType())
    .add("idImgFolio", IntegerType())
    .add("nsCade", IntegerType())
    .add("nroPagRef", StringType())
)

RECORD_SCHEMA = (
    StructType()
    .add(RECORD_ID, StringType(), nullable=False)
    .add("busqueda_id", StringType())
    .add("oficina_registral", StringType())
    .add("area_registral", StringType())
    .add("total_pages", IntegerType())
    .add("asientos", ArrayType(ENTRY_SCHEMA))
    .add("fichas", ArrayType(CARD_SCHEMA))
    .add("folios", ArrayType(LEAF_SCHEMA))
    .add("raw_response", StringType())
    .add("scraped_at", StringType())
    .add("is_sarp", BooleanType())
    .add("sarp_source", StringType())
)

SECTION_SCHEMAS = {
    "asientos": ENTRY_SCHEMA,
    "fichas": CARD_SCHEMA,
    "folios": LEAF_SCHEMA,
}


def prune_schema(paths: Iterable[str]) -> StructType:
    """Prune the record schema to dotted field paths such as ``asientos.listPag.pagina``.

    Reading Parquet or JSON with the pruned schema skips all other fields. This includes fields
    inside arrays, which the optimizer cannot prune when a query null-checks whole elements.
    """
    return _prune_type(RECORD_SCHEMA, [path.split(".") for path in paths])


def _prune_type(data_type: DataType, paths: list[list[str]]) -> DataType:
    if [] in paths:
        return data_type
    if isinstance(data_type, ArrayType):
        return ArrayType(_prune_type(data_type.elementType, paths))
    fields = data_type.fields if isinstance(data_type, StructType) else []
    unknown_fields = {path[0] for path in paths} - {field.name for field in fields}
    if unknown_fields:
        raise ValueError(f"not in the record schema: {sorted(unknown_fields)}")
    pruned_schema = StructType()
    for field in fields:
        child_paths = [path[1:] for path in paths if path[0] == field.name]
        if child_paths:
            pruned_schema.add(
                field.name, _prune_type(field.dataType, child_paths), field.nullable
            )
    return pruned_schema
