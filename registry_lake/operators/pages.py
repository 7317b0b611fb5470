"""Index pages by the entry, card or folio that contains them, and find missing pages."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from registry_lake import scratch
from registry_lake.functions.columns import let
from registry_lake.functions.pdf import parse_page_number
from registry_lake.operators.skew import SkewAwareWindow, salted_lookup_join
from registry_lake.schema import RECORD_ID, SECTION_SCHEMAS

# The field that identifies an element's scanned image, by section.
IMAGE_FIELDS = {
    "asientos": "idImgAsiento",
    "fichas": "idImgFicha",
    "folios": "idImgFolio",
}

# The nested fields that `index` reads.
INDEX_PATHS = (
    *(f"{section}.{field}" for section, field in IMAGE_FIELDS.items()),
    "asientos.listPag",
    "fichas.listPag",
    "folios.nroPagRef",
)

_PAGE_SENTINEL = 2**31


def _field_or_null(section: str, element: Column, name: str) -> Column:
    """Return an element's field, or a typed null if the section's schema has no such field."""
    if name in SECTION_SCHEMAS[section].names:
        return element[name]
    source_schema = next(
        schema for schema in SECTION_SCHEMAS.values() if name in schema.names
    )
    return F.lit(None).cast(source_schema[name].dataType)


def _concat_section_elements(
    get_fields: Callable[[str, Column], dict[str, Column]],
) -> Column:
    """Concatenate all three sections into ``(section, pos, null_element, fields...)`` structs."""

    def transform_section(section: str) -> Column:
        def to_struct(element: Column, position: Column) -> Column:
            return F.struct(
                F.lit(section).alias("section"),
                position.alias("pos"),
                element.isNull().alias("null_element"),
                *(
                    value.alias(name)
                    for name, value in get_fields(section, element).items()
                ),
            )

        return F.coalesce(F.transform(section, to_struct), F.array())

    return F.concat(*map(transform_section, SECTION_SCHEMAS))


def summarize_elements(records: DataFrame, *keep: str) -> DataFrame:
    """Return non-null field counts and page stats per entry, card and folio, even null ones."""

    def get_fields(section: str, element: Column) -> dict[str, Column]:
        pages = _field_or_null(section, element, "listPag")
        non_null_count = sum(
            element[name].isNotNull().cast("int")
            for name in SECTION_SCHEMAS[section].names
        )
        last_page = F.try_element_at(pages, F.lit(-1))["nroPagRef"]
        return {
            "filled_fields": F.when(element.isNotNull(), non_null_count),
            "image_id": element[IMAGE_FIELDS[section]],
            "num_pag": _field_or_null(section, element, "numPag"),
            "n_pages": F.array_size(pages),
            "null_pages": F.array_size(F.filter(pages, lambda page: page.isNull())),
            "last_page_ref": F.coalesce(
                last_page, _field_or_null(section, element, "nroPagRef")
            ),
        }

    return records.select(*keep, F.inline(_concat_section_elements(get_fields)))


def index(records: DataFrame) -> DataFrame:
    """Return one row per listed page of an entry or card, and one per folio (a single page)."""

    def get_fields(section: str, element: Column) -> dict[str, Column]:
        return {
            "image_id": element[IMAGE_FIELDS[section]],
            "pages": _field_or_null(section, element, "listPag"),
            "own_ref": _field_or_null(section, element, "nroPagRef"),
        }

    return (
        records.select(RECORD_ID, F.inline(_concat_section_elements(get_fields)))
        .filter(~F.col("null_element"))
        .select("*", F.posexplode_outer("pages").alias("page_pos", "page"))
        .filter(F.col("page").isNotNull() | (F.col("section") == "folios"))
        .select(
            RECORD_ID,
            "section",
            "pos",
            "page_pos",
            "image_id",
            "page.pagina",
            parse_page_number(F.coalesce("page.nroPagRef", "own_ref")).alias("page_no"),
        )
    )


def get_first_page_lists(records: DataFrame) -> DataFrame:
    """Summarise each row's first non-empty page list among its entries, and among its cards."""

    def get_first_non_empty(section: str) -> Column:
        page_lists = F.col(section)["listPag"]
        has_pages = F.transform(page_lists, lambda pages: F.array_size(pages) > 0)
        position = F.array_position(has_pages, True).cast("int") - 1
        return F.struct(
            F.lit(section).alias("section"),
            position.alias("pos"),
            F.get(page_lists, position).alias("pages"),
        )

    first_page = F.get("pages", 0)
    return (
        records.select(
            RECORD_ID,
            F.inline(
                F.array(get_first_non_empty("asientos"), get_first_non_empty("fichas"))
            ),
        )
        .dropna(subset="pages")
        .select(
            RECORD_ID,
            "section",
            "pos",
            F.array_size("pages").alias("n_pages"),
            first_page["pagina"].alias("first_pagina"),
            first_page["nroPagRef"].alias("first_page_ref"),
            F.array_join("pages.nroPagRef", ",").alias("page_refs"),
        )
    )


def find_page_gaps(records: DataFrame) -> DataFrame:
    """Find the page ranges between 1 and a record's ``total_pages`` that none of its rows lists.

    Uses gaps and islands: each row is reduced to its ranges of consecutive pages, usually one, and
    the gaps lie between them. Pages are never enumerated, so a very large total adds no cost.
    """
    page_ranges = scratch.checkpoint(
        records.select(
            RECORD_ID, F.inline(let(_sorted_page_numbers(), _consecutive_ranges))
        )
        .groupBy(RECORD_ID, "first")
        .agg(F.max("last").alias("last"))
    )
    window = SkewAwareWindow(page_ranges, [RECORD_ID], ["first"])
    gaps = window.preceding_max(page_ranges, "covered", F.col("last")).select(
        RECORD_ID,
        (F.coalesce("covered", F.lit(0)) + 1).alias("first_page"),
        (F.col("first") - 1).alias("last_page"),
    )
    gap_start = F.col("first_page")
    gap_end = F.col("last_page")
    totals = (
        records.groupBy(RECORD_ID).agg(F.max("total_pages").alias("total")).dropna()
    )
    return (
        salted_lookup_join(
            gaps.filter(gap_start <= gap_end), totals, [RECORD_ID], "inner", window.hot
        )
        .withColumn("last_page", F.least(gap_end, "total"))
        .filter(gap_start <= gap_end)
        .select(
            RECORD_ID,
            gap_start.cast("int"),
            gap_end.cast("int"),
            (gap_end - gap_start + 1).cast("int").alias("missing_pages"),
        )
    )


def _sorted_page_numbers() -> Column:
    """Return a row's sorted page numbers, followed by a sentinel that closes the last gap."""

    def get_page_refs(section: str) -> Column:
        page_lists = F.array_compact(F.col(section)["listPag"])
        return F.coalesce(F.flatten(page_lists)["nroPagRef"], F.array())

    folio_refs = F.coalesce("folios.nroPagRef", F.array())
    refs = F.concat(get_page_refs("asientos"), get_page_refs("fichas"), folio_refs)
    page_numbers = F.transform(refs, lambda ref: parse_page_number(ref).cast("long"))
    positive_numbers = F.filter(page_numbers, lambda number: number > 0)
    return F.sort_array(F.array_union(positive_numbers, F.array(F.lit(_PAGE_SENTINEL))))


def _consecutive_ranges(pages: Column) -> Column:
    starts = F.filter(pages, lambda page, i: ~F.get(pages, i - 1).eqNullSafe(page - 1))
    ends = F.filter(pages, lambda page, i: ~F.get(pages, i + 1).eqNullSafe(page + 1))
    return F.zip_with(
        starts, ends, lambda a, b: F.struct(a.alias("first"), b.alias("last"))
    )
