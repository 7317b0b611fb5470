"""Generate a small snapshot by randomly sampling from lists of mostly edge-case values.

All data is synthetic, including the deliberately corrupted JSON and PDFs.
"""

from __future__ import annotations

import json
import random

from tests.support.rows import at

HOUR, DAY = 3600, 86400
WEEK, YEAR = 7 * DAY, 365 * DAY

HOT_ID = "00000007"
IDS = [f"{number:08d}" for number in range(24)]
IDS += [
    "7P",
    "7P-",
    "7p",
    " 7P",
    "7P ",
    "7ñ",
    "7😀",
    "7￮",
    "a%20b",
    "[1]",
    "_7",
    "runs",
    "7\n8",
]
EDGE_CASE_IDS = [None, "", "unknown", "x/partida_7P"]

DATES = ["05/01/2020 10:00", "05/01/2020", "2020-01-05", "2020-12-31T23", "15/01/2021"]
DATES += ["29/02/2020", "01/02/2021", "10/10/1582", "0001-01-01", "31/12/9999"]
DATES += [
    "29/02/2021",
    "00/00/0000",
    "01/01/0000",
    "5/1/2020",
    " 05/01/2020",
    "2020-1-5",
    "",
    None,
]

TIMESTAMPS = [
    "2024-01-02T00:00:00Z",
    "2024-01-01T23:59:59.999999",
    "2024-01-01T19:00:00-05:00",
]
TIMESTAMPS += [
    "2024-01-02T05:29:59.5+05:30",
    "2026-01-01T00:00:00Z",
    "2023-03-12T02:30:00",
]
TIMESTAMPS += [
    "2023-02-29T00:00:00Z",
    "2023-01-01T24:00:00",
    "2023-01-01T00:00:60",
    "2023-01-01",
]
TIMESTAMPS += ["2023-01-01T00:00:00.1234567Z", "2023-01-01T00:00:00Z\n"]
TIMESTAMPS += ["2023-01-01 00:00:00", "", None]

PAGE_REFS = ["1", "2", "3", "4", "005", "7", "0", "-1", "999999999"]
PAGE_REFS += ["1000000000", "٣", "2\n", "", None]

MALFORMED_JSON = [
    "",
    " ",
    "{",
    '{"a":1} x',
    '{"a":1}{}',
    "{}]",
    "1,2",
    "{'a':1}",
    '{"a":NaN}',
]
MALFORMED_JSON += [
    "\ufeff{}",
    '{"a":1,"a":1}',
    '{"x":[{"a":1,"\\u0061":2}]}',
    '{"a":[1,]}',
]
MALFORMED_JSON += ['{"a":01}', "<p>error</p>"]
NON_OBJECT_JSON = ["null", "[]", "[{}]", "7", '"{}"', " true "]

RAW_RESPONSES = [None, "{}", 'say "hi",\r\n  bye\\', *MALFORMED_JSON, *NON_OBJECT_JSON]
RAW_RESPONSES += 4 * [
    ' {"estado":"OK","totalPag":3,"sitio":{"v\\u00eda":"ñ","áreaM2":1.5},"nota":null}\n',
    '{"estado":7,"totalPag":3.0,"sitio":{"vía":1,"áreaM2":"2"}}',
    '{"Estado":"x","totalPag":9223372036854775808,"sitio":{"áreaM2":2e3}}',
    '{"estado":null,"totalPag":"3","sitio":[{"vía":"x"}]}',
]

# Fields to merge into a valid payload. The first list keeps it valid; the second violates the schema.
VALID_OVERRIDES = [
    {"busqueda_id": 12},
    {"busqueda_id": True},
    {"busqueda_id": 12345678.5},
    {"busqueda_id": {"b": [1], "a": None}},
    {"partida_registral": [1]},
    {"raw_response": {"z": "ñ😀\\uD83D\\uDE00", "a": None, "codActo": 5}},
    {"raw_response": '"\\uD83D\\uDE00"'},
    {"raw_response": None, "asientos": None},
    {
        "Total_Pages": "x",
        "extra": {"numPag": "1"},
        "a:b": 1.5,
        "": [],
        "_type_error": "x",
    },
    {"total_pages": -(2**31), "fichas": [{"numpag": 2**64}, {}]},
]
SCHEMA_MISMATCH_OVERRIDES = [
    {"total_pages": "7"},
    {"total_pages": 7.0},
    {"total_pages": 2**31, "is_sarp": 1},
    {"oficina_registral": {"numPag": "x"}, "sarp_source": False},
    {"raw_response": [1]},
    {"raw_response": 5},
    {"asientos": {}},
    {"asientos": [None, "x", [], {"codActo": 1, "esSARP": "true"}]},
    {"fichas": [{"listPag": [{"pagina": "1"}, {"pagina": 2}, 3], "numPag": 2**64}]},
    {"fichas": [{"listPag": ""}], "folios": [{"nsCade": 6.5}]},
]

PDFS = [b"", b"<html>", b"%PDF-1 /Count 2"]
PDFS += [b"%PDF-\xff/Count 3 %%EOF\n", b"%PDF-\xfe/Count 3 %%EOF\n"]
PDFS += [b"%PDF- /Count x /Count 007 /Count 1 %%EOF", b"%PDF- /Count 1234567890 %%EOF"]
PDFS += [b"%PDF-%%EOF" + b" " * 11, b"%PDF-%%EOF" + b" " * 12]

UNRELATED_KEYS = [
    "root.txt",
    "_hidden",
    "curated/_SUCCESS",
    "athena-results/r.csv",
    "only/.lock",
]
UNRELATED_KEYS += ["documents/partida_.pdf", "documents/partida_x/partida_7P.pdf"]
UNRELATED_KEYS += ["7P/old/metadata.json"]
UNRELATED_KEYS += [
    "documents/partida_7p.PDF",
    "documents/sub/partida_7p.pdf",
    "7P/a b*?#%2F:.txt",
]
UNRELATED_KEYS += [
    "linked/linked_ocr_.json",
    "linked/primary_ocr_7P.json",
    "other/other_ocr_7P.json",
]
UNRELATED_KEYS += [
    "documents/documents_ocr_7P.json",
    "linked/linked_ocr_a/b.json",
    "7P/scan.pdf.gz",
]
UNRELATED_KEYS += ["7P/", "7P//scan", "twice", "twice/named", "curated", "linked/"]

INVALID_KEYS = [
    None,
    "",
    "/",
    "documents",
    "documents/",
    "7P/*",
    "./root.txt",
    "7P/../root.txt",
]
INVALID_KEYS += [
    "root.txt/",
    "root.txt/x",
    "ROOT.TXT",
    "7P//metadata.json",
    "a\0",
    "x" * 300,
]

MODIFIED_TIMES = [
    at(-YEAR),
    at(-YEAR, -1),
    at(-YEAR, 1),
    at(-2 * YEAR),
    at(-DAY),
    at(0, -1),
    at(40 * DAY),
]
TTLS = [None, 0, -HOUR, HOUR, DAY, YEAR, 2**63 - 1, -(2**63)]


class _RandomDataGenerator(random.Random):
    def some(self, make_item, max_size: int = 4) -> list | None:
        """Return a random array that may be null, empty, or contain nulls and all-null structs."""
        size = self.randint(0, max_size)
        items = [
            self.choices([make_item(), None, {}], [8, 1, 1])[0] for _ in range(size)
        ]
        return None if self.random() < 0.1 else items

    def caller_id(self) -> str | None:
        return self.choice(self.choice([[HOT_ID], IDS[:6], IDS + EDGE_CASE_IDS]))

    def moment(self):
        """Return a log timestamp. Gaps between these often hit a time limit or miss it by 1 microsecond."""
        seconds = self.choice([0, WEEK, 3 * WEEK, 83 * DAY]) + 1800 * self.randint(0, 4)
        return at(seconds, self.choice([0, 0, 0, 1, -1]))

    def pages(self) -> list | None:
        return self.some(
            lambda: {"pagina": self.choice("12"), "nroPagRef": self.choice(PAGE_REFS)}
        )

    def entry(self) -> dict:
        return {
            "codActo": self.choice(["a", "B", "c", "", None]),
            "descActo": self.choice(
                ["VENTA", " venta ", "HIPOTECA", " ", "😀", "", None]
            ),
            "aaTitu": self.choice(["2020", "2021", "", None]),
            "numTitu": self.choice([*"0123456789", "", None]),
            "regPubId": self.choice(["1", "1", "1", ""]),
            "oficRegId": self.choice("12"),
            "letraRubro": self.choice([*"CCDDEd", "", None]),
            "nsAsiento": self.choice(["1", "2", "", None]),
            "numRef": self.choice(["1", "2", "", None]),
            "numPag": self.choice([1, 2**31 - 1, -1, None]),
            "idImgAsiento": self.randint(0, 9),
            "fechaInscripcion": self.choice(DATES),
            "numPartida": self.choice(IDS + 15 * EDGE_CASE_IDS[:2] + EDGE_CASE_IDS),
            "listPag": self.pages(),
        }

    def record(self) -> dict:
        return {
            "busqueda_id": self.choice(["s1", "s2", "", None]),
            "oficina_registral": self.choice(["LIMA", "LIMA", "Lima ", "", None]),
            "area_registral": self.choice(["A", "B", None]),
            "total_pages": self.choice([3, 7, 8, 0, -1, 2**31 - 1, None]),
            "asientos": self.some(self.entry, 7),
            "fichas": self.some(lambda: {"idImgFicha": 1, "listPag": self.pages()}, 2),
            "folios": self.some(
                lambda: {"idImgFolio": 2, "nroPagRef": self.choice(PAGE_REFS)}, 2
            ),
            "raw_response": self.choice(RAW_RESPONSES),
            "scraped_at": self.choice(TIMESTAMPS),
            "is_sarp": self.choice([True, False, None]),
        }

    def payload(self, stored_record: dict | None) -> str:
        if self.random() < 0.15:
            return self.choice(MALFORMED_JSON + NON_OBJECT_JSON)
        source = (
            stored_record if stored_record and self.random() < 0.6 else self.record()
        )
        fields = {name: value for name, value in source.items() if self.random() < 0.95}
        fields |= self.choice(
            self.choices([[{}], VALID_OVERRIDES, SCHEMA_MISMATCH_OVERRIDES], [3, 3, 2])[
                0
            ]
        )
        return json.dumps(
            fields,
            ensure_ascii=self.random() < 0.5,
            indent=self.choice([None, 1]),
            separators=self.choice(
                [(",", ":"), (", ", ": "), (" , ", " : "), (",", "  :\n")]
            ),
        )

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 5) + rows[:1] * (len(rows) // 3)
        return self.sample(rows, len(rows))


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Return the rows of every snapshot table, keyed by table name."""
    rng = _RandomDataGenerator(seed)
    stored_ids = rng.choices([*IDS, "", "x/partida_7P"], k=55) + [HOT_ID] * 15
    records = [{"partida_registral": partida, **rng.record()} for partida in stored_ids]
    records_by_id = {row["partida_registral"]: row for row in records}
    objects = _objects(rng, records_by_id)
    changes = [{}, {}, {"size_bytes": 99}, {"last_modified": at(1)}]
    earlier_listing = [
        row | rng.choice(changes) for row in objects if rng.random() < 0.8
    ]
    earlier_listing.append(
        {"object_key": "gone/metadata.json", "size_bytes": 0, "last_modified": at()}
    )
    keys = [row["object_key"] for row in objects]
    return {
        "partidas": rng.with_copies(records),
        "bucket_objects": objects,
        "earlier_listing": earlier_listing,
        "typed_scrapes": [_generate_typed_scrape(rng, seq) for seq in range(40)],
        **{
            name: rng.with_copies(rows)
            for name, rows in _generate_logs(rng, records_by_id, keys).items()
        },
    }


def _objects(rng: _RandomDataGenerator, records_by_id: dict[str, dict]) -> list[dict]:
    contents = {}
    for partida in IDS:
        metadata = rng.payload(records_by_id.get(partida)).encode()
        contents[f"{partida}/metadata.json"] = rng.choices(
            [metadata, b'{"a":"\xe9"}'], [12, 1]
        )[0]
        contents[f"{partida}/partida_{partida}.pdf"] = pdf = rng.choice(PDFS)
        contents[f"documents/partida_{partida}.pdf"] = rng.choice(
            [pdf, rng.choice(PDFS)]
        )
        contents[f"linked/linked_ocr_{partida}.json"] = (
            b'{"texto":"x"}' if pdf else b"{}"
        )
        contents[f"primary/primary_ocr_{partida}.json"] = b""
    sampled_contents = {
        key: content for key, content in contents.items() if rng.random() < 0.8
    }
    sampled_contents |= {key: rng.choice(PDFS) for key in UNRELATED_KEYS}
    return [
        dict(
            object_key=key,
            content=data,
            size_bytes=len(data),
            last_modified=rng.choice(MODIFIED_TIMES),
        )
        for key, data in sampled_contents.items()
    ]


def _generate_logs(
    rng: _RandomDataGenerator, records_by_id: dict[str, dict], keys: list[str]
) -> dict[str, list[dict]]:
    def generate_rows(
        count: int, seq_col: str, time_col: str, make_fields
    ) -> list[dict]:
        rows = []
        for seq in rng.sample(range(-50, 5000), count):
            partida = rng.caller_id()
            event_time = rng.moment()
            logged_at = event_time + (at(HOUR, rng.choice([-1, 0, 1])) - at())
            common_fields = {
                seq_col: seq,
                "partida": partida,
                time_col: event_time,
                "logged_at": logged_at,
            }
            rows.append(common_fields | make_fields(partida))
        return rows

    def make_payload_fields(partida):
        return {
            "payload": (
                rng.payload(records_by_id.get(partida)) if rng.random() < 0.97 else None
            )
        }

    def make_output_fields(_):
        prefix = rng.choice(["linked", "linked", "primary", "Linked", None])
        body = rng.choice(["{}", '{"t":"ñ', "", None])
        return {"output_prefix": prefix, "body": body, "ttl_seconds": rng.choice(TTLS)}

    def make_key_fields(_):
        requested_key = rng.choice(rng.choice([keys, INVALID_KEYS, keys[:1]]))
        return {"object_key": requested_key, "ttl_seconds": rng.choice(TTLS)}

    def make_pdf_fields(_):
        return {"pdf_bytes": rng.choice([*PDFS, None])}

    return {
        "record_saves": generate_rows(200, "save_seq", "saved_at", make_payload_fields),
        "document_uploads": generate_rows(
            80, "upload_seq", "uploaded_at", make_pdf_fields
        ),
        "ocr_uploads": generate_rows(
            120, "upload_seq", "uploaded_at", make_output_fields
        ),
        "lookup_requests": generate_rows(
            400, "request_id", "requested_at", make_output_fields
        ),
        "key_requests": generate_rows(
            200, "request_id", "requested_at", make_key_fields
        ),
    }


def _generate_typed_scrape(rng: _RandomDataGenerator, seq: int) -> dict:
    def make_boundary_int() -> int | None:
        return rng.choices(
            [2**31 - 1, -(2**31), None, 2**31, -(2**31) - 1], [9, 9, 9, 1, 1]
        )[0]

    def make_entry() -> dict:
        return {"codActo": "a", "listPag": rng.pages(), "numPag": make_boundary_int()}

    return {
        "export_seq": seq,
        "partida_registral": rng.choice(IDS[:12] + EDGE_CASE_IDS),
        "busqueda_id": rng.choice([2**40, -1, None]),
        "total_pages": make_boundary_int(),
        "asientos": rng.some(make_entry),
        "fichas": rng.some(lambda: {"numPag": 1}),
        "raw_response": rng.choice([None, {}, {"estado": 'ñ😀"', "totalPag": 2**40}]),
    }
