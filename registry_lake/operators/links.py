"""Generate presigned S3 URLs in bulk, with Signature Version 4 as column expressions."""

from __future__ import annotations

import hmac
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime, timedelta
from functools import partial
from urllib.parse import quote, urlencode

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from registry_lake.functions import keys, times
from registry_lake.operators import inventory
from registry_lake.operators.records import get_stored_ids

DOWNLOAD_EXPIRY_SECONDS = times.WEEK
UPLOAD_EXPIRY_SECONDS = times.DAY
MAX_EXPIRY_SECONDS = times.WEEK

_ALGORITHM = "AWS4-HMAC-SHA256"
_PDF_RESPONSE_PARAMS = {"response-content-type": keys.PDF_CONTENT_TYPE}

# Date and time placeholders for templates that are built before the signing time is known.
_DAY, _CLOCK = "~day~", "~clock~"
_TIMESTAMP_FORMAT = f"{_DAY}T{_CLOCK}Z"

# HMAC (RFC 2104): the hash block size, and the ipad and opad bytes XORed with the key.
_HMAC_BLOCK_SIZE = 64
_HMAC_PADS = (0x36, 0x5C)


@dataclass(frozen=True)
class SigningTimes:
    """The per-row signing timestamp (``moment``) and its distinct UTC dates (``days``)."""

    moment: Column
    days: Sequence[str] = ()

    @classmethod
    def fixed(cls, timestamp: datetime) -> SigningTimes:
        """Use the same signing time for all rows."""
        return cls(
            times.timestamp_literal(timestamp), [f"{times.as_utc(timestamp):%Y%m%d}"]
        )

    @classmethod
    def of(cls, df: DataFrame, col_name: str) -> SigningTimes:
        """Use a column's timestamps. Collects the distinct days, as each has its own key."""
        days = df.select(cls(F.col(col_name)).day()).dropna().distinct().collect()
        return cls(F.col(col_name), [day for (day,) in days])

    def day(self) -> Column:
        """Return each row's UTC signing date as ``yyyyMMdd``."""
        return F.replace(times.utc_date(self.moment).cast("string"), F.lit("-"))

    def written_into(self, template: Column) -> Column:
        """Replace the date and time placeholders in ``template`` with each row's signing time."""
        time_of_day = F.pmod(F.unix_seconds(self.moment), F.lit(times.DAY))
        time_parts = (F.floor(time_of_day / unit) % 60 for unit in (times.HOUR, 60, 1))
        with_date = F.replace(template, F.lit(_DAY), self.day())
        return F.replace(
            with_date, F.lit(_CLOCK), F.format_string("%02d%02d%02d", *time_parts)
        )


@dataclass(frozen=True)
class Signer:
    """Presigns URLs for one bucket without calling S3, as of ``signed_at`` by default."""

    bucket: str
    region: str
    access_key_id: str
    secret_access_key: str = field(repr=False)
    signed_at: datetime
    session_token: str | None = field(default=None, repr=False)
    host: str | None = None

    def url(
        self,
        spark: SparkSession,
        key: Column,
        method: str,
        valid_seconds: int,
        *,
        content_type: str | None = None,
        parameters: Mapping[str, str] | None = None,
        at: SigningTimes | None = None,
    ) -> Column:
        """Presign a URL for each key. A signed ``content_type`` must be sent with the request."""
        if not 1 <= valid_seconds <= MAX_EXPIRY_SECONDS:
            raise ValueError(f"a link is valid for 1 to {MAX_EXPIRY_SECONDS} seconds")
        at = at or SigningTimes.fixed(self.signed_at)
        host = self.host or f"{self.bucket}.s3.{self.region}.amazonaws.com"
        scope = f"{_DAY}/{self.region}/s3/aws4_request"
        headers = (
            {"content-type": content_type, "host": host}
            if content_type
            else {"host": host}
        )
        query_params = {
            "X-Amz-Algorithm": _ALGORITHM,
            "X-Amz-Credential": f"{self.access_key_id}/{scope}",
            "X-Amz-Date": _TIMESTAMP_FORMAT,
            "X-Amz-Expires": str(valid_seconds),
            "X-Amz-SignedHeaders": ";".join(headers),
            **(
                {"X-Amz-Security-Token": self.session_token}
                if self.session_token
                else {}
            ),
            **(parameters or {}),
        }
        query_template = urlencode(sorted(query_params.items()), quote_via=quote)
        secrets = self._secrets(spark, at.days, query_template)
        query = at.written_into(secrets["query"])
        padded_keys = secrets["day_keys"][at.day()]
        canonical_headers = "".join(
            f"{name}:{value}\n" for name, value in headers.items()
        )

        path = _encode_url_path(key)
        suffix = f"\n{canonical_headers}\n{';'.join(headers)}\nUNSIGNED-PAYLOAD"
        canonical_request = F.concat(
            F.lit(f"{method}\n"), path, F.lit("\n"), query, F.lit(suffix)
        )
        preamble = at.written_into(
            F.lit(f"{_ALGORITHM}\n{_TIMESTAMP_FORMAT}\n{scope}\n")
        )
        string_to_sign = F.concat(preamble, F.sha2(canonical_request, 256))
        inner_hash = F.unhex(
            F.sha2(F.concat(padded_keys[0], string_to_sign.cast("binary")), 256)
        )
        signature = F.sha2(F.concat(padded_keys[1], inner_hash), 256)
        unsigned_url = F.concat(F.lit(f"https://{host}"), path, F.lit("?"), query)
        return F.concat(unsigned_url, F.lit("&X-Amz-Signature="), signature)

    def expiry(self, valid_seconds: int) -> Column:
        """Return the expiry time of a URL signed at ``signed_at`` for ``valid_seconds``."""
        return times.timestamp_literal(
            times.as_utc(self.signed_at) + timedelta(seconds=valid_seconds)
        )

    def _secrets(self, spark: SparkSession, days: Sequence[str], query: str) -> Column:
        """Wrap the daily keys and query in a scalar subquery; literals would leak into plans."""
        map_type = pa.map_(pa.string(), pa.list_(pa.binary()))
        day_keys = pa.array([[(day, self._padded_keys(day)) for day in days]], map_type)
        secrets_df = spark.createDataFrame(
            pa.table({"day_keys": day_keys, "query": [query]})
        )
        return secrets_df.agg(F.first(F.struct("*"))).scalar()

    def _padded_keys(self, day: str) -> list[bytes]:
        """Derive the signing key for ``day`` and return its inner and outer padded HMAC keys."""
        key = f"AWS4{self.secret_access_key}".encode()
        for part in (day, self.region, "s3", "aws4_request"):
            key = hmac.digest(key, part.encode(), "sha256")
        return [
            bytes(byte ^ pad for byte in key.ljust(_HMAC_BLOCK_SIZE, b"\0"))
            for pad in _HMAC_PADS
        ]


def _encode_url_path(key: Column) -> Column:
    """Encode an object key as a URL path, adjusting form encoding to match the SigV4 rules."""
    encoded = F.url_encode(key)
    for form_encoded, path_encoded in {
        "+": "%20",
        "*": "%2A",
        "%7E": "~",
        "%2F": "/",
    }.items():
        encoded = F.replace(encoded, F.lit(form_encoded), F.lit(path_encoded))
    return F.concat(F.lit("/"), encoded)


def build_presigned_urls(
    records: DataFrame,
    listing: DataFrame,
    signer: Signer,
    prefixes: Sequence[str] = keys.OUTPUT_PREFIXES,
    download_seconds: int = DOWNLOAD_EXPIRY_SECONDS,
    upload_seconds: int = UPLOAD_EXPIRY_SECONDS,
) -> DataFrame:
    """For each stored record with a PDF, build its download URL and an upload URL per output."""
    spark = records.sparkSession
    documents = inventory.filter_documents(listing).join(
        get_stored_ids(records), "partida", "left_semi"
    )
    object_keys = F.array(
        "object_key", *(keys.output_key(F.lit(p), "partida") for p in prefixes)
    )
    key = F.col("object_key")
    is_download = F.col("pos") == 0
    download_url = signer.url(
        spark, key, "GET", download_seconds, parameters=_PDF_RESPONSE_PARAMS
    )
    upload_url = signer.url(
        spark, key, "PUT", upload_seconds, content_type=keys.JSON_CONTENT_TYPE
    )

    def if_download(download_value: Column | str, upload_value: Column | str) -> Column:
        return F.when(is_download, download_value).otherwise(upload_value)

    return documents.select(
        "partida", F.posexplode(object_keys).alias("pos", "object_key")
    ).select(
        "partida",
        key,
        if_download("GET", "PUT").alias("method"),
        if_download(keys.PDF_CONTENT_TYPE, keys.JSON_CONTENT_TYPE).alias(
            "content_type"
        ),
        if_download(
            signer.expiry(download_seconds), signer.expiry(upload_seconds)
        ).alias("expires_at"),
        if_download(download_url, upload_url).alias("url"),
    )


def with_order_urls(orders: DataFrame, signer: Signer, valid_seconds: int) -> DataFrame:
    """Add URLs to GET each order's PDF and PUT its ``output_key``, signed at its ``signed_at``."""
    signing_times = SigningTimes.of(orders, "signed_at")
    sign = partial(
        signer.url, orders.sparkSession, valid_seconds=valid_seconds, at=signing_times
    )
    download_url = sign(
        keys.document_key("partida"), "GET", parameters=_PDF_RESPONSE_PARAMS
    )
    upload_url = sign(F.col("output_key"), "PUT", content_type=keys.JSON_CONTENT_TYPE)
    return orders.withColumns({"download_url": download_url, "upload_url": upload_url})
