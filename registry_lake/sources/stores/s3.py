"""Store for S3 and S3-compatible services. Keys are literal strings and are listed by range."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing, contextmanager, suppress
from datetime import datetime, timedelta, timezone
from typing import Any, BinaryIO

from registry_lake.sources.stores.base import (
    NAMES_PER_SCAN,
    ObjectInfo,
    KeyRange,
    Store,
)

SCHEMES = ("s3://", "s3a://")

_MAX_KEY_BYTES = 1024
_NOT_FOUND_CODES = ("404", "NoSuchKey", "NotFound")
_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def default_client() -> Any:
    """Create a boto3 client using the executor environment's credentials, region and endpoint."""
    try:
        import boto3
        from botocore.config import Config
    except ImportError as error:
        raise ImportError("S3 buckets need boto3 on the executors") from error
    return boto3.client("s3", config=Config(max_pool_connections=2 * Store.concurrency))


class S3Store(Store):
    """Store rooted at ``s3://bucket`` or ``s3://bucket/folder``. Calls ``connect`` once per task."""

    def __init__(
        self,
        root: str,
        names_per_scan: int = NAMES_PER_SCAN,
        connect: Callable[[], Any] = default_client,
    ) -> None:
        super().__init__(root, names_per_scan)
        self._name, slash, folder = self.root.partition("://")[2].partition("/")
        self._base = folder + slash
        self._connect = connect

    def __enter__(self) -> S3Store:
        self._client = self._connect()
        return self

    def __exit__(self, *_: object) -> None:
        self._client.close()

    def scan(self, key_range: KeyRange) -> Iterator[ObjectInfo | KeyRange]:
        """List the first few pages of the range and split the rest into ranges for other tasks."""
        request = {"Bucket": self._name, "Prefix": self._base + key_range.prefix}
        if key_range.after is not None:
            request["StartAfter"] = self._base + key_range.after
        listed_keys: list[str] = []
        while len(listed_keys) < self.names_per_scan:
            with _translate_client_errors():
                page = self._client.list_objects_v2(**request)
            for item in page.get("Contents", ()):
                key = item["Key"].removeprefix(self._base)
                if key_range.until is not None and key > key_range.until:
                    return
                listed_keys.append(key)
                yield ObjectInfo(
                    key, item["Size"], _to_epoch_micros(item["LastModified"])
                )
            if not page["IsTruncated"]:
                return
            request["ContinuationToken"] = page["NextContinuationToken"]
        bounds = [listed_keys[-1], *_cuts(listed_keys, key_range), key_range.until]
        yield from (
            KeyRange(key_range.prefix, *pair) for pair in zip(bounds, bounds[1:])
        )

    def stat(self, key: str | None) -> ObjectInfo | None:
        """Fetch metadata with a HEAD request. Access denied raises instead of returning ``None``."""
        with suppress(FileNotFoundError), _translate_client_errors():
            head = self._client.head_object(**self._address(key))
            return ObjectInfo(
                key, head["ContentLength"], _to_epoch_micros(head["LastModified"])
            )
        return None

    @contextmanager
    def _open(self, key: str | None) -> Iterator[BinaryIO]:
        with _translate_client_errors():
            with closing(self._client.get_object(**self._address(key))["Body"]) as body:
                yield body

    def _put(self, key: str, content: bytes, content_type: str) -> None:
        with _translate_client_errors():
            self._client.put_object(
                Body=content, ContentType=content_type, **self._address(key)
            )

    def _duplicate(self, source_key: str, target_key: str) -> None:
        source = self._address(source_key)
        target = self._address(target_key)
        with _translate_client_errors():
            self._client.copy_object(CopySource=source, **target)

    def _address(self, key: str | None) -> dict[str, str]:
        if key is None or not 0 < len((self._base + key).encode()) <= _MAX_KEY_BYTES:
            raise FileNotFoundError(f"not a usable key: {key!r}")
        return {"Bucket": self._name, "Key": self._base + key}


def _cuts(listed_keys: Sequence[str], key_range: KeyRange) -> list[str]:
    """Estimate split points for the remaining keys by extrapolating from those already listed.

    For keys ``0012`` to ``0047``, the split points are ``005`` to ``009``, ``01`` to ``09`` and
    ``1`` to ``9``. A poor estimate costs an empty request or another split, but never skips a key.
    """
    last_key = listed_keys[-1]
    common_len = len(os.path.commonprefix([listed_keys[0], last_key]))
    alphabet = {
        char for key in listed_keys for char in key[common_len : common_len + 2]
    }
    prefixes = (
        last_key[:length] for length in range(len(key_range.prefix), common_len + 1)
    )
    candidates = {prefix + char for prefix in prefixes for char in alphabet}
    return sorted(
        split
        for split in candidates
        if last_key < split and (key_range.until is None or split < key_range.until)
    )


def _to_epoch_micros(timestamp: datetime) -> int:
    return (timestamp - _EPOCH) // timedelta(microseconds=1)


@contextmanager
def _translate_client_errors() -> Iterator[None]:
    """Re-raise client errors as ``OSError``, or ``FileNotFoundError`` for a missing object.

    Catches ``Exception`` because naming a narrower base class would require importing the client.
    """
    try:
        yield
    except OSError:
        raise
    except Exception as error:
        code = (getattr(error, "response", None) or {}).get("Error", {}).get("Code")
        raise (FileNotFoundError if code in _NOT_FOUND_CODES else OSError)(
            str(error)
        ) from error
