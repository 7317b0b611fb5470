"""A fake S3 client backed by an in-memory object store local to the calling process."""

from __future__ import annotations

import io
import sys
import threading
from collections.abc import Mapping
from datetime import datetime, timezone

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

LIST_PAGE_SIZE = 10
LAST_MODIFIED = datetime(2025, 1, 1, 0, 0, 0, 1, tzinfo=timezone.utc)


class FakeClientError(Exception):
    """An S3 error response, shaped like botocore's ``ClientError``."""

    def __init__(self, code: str) -> None:
        super().__init__(code)
        self.response = {"Error": {"Code": code}}


class FakeClient:
    """Serve objects from ``contents``, blocking reads until ``together`` concurrent requests are waiting."""

    def __init__(self, contents: Mapping[str, bytes], together: int = 1) -> None:
        self.contents, self.types = dict(contents), {}
        self._gate = threading.Barrier(together, timeout=10)

    def list_objects_v2(self, **request: str) -> dict:
        self._gate.wait()
        start_after = request.get("ContinuationToken", request.get("StartAfter", ""))
        keys = sorted(
            k
            for k in self.contents
            if k.startswith(request["Prefix"]) and k > start_after
        )
        page = keys[:LIST_PAGE_SIZE]
        items = [
            {"Key": k, "Size": len(self.contents[k]), "LastModified": LAST_MODIFIED}
            for k in page
        ]
        response = {"IsTruncated": len(keys) > LIST_PAGE_SIZE}
        return response | (
            {"Contents": items, "NextContinuationToken": page[-1]} if page else {}
        )

    def head_object(self, **request: str) -> dict:
        return {
            "ContentLength": len(self._content(request["Key"])),
            "LastModified": LAST_MODIFIED,
        }

    def get_object(self, **request: str) -> dict:
        return {"Body": io.BytesIO(self._content(request["Key"]))}

    def put_object(self, **request: str) -> None:
        self.contents[request["Key"]] = request["Body"]
        self.types[request["Key"]] = request["ContentType"]

    def copy_object(self, **request: str) -> None:
        self.contents[request["Key"]] = self._content(request["CopySource"]["Key"])

    def close(self) -> None:
        """Do nothing; there is no connection to close."""

    def _content(self, key: str) -> bytes:
        self._gate.wait()
        if key not in self.contents:
            raise FakeClientError("403" if key.endswith("forbidden") else "404")
        return self.contents[key]
