"""Common store interface: object access by exact key, and listing by independent key ranges."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import AbstractContextManager
from typing import BinaryIO, NamedTuple

# Approximate number of entries that a scan lists before delegating the rest to other tasks.
NAMES_PER_SCAN = 5000

_COMPARE_CHUNK_BYTES = 2**20


class ObjectInfo(NamedTuple):
    """Object metadata. A listing may omit ``size`` and ``modified`` (epoch microseconds)."""

    key: str
    size: int | None = None
    modified: int | None = None


class KeyRange(NamedTuple):
    """The keys in ``(after, until]`` that start with ``prefix``. ``None`` means unbounded."""

    prefix: str
    after: str | None = None
    until: str | None = None


class Store(ABC):
    """Base class for access to the objects under one root.

    Instances are serialized to tasks and connect when used as a context manager. All failures are
    raised as ``OSError``. Methods may be called from multiple threads.
    """

    # Number of concurrent requests per task, to hide latency.
    concurrency = 16
    # Requests per thread dispatch. Batching helps when a request costs less than dispatching it.
    run_length = 1

    def __init__(self, root: str, names_per_scan: int = NAMES_PER_SCAN) -> None:
        self.root = root.rstrip("/")
        self.names_per_scan = names_per_scan

    @abstractmethod
    def __enter__(self) -> Store:
        """Open the connection."""

    @abstractmethod
    def __exit__(self, *_: object) -> None:
        """Release the connection's resources."""

    def spans(self, prefix: str) -> list[KeyRange]:
        """Return the initial key ranges for listing a prefix. Does not require a connection."""
        return [KeyRange(prefix)]

    @abstractmethod
    def scan(self, key_range: KeyRange) -> Iterator[ObjectInfo | KeyRange]:
        """Yield some of the objects in a key range, and disjoint subranges covering the rest."""

    def scan_for_folders(self, key_range: KeyRange) -> Iterator[ObjectInfo | KeyRange]:
        """Like ``scan``, but may skip root objects and yield just one per top-level folder."""
        return self.scan(key_range)

    @abstractmethod
    def stat(self, key: str | None) -> ObjectInfo | None:
        """Return an object's size and modification time, or ``None`` if it does not exist."""

    @abstractmethod
    def _open(self, key: str | None) -> AbstractContextManager[BinaryIO]:
        """Open an object as a binary stream. Raise ``FileNotFoundError`` if it does not exist."""

    @abstractmethod
    def _put(self, key: str, content: bytes, content_type: str) -> None:
        """Write an object atomically."""

    @abstractmethod
    def _duplicate(self, source_key: str, target_key: str) -> None:
        """Copy an existing object atomically."""

    def read(self, key: str | None) -> bytes | None:
        """Return an object's content, or ``None`` if it does not exist."""
        try:
            with self._open(key) as source:
                return source.read()
        except FileNotFoundError:
            return None

    def write(self, key: str, content: bytes | None, content_type: str) -> int:
        """Write an object atomically and return the number of bytes written."""
        if content is None:
            raise OSError("no content")
        self._put(key, content, content_type)
        return len(content)

    def restore(self, key: str, content: bytes | None, content_type: str) -> int:
        """Like ``write``, but not necessarily atomic. Use only while the store has no readers."""
        return self.write(key, content, content_type)

    def copy(self, source_key: str, target_key: str) -> str:
        """Copy atomically within the store. Return ``copied``, or ``missing`` if no source exists."""
        if self.stat(source_key) is None:
            return "missing"
        self._duplicate(source_key, target_key)
        return "copied"

    def compare(self, source_key: str, target_key: str) -> str:
        """Compare contents. Return ``same``, ``different``, or ``missing`` if no source exists."""
        source = self.stat(source_key)
        target = self.stat(target_key)
        if source is None:
            return "missing"
        if target is None or source.size != target.size:
            return "different"
        with self._open(source_key) as source_stream, self._open(
            target_key
        ) as target_stream:
            while chunk := source_stream.read(_COMPARE_CHUNK_BYTES):
                if chunk != target_stream.read(len(chunk)):
                    return "different"
        return "same"
