"""Stores scoped to a job's scratch workspace. These are the only stores that can delete objects.

They take a workspace rather than a path, so they can only delete data written in the same run.
"""

from __future__ import annotations

import copy
import errno
import os
from collections.abc import Iterator
from contextlib import ExitStack, suppress
from typing import TYPE_CHECKING

from pyarrow import fs

from registry_lake.sources.stores import s3
from registry_lake.sources.stores.base import ObjectInfo, KeyRange
from registry_lake.sources.stores.folders import (
    INTERNAL_FOLDER,
    FolderStore,
    is_path_safe_key,
)

if TYPE_CHECKING:
    from registry_lake.scratch import Workspace

_ESCAPED_PREFIX = f"{INTERNAL_FOLDER}/aside/"
_ESCAPED_SUFFIX = ".object"
_MAX_SEGMENT_LENGTH = 200
_PATH_CONFLICT_ERRNOS = (
    errno.EEXIST,
    errno.EISDIR,
    errno.ENOTDIR,
    errno.ENAMETOOLONG,
    errno.ENOTEMPTY,
)
_DELETE_BATCH_SIZE = 32


class ScratchFolderStore(FolderStore):
    """A folder store that accepts arbitrary keys, as an object store does.

    Objects are stored at their key's path where possible. Keys such as ``x/`` or ``a//b``, or ``x``
    when ``x/y`` exists, are escaped: the object is stored under the hex-encoded key instead.
    """

    def __init__(self, workspace: Workspace) -> None:
        super().__init__(workspace.folder)

    def for_removing(self) -> ScratchFolderStore:
        """Return a multithreaded copy for deletes, as even a local disk is slow to free blocks."""
        store = copy.copy(self)
        store.concurrency, store.run_length = (
            FolderStore.concurrency,
            _DELETE_BATCH_SIZE,
        )
        return store

    def spans(self, prefix: str) -> list[KeyRange]:
        """Return the ranges that cover the prefix for both escaped and regular keys."""
        is_internal = prefix.startswith(f"{INTERNAL_FOLDER}/")
        return [
            KeyRange(_escape_key(prefix)),
            *([] if is_internal else [KeyRange(prefix)]),
        ]

    def scan(self, key_range: KeyRange) -> Iterator[ObjectInfo | KeyRange]:
        """Scan the range, decoding escaped keys back to their original form."""
        for item in super().scan(key_range):
            if isinstance(item, ObjectInfo) and item.key.startswith(_ESCAPED_PREFIX):
                hex_key = (
                    item.key.removeprefix(_ESCAPED_PREFIX)
                    .removesuffix(_ESCAPED_SUFFIX)
                    .replace("/", "")
                )
                item = item._replace(key=bytes.fromhex(hex_key).decode())
            yield item

    def scan_for_folders(self, key_range: KeyRange) -> Iterator[ObjectInfo | KeyRange]:
        """Scan for folders, listing all escaped keys because they may belong to any folder."""
        return (
            self.scan(key_range)
            if key_range.prefix.startswith(_ESCAPED_PREFIX)
            else super().scan_for_folders(key_range)
        )

    def restore(self, key: str, content: bytes | None, content_type: str) -> int:
        """Write a new file directly to its final path, because the filesystem serializes renames.

        Falls back to an atomic write if the path is taken, including by an earlier task attempt.
        """
        if self._is_mounted and content is not None and is_path_safe_key(key):
            path = f"{self._base}/{key}"
            with suppress(OSError):
                self._make_folder_of(path)
                with open(path, "xb") as sink:
                    return sink.write(content)
        return self.write(key, content, content_type)

    def remove(self, key: str) -> bool:
        """Delete an object. A missing object counts as deleted, so task retries are idempotent."""
        if info := self._file(key):
            with suppress(FileNotFoundError):
                self._files.delete_file(info.path)
        return True

    def discard(self, name: str) -> Iterator[str]:
        """Delete a file or small folder, or yield a large folder's entries for other tasks to delete.

        ``name`` is a path relative to the root: folders end in a slash and the root is the empty
        string. The root and large folders are only emptied, not deleted.
        """
        with suppress(FileNotFoundError):
            if name and not name.endswith("/"):
                self._files.delete_file(f"{self._base}/{name}")
            elif name and self._is_small(name):
                self._discard_folder(name[:-1])
            else:
                for entry, is_folder in self._named(f"{self._base}/{name}", name):
                    yield f"{entry.key}/" if is_folder else entry.key

    def _discard_folder(self, name: str) -> None:
        path = f"{self._base}/{name}"
        with ExitStack() as stack:
            if self._is_own_disk:
                # Hold the folder open so its block is freed on close, not under the parent's lock.
                stack.callback(os.close, os.open(path, os.O_RDONLY))
            self._files.delete_dir(path)

    def _is_small(self, folder: str) -> bool:
        """Return whether a folder has at most ``names_per_scan`` entries, counted recursively."""
        remaining, pending = self.names_per_scan, [folder]
        while pending:
            name = pending.pop()
            for entry, is_folder in self._named(f"{self._base}/{name}", name):
                remaining -= 1
                if remaining < 0:
                    return False
                if is_folder:
                    pending.append(f"{entry.key}/")
        return True

    def _file(self, key: str | None) -> fs.FileInfo | None:
        # Try the regular path first: nearly all objects are there, and none exists at both paths.
        if (info := super()._file(key)) or key is None:
            return info
        info = self._info(self._aside_path(key))
        return info if info.is_file else None

    def _path(self, key: str | None) -> str | None:
        if key is None:
            return None
        escaped_path = self._aside_path(key)
        return (
            super()._path(key)
            if is_path_safe_key(key) and not self._info(escaped_path).is_file
            else escaped_path
        )

    def _publish(self, temp_path: str, target: str, key: str) -> None:
        try:
            super()._publish(temp_path, target, key)
        except OSError as error:
            if error.errno not in _PATH_CONFLICT_ERRNOS:
                raise
            super()._publish(temp_path, self._aside_path(key), key)

    def _aside_path(self, key: str) -> str:
        return f"{self._base}/{_escape_key(key)}{_ESCAPED_SUFFIX}"


class ScratchS3Store(s3.S3Store):
    """A scratch workspace in an object store, where keys need no escaping."""

    def __init__(self, workspace: Workspace) -> None:
        super().__init__(workspace.folder)

    def scan(self, key_range: KeyRange) -> Iterator[ObjectInfo | KeyRange]:
        """Scan the range, excluding the workspace's marker object and internal files."""
        for item in super().scan(key_range):
            if (
                isinstance(item, KeyRange)
                or item.key
                and not item.key.startswith(INTERNAL_FOLDER)
            ):
                yield item

    def remove(self, key: str) -> bool:
        """Delete an object. A missing object counts as deleted, so task retries are idempotent."""
        self._client.delete_object(**self._address(key))
        return True


def _escape_key(key: str) -> str:
    """Hex-encode a key as short path segments. The encoding is prefix-preserving."""
    hex_key = key.encode().hex()
    segments = (
        hex_key[start : start + _MAX_SEGMENT_LENGTH]
        for start in range(0, len(hex_key), _MAX_SEGMENT_LENGTH)
    )
    return _ESCAPED_PREFIX + "/".join(segments)
