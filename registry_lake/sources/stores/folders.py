"""Object store backed by a directory tree on a shared mount, HDFS or any PyArrow filesystem."""

from __future__ import annotations

import errno
import os
import posixpath
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyarrow import fs

from registry_lake.sources.stores.base import ObjectInfo, KeyRange, Store

# Holds internal files, such as in-progress writes. Excluded from listings.
INTERNAL_FOLDER = ".registry-lake"

_NOT_FOUND_ERRNOS = (errno.ENOENT, errno.ENOTDIR, errno.ENAMETOOLONG)
_BLOCK_DEVICES = "/sys/dev/block"


def is_path_safe_key(key: str | None) -> bool:
    """Return whether the key maps unambiguously to a path under the root."""
    segments = (key or "").split("/")
    return (
        {"", ".", ".."}.isdisjoint(segments)
        and "\0" not in key
        and segments[0] != INTERNAL_FOLDER
    )


class FolderStore(Store):
    """Maps keys to file paths, rejecting any that would alias another file or escape the root.

    Listing a single folder cannot be parallelized. Its entries are streamed, and after the first
    few thousand, subfolder scans and size lookups are delegated to other tasks.
    """

    def __enter__(self) -> FolderStore:
        scheme, _, rest = self.root.partition("://")
        authority, _, folder = rest.partition("/")
        self._is_mounted = scheme == "file"
        if self._is_mounted:
            self._files, fs_root = fs.LocalFileSystem(), "/"
        else:
            self._files, fs_root = fs.FileSystem.from_uri(f"{scheme}://{authority}/")
        self._base = posixpath.join(fs_root, folder).rstrip("/")
        self._drafts = f"{self._base}/{INTERNAL_FOLDER}/drafts-{uuid.uuid4().hex}"
        self._has_drafts = False
        self._last_made: str | None = None
        self._is_own_disk = self._is_mounted and _is_on_local_disk(self._base)
        if self._is_own_disk:
            # With no latency to hide, threads only add lock contention. Respect a caller's override.
            vars(self).setdefault("concurrency", 1)
        return self

    def __exit__(self, *_: object) -> None:
        if self._has_drafts:
            self._files.delete_dir(self._drafts)

    def scan(self, key_range: KeyRange) -> Iterator[ObjectInfo | KeyRange]:
        """List the prefix recursively. Past the scan limit, yield subfolders as key ranges."""
        remaining = self.names_per_scan
        pending = [key_range.prefix]
        while pending and remaining > 0:
            for entry, is_folder in self._children(pending.pop()):
                remaining -= 1
                if not is_folder:
                    yield self._measured(entry) if remaining > 0 else entry
                elif remaining > 0:
                    pending.append(f"{entry.key}/")
                else:
                    yield KeyRange(f"{entry.key}/")
        yield from map(KeyRange, pending)

    def scan_for_folders(self, key_range: KeyRange) -> Iterator[ObjectInfo | KeyRange]:
        """Delegate top-level folders to other tasks, each of which stops at its first file."""
        if "/" not in key_range.prefix:
            children = self._children(key_range.prefix)
            yield from (
                KeyRange(f"{entry.key}/") for entry, is_folder in children if is_folder
            )
            return
        for item in self.scan(key_range):
            yield item
            if isinstance(item, ObjectInfo):
                return

    def stat(self, key: str | None) -> ObjectInfo | None:
        """Return the file's metadata, or ``None`` if the key is missing or refers to a folder."""
        info = self._file(key)
        return _to_object_info(key, info) if info else None

    def _file(self, key: str | None) -> fs.FileInfo | None:
        info = self._info(f"{self._base}/{key}") if is_path_safe_key(key) else None
        return info if info and info.is_file else None

    def _measured(self, entry: ObjectInfo) -> ObjectInfo:
        if entry.size is not None:
            return entry
        return _to_object_info(entry.key, self._info(f"{self._base}/{entry.key}"))

    def _children(self, prefix: str) -> Iterator[tuple[ObjectInfo, bool]]:
        """Yield ``(entry, is_folder)`` for each direct child of the prefix's folder matching it."""
        parent, slash, _ = prefix.rpartition("/")
        path = f"{self._base}/{parent}"
        if slash and not self._is_folder(parent):
            return
        for entry, is_folder in self._named(path, parent + slash):
            if entry.key.startswith(prefix) and entry.key != INTERNAL_FOLDER:
                yield entry, is_folder

    def _named(self, path: str, folder: str) -> Iterator[tuple[ObjectInfo, bool]]:
        if self._is_mounted:
            with os.scandir(path) as entries:
                for entry in entries:
                    yield ObjectInfo(folder + entry.name), entry.is_dir(
                        follow_symlinks=False
                    )
        else:
            for info in self._files.get_file_info(fs.FileSelector(path.rstrip("/"))):
                yield _to_object_info(folder + info.base_name, info), not info.is_file

    def _is_folder(self, name: str) -> bool:
        is_under_root = is_path_safe_key(name.removeprefix(f"{INTERNAL_FOLDER}/"))
        return (
            is_under_root
            and self._info(f"{self._base}/{name}").type == fs.FileType.Directory
        )

    def _path(self, key: str | None) -> str | None:
        return f"{self._base}/{key}" if is_path_safe_key(key) else None

    def _info(self, path: str) -> fs.FileInfo:
        try:
            return self._files.get_file_info(path)
        except OSError as error:
            if error.errno not in _NOT_FOUND_ERRNOS:
                raise
            return fs.FileInfo(path, fs.FileType.NotFound)

    def _open(self, key: str | None) -> pa.NativeFile:
        path = self._path(key)
        try:
            if path:
                return self._files.open_input_file(path)
        except OSError as error:
            if error.errno not in _NOT_FOUND_ERRNOS and not self._is_folder(key):
                raise
        raise FileNotFoundError(key)

    def _put(self, key: str, content: bytes, content_type: str) -> None:
        def write_file(path: str) -> None:
            options = {"compression": None, "metadata": {"Content-Type": content_type}}
            with self._files.open_output_stream(path, **options) as sink:
                sink.write(content)

        self._place(key, write_file)

    def _duplicate(self, source_key: str, target_key: str) -> None:
        self._place(
            target_key, lambda path: self._files.copy_file(self._path(source_key), path)
        )

    def _place(self, key: str, write_file: Callable[[str], None]) -> None:
        """Write to a temporary file and rename it, so readers never see a partial file."""
        target = self._path(key)
        if target is None:
            raise OSError(f"not a usable key: {key!r}")
        if not self._has_drafts:
            self._files.create_dir(self._drafts)
            self._has_drafts = True
        temp_path = f"{self._drafts}/{uuid.uuid4().hex}"
        write_file(temp_path)
        self._publish(temp_path, target, key)

    def _publish(self, temp_path: str, target: str, key: str) -> None:
        self._make_folder_of(target)
        self._files.move(temp_path, target)

    def _make_folder_of(self, path: str) -> None:
        folder = posixpath.dirname(path)
        if folder != self._last_made:
            self._files.create_dir(folder)
            self._last_made = folder


def _is_on_local_disk(path: str) -> bool:
    """Return whether the path is known to be on a local disk rather than a network mount."""
    if not (os.path.isdir(_BLOCK_DEVICES) and os.path.exists(path)):
        return False
    device = os.stat(path).st_dev
    return os.path.exists(f"{_BLOCK_DEVICES}/{os.major(device)}:{os.minor(device)}")


def _to_object_info(key: str, info: fs.FileInfo) -> ObjectInfo:
    return (
        ObjectInfo(key, info.size, info.mtime_ns // 1000)
        if info.is_file
        else ObjectInfo(key)
    )
