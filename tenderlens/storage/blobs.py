"""List, read and write binary files of any size on executors.

Spark has no binary file sink, and its `binaryFile` source skips empty files and fails above 2 GiB.
A *location* is a fully qualified Hadoop path, including the scheme.
"""

import hashlib
import io
import posixpath
import re
import shutil
from collections.abc import Iterable, Iterator
from typing import BinaryIO
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs

# Prefix for path segments that are stored percent-encoded because they would otherwise escape the
# root folder, be hidden from Spark or be rejected by Hadoop.
ESCAPE = "~"

# `bytes` is null for folders.
LISTED = pa.schema(
    {"location": pa.string(), "bytes": pa.int64(), "changed_micros": pa.int64()}
)

_COPY_BYTES = 4 << 20
_STORES: dict[str, tuple[fs.FileSystem, str]] = {}


class StoreError(Exception):
    """Raised when a read from storage fails. This does not imply that the file is corrupt."""


class _StoredFile(io.RawIOBase):
    def __init__(self, location: str):
        filesystem, path = _resolve_filesystem(location)
        self._file = filesystem.open_input_file(path)
        self._position = 0

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        position = offset + (0, self._position, self._file.size())[whence]
        if position < 0:
            raise OSError("seek before the start of the file")
        self._position = position
        return position

    def readinto(self, buffer: memoryview) -> int:
        size = min(len(buffer), self._file.size() - self._position)
        try:
            data = self._file.read_at(size, self._position) if size > 0 else b""
        except OSError as error:
            raise StoreError(str(error)) from error
        buffer[: len(data)] = data
        self._position += len(data)
        return len(data)


def open_file(content: bytes | None, location: str | None) -> BinaryIO:
    """Open a seekable stream over the file at `location`, or over `content` if it is None."""
    if location is None:
        return io.BytesIO(content)
    return io.BufferedReader(_StoredFile(location), _COPY_BYTES)


def resolve_location(root: str, path: str) -> str:
    """Return the storage location of `path` under `root`, escaping unsafe segments."""
    return posixpath.join(root, *map(_safe_name, path.split("/")))


def put(
    files: Iterable[tuple[str, bytes | None, str | None]], root: str, replace: bool
) -> None:
    """Write each `(path, content, source location)` entry to its path under `root`.

    A file becomes visible only once it is fully written. The call is idempotent, so tasks can be
    retried.
    """
    for path, *source in files:
        existing_hash = _stored_hash(location := resolve_location(root, path))
        if existing_hash and (not replace or existing_hash == _hash(*source)):
            continue
        filesystem, target_path = _resolve_filesystem(location)
        folder = posixpath.dirname(target_path)
        filesystem.create_dir(folder)
        temp_path = f"{folder}/.{uuid4().hex}.part"
        with open_file(*source) as reader, filesystem.open_output_stream(
            temp_path, None
        ) as writer:
            shutil.copyfileobj(reader, writer, _COPY_BYTES)
        filesystem.move(temp_path, target_path)


def hash_files(locations: Iterable[str]) -> pa.Array:
    """Return the SHA-256 of the file at each location, or null if the file does not exist."""
    return pa.array(map(_stored_hash, locations), pa.string())


def expand(batches: Iterable[pa.RecordBatch], depth: float) -> Iterator[pa.RecordBatch]:
    """Replace each folder in the `LISTED` rows with its contents, up to `depth` levels deep."""
    for batch in batches:
        for entry in batch.to_pylist():
            yield pa.RecordBatch.from_pylist(list(_walk(entry, depth)), LISTED)


def _walk(entry: dict, depth: float) -> Iterator[dict]:
    if entry.get("bytes") is not None or not depth:
        yield entry
        return
    filesystem, path = _resolve_filesystem(entry["location"])
    for info in filesystem.get_file_info(fs.FileSelector(path)):
        if not info.base_name.startswith((".", "_")):
            metadata = (info.size, info.mtime_ns // 1000) if info.is_file else ()
            child_fields = zip(
                LISTED.names, (f"{entry['location']}/{info.base_name}", *metadata)
            )
            yield from _walk(dict(child_fields), depth - 1)


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    store_uri, path = re.fullmatch(
        r"([^/]*(?://[^/]*)?/)(.*)", location, re.DOTALL
    ).groups()
    if store_uri not in _STORES:
        _STORES[store_uri] = fs.FileSystem.from_uri(re.sub(r"\As3a:", "s3:", store_uri))
    filesystem, base_path = _STORES[store_uri]
    return filesystem, posixpath.join(base_path or "/", path)


def _safe_name(segment: str) -> str:
    is_safe = segment[:1] not in ("", ".", "_", ESCAPE) and ":" not in segment
    return segment if is_safe else ESCAPE + quote(segment, safe="")


def _stored_hash(location: str) -> str | None:
    filesystem, path = _resolve_filesystem(location)
    return _hash(None, location) if filesystem.get_file_info(path).is_file else None


def _hash(content: bytes | None, location: str | None) -> str:
    with open_file(content, location) as stream:
        return hashlib.file_digest(stream, "sha256").hexdigest()
