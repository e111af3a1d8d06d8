"""Decompress zipped CSV files and split them into records, which Spark cannot do natively.

These helpers run on executors. Spark parses the fields downstream.
"""

import io
import lzma
import math
import re
import struct
import zipfile
import zlib
from collections.abc import Collection, Iterable, Iterator, Mapping
from contextlib import contextmanager

import pyarrow as pa

from tenderlens.sources.csv_grammar import (
    CLOSING_QUOTE,
    FIELD,
    QUOTED_CONTENT,
    UNCLOSED_RECORD_PREFIX,
    RECORD,
)
from tenderlens.storage.blobs import open_file

BLOCK_SIZE = 4 << 20

INSPECTED = pa.schema(
    {
        "path": pa.string(),
        "is_zip": pa.bool_(),
        "members": pa.int32(),
        "intact": pa.bool_(),
        "usable": pa.bool_(),
        "header": pa.list_(pa.string()),
    }
)
UNPACKED = pa.schema(
    {
        "path": pa.string(),
        "sha256": pa.string(),
        "layout": pa.string(),
        "is_record": pa.bool_(),
        "problem": pa.string(),
        "record": pa.string(),
        "retracts": pa.bool_(),
    }
)

_DAMAGE = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    LookupError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)
_DAMAGED = "damaged member"
_RECORD_PROBLEMS = (None, "wrong number of fields", "unclosed quote")


def are_zips(contents: pa.Array) -> pa.Array:
    """Check whether each binary value has a readable zip central directory."""

    def is_zip(content: bytes) -> bool:
        with _open_archive(content, None) as archive:
            return archive is not None

    return pa.array([is_zip(content.as_py()) for content in contents], pa.bool_())


def inspect(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one `INSPECTED` row per file, given its `path` and either `content` or `location`."""
    for batch in batches:
        results = [
            {"path": file["path"], **_inspect_file(file)} for file in batch.to_pylist()
        ]
        yield pa.RecordBatch.from_pylist(results, INSPECTED)


def unpack(
    batches: Iterable[pa.RecordBatch],
    layouts: Mapping[tuple[str, ...], str],
    wanted: Collection[str],
) -> Iterator[pa.RecordBatch]:
    """Yield `UNPACKED` rows: records from files in a `wanted` layout, plus a status row per file.

    `layouts` maps known headers to layout names. A file that already has a `problem` is not opened.
    Members are decompressed in a single pass, so a checksum mismatch may be detected after records
    have been emitted. In that case the status row sets `retracts` to invalidate them.
    """
    for batch in batches:
        for file in batch.to_pylist():
            if not file["problem"]:
                with _open_archive(file["content"], file.get("location")) as archive:
                    file |= yield from _unpack_member(archive, file, layouts, wanted)
            yield _to_record_batch([None], file | {"is_record": False})


@contextmanager
def _open_archive(
    content: bytes | None, location: str | None
) -> Iterator[zipfile.ZipFile | None]:
    with open_file(content, location) as stream:
        try:
            archive = zipfile.ZipFile(stream)
        except _DAMAGE:
            archive = None
        yield archive


def _is_intact(archive: zipfile.ZipFile) -> bool:
    try:
        for entry in archive.infolist():
            with archive.open(entry) as member:
                while member.read(BLOCK_SIZE):
                    pass
    except _DAMAGE:
        return False
    return True


def _inspect_file(file: dict) -> dict:
    with _open_archive(file["content"], file.get("location")) as archive:
        if archive is None:
            return {"is_zip": False, "usable": False}
        num_members = len(archive.infolist())
        is_intact = _is_intact(archive)
        is_usable = is_intact and num_members == 1
        header = _read_header(archive) if is_usable else None
        return dict(
            is_zip=True,
            members=num_members,
            intact=is_intact,
            usable=is_usable,
            header=header,
        )


def _unpack_member(
    archive: zipfile.ZipFile | None,
    file: dict,
    layouts: Mapping,
    wanted: Collection[str],
) -> Iterator[pa.RecordBatch]:
    """Yield the member's records if its layout is in `wanted`, and return the file status."""
    if archive is None:
        return {"problem": "not a zip"}
    if (num_members := len(archive.infolist())) != 1:
        return {"problem": f"{num_members} members instead of one"}
    has_emitted = False
    try:
        header = _read_header(archive)
        layout = layouts.get(tuple(header))
        if layout in wanted:
            metadata = file | {"layout": layout, "is_record": True}
            for problem, records in _split(archive, len(header), BLOCK_SIZE):
                yield _to_record_batch(
                    records if has_emitted else records[1:],
                    metadata | {"problem": problem},
                )
                has_emitted = True
        elif not _is_intact(archive):
            return {"problem": _DAMAGED}
    except _DAMAGE:
        return {"problem": _DAMAGED, "retracts": has_emitted}
    return {"layout": layout, "problem": None if layout else "unknown header"}


def _read_header(archive: zipfile.ZipFile) -> list[str]:
    for _, records in _split(archive, fields=1, block_size=0):
        return [
            _unquote(name).lower()
            for name in re.findall(f"({FIELD});", f"{records[0]};")
        ]
    return []


def _unquote(field: str) -> str:
    is_quoted = re.fullmatch(f'"{QUOTED_CONTENT}"', field)
    return re.sub(r'\\(["\\])', r"\1", field[1:-1]) if is_quoted else field


def _read_blocks(archive: zipfile.ZipFile, size: int) -> Iterator[str]:
    """Yield the member's text in blocks of about `size` characters, ending on line boundaries."""
    member = archive.open(archive.infolist()[0])
    with io.TextIOWrapper(
        member, encoding="utf-8", errors="replace", newline="\n"
    ) as reader:
        while block := reader.read(size) + reader.readline():
            yield block if block.endswith("\n") else block + "\n"


def _split(
    archive: zipfile.ZipFile, fields: int, block_size: int
) -> Iterator[tuple[str | None, list[str]]]:
    """Yield `(problem, records)` pairs, buffering only one block and one record.

    If a quoted value spans a whole block, a lookahead reader checks whether it is ever closed.
    That reader only moves forward, so running time is linear regardless of quoting.
    """
    complete_pattern = rf"\n|((?:{FIELD};){{{fields - 1}}}{FIELD})\n|({RECORD})\n"
    unclosed_pattern = rf"({UNCLOSED_RECORD_PREFIX}[^\n]*+)\n"
    flush_regex = re.compile(rf"{complete_pattern}|{unclosed_pattern}()")
    incremental_regex = re.compile(
        rf"{complete_pattern}|(?!{UNCLOSED_RECORD_PREFIX}{QUOTED_CONTENT}\Z){unclosed_pattern}|([\s\S]+)"
    )
    lookahead = _find_first_quotes(archive, block_size)
    quote_block_index = -1
    is_closing_quote = False

    def extract_records(
        regex: re.Pattern, parts: list[str]
    ) -> Iterator[tuple[str | None, list[str]]]:
        *record_groups, remainders = zip(*regex.findall("".join(parts)))
        for problem, records in zip(_RECORD_PROBLEMS, record_groups):
            if any(records):
                yield problem, list(filter(None, records))
        return list(filter(None, remainders[-1:]))

    buffer = []
    for block_index, block in enumerate(_read_blocks(archive, block_size)):
        in_quotes = bool(buffer) and re.fullmatch(QUOTED_CONTENT, block)
        buffer.append(block)
        while in_quotes and quote_block_index <= block_index:
            quote_block_index, is_closing_quote = next(lookahead, (math.inf, False))
        if not (in_quotes and is_closing_quote):
            buffer = yield from extract_records(
                flush_regex if in_quotes else incremental_regex, buffer
            )
    if buffer:
        yield from extract_records(flush_regex, buffer)


def _find_first_quotes(
    archive: zipfile.ZipFile, block_size: int
) -> Iterator[tuple[int, bool]]:
    """For each block with unescaped quotes, yield its index and whether the first ends a field."""
    for block_index, block in enumerate(_read_blocks(archive, block_size)):
        if not re.fullmatch(QUOTED_CONTENT, block):
            yield block_index, bool(re.match(QUOTED_CONTENT + CLOSING_QUOTE, block))


def _to_record_batch(records: list[str | None], metadata: dict) -> pa.RecordBatch:
    columns = {
        field.name: pa.repeat(
            pa.scalar(metadata.get(field.name), field.type), len(records)
        )
        for field in UNPACKED
    }
    return pa.RecordBatch.from_pydict(columns | {"record": records}, UNPACKED)
