"""Executor-side file operations that Spark lacks: listing, unzipping and record splitting.

These functions run inside ``mapInArrow`` tasks. They stream their input, so task memory does not
grow with file size, and they leave field parsing and cleaning to Spark.
"""

from __future__ import annotations

import codecs
import hashlib
import io
import re
import sys
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import chain, groupby, islice
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_BYTES = 32 * 1024
PIECE_CHARS = 1024 * 1024
_BUFFER_BYTES = 1024 * 1024
_ROWS_PER_BATCH = 64
_NAMES_PER_BATCH = 10_000
_LONGEST_FILE_NAME = 200
_QUOTED_TEXT = r'[^"]*+(?:""[^"]*+)*+'


class StorageError(Exception):
    """A storage read failed. This does not imply corruption, so the task fails and is retried."""


class BadArchiveError(Exception):
    """An archive cannot be fully extracted."""


class Member(NamedTuple):
    """A delimited file: either an archive member or a plain file, whose ``name`` is ``None``."""

    name: str | None
    open: Callable[[], BinaryIO]
    encoding: str
    size_bytes: int


def list_folders(
    recursive: bool, schema: pa.Schema, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each folder's entries, including hidden ones. Missing folders are treated as empty."""

    def iter_entries(folder: dict) -> Iterator[dict]:
        fs, root = _open_system(folder["location"])
        selector = FileSelector(root, allow_not_found=True, recursive=recursive)
        for entry in fs.get_file_info(selector):
            relative_path = entry.path.removeprefix(root).lstrip("/")
            yield {
                "path": f"{folder['path']}/{relative_path}".lstrip("/"),
                "modified_at": entry.mtime_ns and entry.mtime_ns // 1000,
                "location": f"{folder['location'].rstrip('/')}/{quote(relative_path)}",
                "is_folder": entry.type == FileType.Directory,
            }

    entries = (
        entry
        for b in batches
        for folder in b.to_pylist()
        for entry in iter_entries(folder)
    )
    while batch_entries := list(islice(entries, _NAMES_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(batch_entries, schema)


def for_each_file(
    read: Callable[[dict], Iterable[dict]],
    schema: pa.Schema,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Apply ``read`` to each file, emitting its rows or one error row for a corrupt archive.

    Each row includes ``accepted_before``, the number of records the task accepted before it.
    """

    def iter_rows(file: dict) -> Iterator[dict]:
        metadata = {"source_file": file["path"], "modified_at": file["modified_at"]}
        try:
            yield from (metadata | row for row in read(file))
        except BadArchiveError as error:
            yield metadata | {"fault": "bad_archive", "detail": str(error)}

    files = (
        batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))
    )
    rows = _add_accepted_offsets(chain.from_iterable(map(iter_rows, files)))
    while batch_rows := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(batch_rows, schema)


def _add_accepted_offsets(rows: Iterable[dict]) -> Iterator[dict]:
    n_accepted = 0
    for row in rows:
        yield row | {"accepted_before": n_accepted}
        if "fault" not in row:
            n_accepted += len(row.get("records", ()))


def record_blocks(
    file: dict, member_suffix: str | None, delimiter: str, headers_only: bool
) -> Iterator[dict]:
    """Yield one header or error row per member, followed by blocks of complete records.

    A block's records are either all accepted or all rejected with the same ``fault``.
    """
    for member in _iter_members(file, member_suffix):
        metadata = {"member": member.name, "encoding": member.encoding}
        batches = _iter_record_batches(partial(_iter_decoded_chunks, member), delimiter)
        first_batch, is_unterminated = next(batches, ([], False))
        if not first_batch or is_unterminated:
            yield metadata | {
                "fault": "no_header",
                "detail": "the file has no whole record",
            }
            continue
        raw_header = _split_fields(first_batch[0], delimiter)
        header = [name.strip().lower() for name in raw_header]
        if len(set(header)) < len(header):
            yield metadata | {
                "fault": "duplicate_column",
                "detail": f"the header is {first_batch[0]}",
            }
            continue

        metadata |= {"header": header}
        yield metadata | {"spellings": raw_header}
        if not headers_only:
            data_batches = chain([(first_batch[1:], False)], batches)
            yield from (
                metadata | block
                for block in _iter_data_blocks(data_batches, delimiter, len(header))
            )


def _iter_data_blocks(
    batches: Iterator[tuple[list[str], bool]], delimiter: str, n_columns: int
) -> Iterator[dict]:
    def has_too_many_fields(record: str) -> bool:
        return (
            record.count(delimiter) >= n_columns
            and len(_split_fields(record, delimiter)) > n_columns
        )

    field_count_error = {
        "fault": "too_many_fields",
        "detail": f"the header has only {n_columns} fields",
    }
    open_quote_error = {"fault": "open_quote", "detail": "the file ends inside quotes"}
    row_no, piece_index = 1, 0
    for records, is_unterminated in batches:
        if is_unterminated:
            yield open_quote_error | {
                "first_row_no": row_no,
                "records": records,
                "piece": piece_index,
            }
            piece_index += 1
            continue
        for is_rejected, group in groupby(records, has_too_many_fields):
            block = {"first_row_no": row_no, "records": list(group)}
            yield block | field_count_error if is_rejected else block
            row_no += len(block["records"])


def unpack_members(file: dict, member_suffix: str, output_uri: str) -> Iterator[dict]:
    """Extract each member to a separate UTF-8 file in a folder named after the archive."""
    fs, output_path = _open_system(output_uri)
    folder = _sanitize_member_name(file["path"])
    for member in _iter_members(file, member_suffix):
        fs.create_dir(f"{output_path}/{folder}")
        # A retried or speculative task must not leave a partial file at the final path.
        temp_path = f"{output_path}/{folder}/.draft-{uuid.uuid4().hex}"
        digest = hashlib.sha256()
        with fs.open_output_stream(temp_path, compression=None) as stream:
            for data in map(str.encode, _iter_decoded_chunks(member)):
                digest.update(data)
                stream.write(data)
        unpacked_path = f"{folder}/{_sanitize_member_name(member.name)}"
        fs.move(temp_path, f"{output_path}/{unpacked_path}")
        yield {
            "member": member.name,
            "size_bytes": member.size_bytes,
            "encoding": member.encoding,
            "sha256": digest.hexdigest(),
            "unpacked_path": unpacked_path,
        }


def _iter_members(file: dict, member_suffix: str | None) -> Iterator[Member]:
    """Validate the whole archive and yield matching members; with no suffix, yield the file."""
    if member_suffix is None:
        yield _inspect_member(None, partial(_open_file, file))
        return
    with _open_file(file) as stream:
        try:
            archive = zipfile.ZipFile(stream)
            entries = {entry.filename: entry for entry in archive.infolist()}
            members = [
                _inspect_member(name, partial(archive.open, e))
                for name, e in entries.items()
            ]
        except (StorageError, MemoryError):
            raise
        except Exception as error:
            # Corrupt data raises many unrelated exception types, depending on the codec.
            raise BadArchiveError(f"{type(error).__name__}: {error}") from error
        yield from (member for member in members if member.name.endswith(member_suffix))


def _inspect_member(name: str | None, open_stream: Callable[[], BinaryIO]) -> Member:
    """Read a member in full to verify its checksum and determine its encoding and size."""
    decoder = codecs.getincrementaldecoder("UTF-8")()
    encoding = "UTF-8"
    size = 0
    with open_stream() as stream:
        for data in chain(iter(partial(stream.read, _BUFFER_BYTES), b""), [b""]):
            size += len(data)
            try:
                decoder.decode(data, final=not data)
            except UnicodeDecodeError:
                encoding = "ISO-8859-1"
    return Member(name, open_stream, encoding, size)


def _iter_decoded_chunks(member: Member) -> Iterator[str]:
    with member.open() as stream:
        first_chunk = stream.read(BLOCK_BYTES).removeprefix(codecs.BOM_UTF8)
        chunks = chain([first_chunk], iter(partial(stream.read, BLOCK_BYTES), b""))
        yield from codecs.iterdecode(chunks, member.encoding)


def _iter_record_batches(
    read: Callable[[], Iterator[str]], delimiter: str
) -> Iterator[tuple[list[str], bool]]:
    """Split text chunks into non-empty record batches, yielding ``(records, is_unterminated)``.

    A final record with an unclosed quote is flagged as unterminated. It may span the rest of the
    file, so it is yielded in pieces.
    """
    field_pattern = _field_pattern(delimiter)
    sep = re.escape(delimiter)
    record_or_remainder = re.compile(
        rf"({field_pattern}(?:{sep}{field_pattern})*+)\n|(.+)", re.DOTALL
    )
    chunks = read()
    buffer = ""
    n_scanned = 0
    has_terminator = False
    for n_read, chunk in enumerate(chain(chunks, [None]), 1):
        buffer += "\n" if chunk is None else chunk
        # Rescan a record that spans many chunks only once it has doubled in length.
        if chunk is not None and len(buffer) < 2 * n_scanned:
            continue
        if '"' in buffer:
            matches = record_or_remainder.findall(buffer)
            lines, buffer = [line for line, _ in matches], matches[-1][1]
        else:
            *lines, buffer = buffer.split("\n")
        n_scanned = len(buffer)
        if records := [record for line in lines if (record := line.removesuffix("\r"))]:
            has_terminator = False
            yield records, False
        if chunk is None:
            buffer = buffer.removesuffix("\n")
        elif n_scanned > PIECE_CHARS and not has_terminator:
            has_terminator = _has_record_end(
                chain([buffer], islice(read(), n_read, None)), delimiter
            )
            if not has_terminator:
                break
    for chunk in chunks:
        if len(buffer) >= PIECE_CHARS:
            yield [buffer], True
            buffer = ""
        buffer += chunk
    if buffer:
        yield [buffer], True


def _has_record_end(chunks: Iterable[str], delimiter: str) -> bool:
    """Scan ahead for a record terminator, keeping only the current field's quoting state."""
    field_pattern = _field_pattern(delimiter)
    sep = re.escape(delimiter)
    partial_field = ""
    for chunk in chain(chunks, ["\n"]):
        text = partial_field + chunk
        partial_field = text[re.match(rf"(?:{field_pattern}{sep})*+", text).end() :]
        if re.match(rf"{field_pattern}\n", partial_field):
            return True
        if quoted := re.fullmatch(rf'"{_QUOTED_TEXT}("?)', partial_field):
            partial_field = f'"{quoted[1]}'
        elif partial_field:
            # Placeholder for unquoted text: the only ordinary character that cannot be a delimiter.
            partial_field = "\r"
    return False


def _field_pattern(delimiter: str) -> str:
    return rf'(?:"{_QUOTED_TEXT}"|(?!"))[^{re.escape(delimiter)}\n]*+'


def _split_fields(record: str, delimiter: str) -> list[str]:
    sep = re.escape(delimiter)
    fields = re.findall(
        rf'(?:"({_QUOTED_TEXT})")?+([^{sep}]*+){sep}', record + delimiter
    )
    return [quoted.replace('""', '"') + unquoted for quoted, unquoted in fields]


def _sanitize_member_name(name: str) -> str:
    """Encode a name as a single, unique path segment to prevent path traversal."""
    escaped = quote(name, safe="")
    if len(escaped) > _LONGEST_FILE_NAME:
        return f"{hashlib.sha256(name.encode()).hexdigest()}+{escaped[-100:]}"
    return escaped


def _open_system(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to a filesystem and path, handling ``s3a`` and non-ASCII characters."""
    return FileSystem.from_uri(re.sub(r"\As3a:", "s3:", quote(uri, safe="%:/@")))


def _open_file(file: dict) -> BinaryIO:
    if "content" in file:
        return io.BytesIO(file["content"])
    fs, path = _open_system(file["location"])
    return io.BufferedReader(_StoredFile(fs.open_input_file(path)), _BUFFER_BYTES)


class _StoredFile(io.RawIOBase):
    """File wrapper that raises ``StorageError`` to distinguish read failures from corrupt data."""

    def __init__(self, file: pa.NativeFile):
        self._file = file

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        return self._file.seek(offset, whence)

    def readinto(self, buffer: memoryview) -> int:
        try:
            return self._file.readinto(buffer)
        except OSError as error:
            raise StorageError(str(error)) from error

    def close(self) -> None:
        self._file.close()
        super().close()
