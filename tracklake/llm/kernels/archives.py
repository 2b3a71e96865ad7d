"""Stream WARC records (ISO 28500) to and from gzip files, one record at a time per task."""

import base64
import gzip
import hashlib
import io
import json
import re
import string
import uuid
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import chain, groupby
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext

from tracklake.llm.kernels.arrays import SLICE_BYTES, split_batches

INDEX_SUFFIX = ".idx.jsonl"

# Standard WARC profile URI for revisit records with an identical payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 31
_BUFFER_BYTES = 2**20
_MAX_HEADER_BYTES = 2**20


class CorruptArchiveError(ValueError):
    """Raised when a WARC record is malformed or truncated."""


def write_partition(
    output_dir: str,
    date: str,
    compression_level: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Write a partition's pages as a single gzip stream. Empty partitions produce no file."""
    pages = (page for batch in split_batches(batches) for page in batch.to_pylist())
    if (first_page := next(pages, None)) is None:
        return
    name = f"pages-{TaskContext.get().partitionId():07d}.warc.gz"
    with (
        _open_atomic_output(f"{output_dir}/{name}") as file,
        gzip.GzipFile("", "wb", compression_level, file, 0) as stream,
    ):
        for count, page in enumerate(chain([first_page], pages), 1):
            stream.write(_build_page_record(page, date))
    yield pa.record_batch({"archive": [name], "records": [count]})


def normalise_files(
    source: str, target: str, compression_level: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Rewrite each listed `archive` with one gzip member per record and a sidecar index."""
    for name in (name for batch in batches for name in batch["archive"].to_pylist()):
        offset, count, error_message = 0, 0, None
        with (
            _open_input(f"{source}/{name}") as compressed,
            _open_atomic_output(f"{target}/{name}{INDEX_SUFFIX}") as index,
            _open_atomic_output(f"{target}/{name}") as archive,
        ):
            try:
                for headers, member in _members(
                    gzip.GzipFile(fileobj=compressed, mode="rb"), compression_level
                ):
                    location = {
                        "archive": name,
                        "offset": offset,
                        "length": len(member),
                    }
                    index.write(
                        json.dumps(location | _summarize_headers(headers)).encode()
                        + b"\n"
                    )
                    archive.write(member)
                    offset, count = offset + len(member), count + 1
            except (
                CorruptArchiveError,
                EOFError,
                gzip.BadGzipFile,
                zlib.error,
            ) as error:
                error_message = str(error)
        stats = {"archive": [name], "records": [count], "bytes": [offset]}
        yield pa.record_batch(
            stats | {"damage": pa.array([error_message], pa.string())}
        )


def fetch_records(
    archive_dir: str, schema: pa.Schema, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Read the record for each index entry, decompressing only its gzip member."""
    entries = (entry for batch in batches for entry in batch.to_pylist())
    records, batch_bytes = [], 0
    for name, archive_entries in groupby(entries, lambda entry: entry["archive"]):
        with _open_input(f"{archive_dir}/{name}") as archive:
            for entry in archive_entries:
                archive.seek(entry["offset"])
                record = zlib.decompress(archive.read(entry["length"]), _GZIP_WBITS)
                records.append(entry | _parse_record(record))
                if (batch_bytes := batch_bytes + len(record)) > SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(records, schema)
                    records, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(records, schema)


def _build_page_record(page: dict, date: str) -> bytes:
    """Build a response record, or a revisit record (same HTTP headers and digest, no payload)."""
    payload = page["payload"]
    original_id = page["refers_to"]
    digest = _digest(payload)
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _build_header_block("HTTP/1.1 200 OK", http_headers) + (
        payload if original_id is None else b""
    )

    def build_record_id(page_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{date}/{page_id}/{digest}').urn}>"

    headers = {
        "WARC-Type": "response" if original_id is None else "revisit",
        "WARC-Record-ID": build_record_id(page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=string.punctuation),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original_id is not None:
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": build_record_id(original_id),
            "Refers-To-Page-ID": original_id,
        }
    return _build_header_block("WARC/1.1", headers) + block + _BLANK_LINE


def _members(
    stream: BinaryIO, compression_level: int
) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's headers and its unmodified bytes compressed as a separate gzip member."""
    while header_block := _read_header_block(stream):
        headers = _fields(header_block)
        length = headers.get("content-length", "")
        if not (header_block.startswith(b"WARC/") and length.isdecimal()):
            raise CorruptArchiveError("expected a WARC header with a Content-Length")
        compressor = zlib.compressobj(compression_level, wbits=_GZIP_WBITS)
        remaining = int(length)
        member = [compressor.compress(header_block)]
        while remaining:
            if not (chunk := stream.read(min(remaining, _BUFFER_BYTES))):
                raise CorruptArchiveError("the archive ends inside a record")
            member.append(compressor.compress(chunk))
            remaining -= len(chunk)
        yield headers, b"".join(
            [*member, compressor.compress(_BLANK_LINE), compressor.flush()]
        )


def _parse_record(record: bytes) -> dict:
    stream = io.BytesIO(record)
    headers = _fields(_read_header_block(stream))
    payload = stream.read(int(headers["content-length"]))
    http_headers = {}
    if headers.get("content-type", "").startswith("application/http"):
        header_block, *body = re.split(rb"\r?\n\r?\n", payload, maxsplit=1)
        payload = b"".join(body)
        http_headers = _fields(header_block)
    is_revisit = headers.get("warc-type") == "revisit"
    declared_digest = (
        headers.get("warc-payload-digest", "").removeprefix("sha1:") or None
    )
    return _summarize_headers(headers) | {
        "headers": headers,
        "http_headers": http_headers,
        "payload_digest": declared_digest if is_revisit else _digest(payload),
        "payload": None if is_revisit else payload,
    }


def _summarize_headers(headers: dict[str, str]) -> dict[str, str | None]:
    return {
        "record_type": headers.get("warc-type"),
        "record_id": headers.get("warc-record-id"),
        "target_uri": headers.get("warc-target-uri"),
    }


def _read_header_block(stream: BinaryIO) -> bytes:
    """Skip leading blank lines and read through the next blank line. Return empty bytes at EOF."""
    header_block = b""
    while line := stream.readline(_MAX_HEADER_BYTES - len(header_block)):
        if line.strip(b"\r\n"):
            header_block += line
        elif header_block:
            return header_block + line
    if header_block:
        raise CorruptArchiveError("a record header has no end")
    return header_block


def _fields(header_block: bytes) -> dict[str, str]:
    """Parse the header fields after the first line, lowercasing names and joining folded lines."""
    lines = re.sub(r"\r?\n[ \t]+", " ", header_block.decode(errors="replace")).split(
        "\n"
    )[1:]
    fields = (line.partition(":") for line in lines)
    return {
        name.strip().lower(): value.strip() for name, colon, value in fields if colon
    }


def _build_header_block(first_line: str, fields: dict) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _resolve_path(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a Spark-style path to an Arrow file system and path."""
    scheme, host, file_path = re.fullmatch(
        r"(?:(\w+):(//[^/]*)?)?(.*)", path, re.DOTALL
    ).groups("")
    if scheme in ("", "file"):
        return pyarrow.fs.LocalFileSystem(), file_path
    return pyarrow.fs.FileSystem.from_uri(
        f"{scheme.replace('s3a', 's3')}:{host}{quote(file_path)}"
    )


def _open_input(path: str) -> BinaryIO:
    file_system, path = _resolve_path(path)
    return io.BufferedReader(file_system.open_input_file(path), _BUFFER_BYTES)


@contextmanager
def _open_atomic_output(path: str) -> Iterator[BinaryIO]:
    """Open a temporary file and rename it on success, so a failed task leaves no partial output."""
    file_system, path = _resolve_path(path)
    temp_path = f"{path.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
    with file_system.open_output_stream(temp_path, None, _BUFFER_BYTES) as file:
        yield file
    file_system.move(temp_path, path)
