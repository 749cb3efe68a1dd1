"""Write web pages to WARC archives, and read any record-compressed archive in parallel byte ranges.

Archives must be on a file system that PyArrow can open from the executors: a shared mount, HDFS, S3 or GCS.
"""

import gzip
import hashlib
import re
import zlib
from base64 import b32encode
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from alphaloom.llm.batches import SLICE_BYTES, slice_batches
from alphaloom.llm.documents import ensure_unique_ids, text_or_empty
from alphaloom.llm.groups import add_group_aggregates
from alphaloom.session import get_shuffle_partitions, repartition_by_keys
from alphaloom.sources.storage import Location, materialize

_PAGE_URN = "urn:alphaloom:page:"
# WARC 1.1 profile for a revisit record whose payload is identical to an earlier record's.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# The two gzip magic bytes, followed by the compression method.
_GZIP_MAGIC = b"\x1f\x8b\x08"
# Maximum size of a stored (uncompressed) deflate block.
_MAX_STORED_BLOCK_BYTES = 65_535
_READ_BYTES = 1 << 14

# Marker files. A start marker without a finish marker means an incomplete write. Third-party archives have neither.
_STARTED = "archives-started.json"
_FINISHED = "archives-finished.json"

_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: Location,
    revisit_from_bytes: int = 0,
    captured_at: datetime | None = None,
) -> None:
    """Write one record per page (``page_id``, ``url``, ``html``) to ``*.warc.gz`` files in a new ``folder``.

    Payloads of at least ``revisit_from_bytes`` are deduplicated: the page with the smallest id is stored as a
    response and its duplicates as revisit records. NULL html becomes an empty payload, and a NULL or empty URL
    becomes ``about:blank``. Missing and duplicate ids are handled by ``ensure_unique_ids``. Empty input produces no
    archive. Each page is a single record regardless of length, and other columns are ignored.

    Each task commits its archive by renaming it, so task retries do not duplicate records. An interrupted write
    cannot be read. Rerunning with the same pages and settings resumes it and writes the missing archives.
    """
    if (folder / _FINISHED).exists() or (
        folder.entries() and not (folder / _STARTED).exists()
    ):
        raise FileExistsError(f"{folder.path} is not empty")
    payload = text_or_empty("html").cast("binary").alias("payload")
    pages = ensure_unique_ids(pages, "page_id", "html").select(
        "page_id", F.col("url").cast("string"), payload
    )
    digests = _digests(pages, revisit_from_bytes)
    records = repartition_by_keys(pages, ["page_id"]).join(
        _find_revisits(digests), "page_id", "left"
    )

    checksum = list(digests.agg(F.count("*"), F.bit_xor("fingerprint")).first())
    plan = {
        "pages": checksum,
        "revisit_from_bytes": revisit_from_bytes,
        "partitions": get_shuffle_partitions(folder.spark),
    }
    date = _start_or_resume_write(folder, plan, captured_at or datetime.now(UTC))
    uri = folder.uri

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in slice_batches(batches, "payload")
            for row in batch.to_pylist()
        )
        if first := next(rows, None):
            members = (
                gzip.compress(_serialize_record(date, **row), compresslevel=6, mtime=0)
                for row in chain([first], rows)
            )
            name = f"part-{TaskContext.get().partitionId():06d}.warc.gz"
            yield pa.record_batch({"n_records": [_publish(members, uri, name)]})

    (total,) = (
        records.mapInArrow(write_partition, "n_records bigint")
        .agg(F.sum("n_records"))
        .first()
    )
    (folder / _FINISHED).write_json({"records": total or 0})


def read_archives(folder: Location, split_bytes: int = 32 << 20) -> DataFrame:
    """Read all ``*.warc.gz`` files under ``folder``. Files must contain one gzip member per record.

    Files are divided into splits of ``split_bytes``. Each task seeks to the first record boundary in its split and
    reads every record that starts inside the split in full. A corrupt or truncated archive fails the job, and a
    folder with an incomplete ``write_archives`` run is rejected.

    Returns ``file``, ``offset``, ``record_type``, ``headers`` (keyed by lowercase name), ``payload_bytes``,
    ``payload_digest`` (base32 SHA-1) and ``payload``, which for HTTP records is the message body. A revisit record
    has no payload, and reports the size and digest of the original payload.
    """
    if split_bytes < 1:
        raise ValueError("split_bytes must be at least 1")
    reader = folder.spark.read.format("binaryFile").option("recursiveFileLookup", True)
    listing = reader.option(
        "pathGlobFilter", f"{{*.warc.gz,{_STARTED},{_FINISHED}}}"
    ).load(folder.path)
    _require_complete_archives(listing)
    split_starts = F.sequence(F.lit(0), F.col("length") - 1, F.lit(split_bytes))
    files = listing.where(F.col("path").endswith(".warc.gz") & (F.col("length") > 0))
    splits = files.select(
        F.col("_metadata.file_path").alias("file"),
        F.explode(split_starts).alias("start"),
    )

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for split in chain.from_iterable(batch.to_pylist() for batch in batches):
            for offset, content in _iter_gzip_members(
                split["file"], split["start"], split["start"] + split_bytes
            ):
                buffer.append(
                    {"file": split["file"], "offset": offset} | _parse_record(content)
                )
                buffered_bytes += len(content)
                if buffered_bytes >= SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)
                    buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)

    partitioned_splits = splits.repartitionByRange(
        get_shuffle_partitions(folder.spark), "file", "start"
    )
    return partitioned_splits.mapInArrow(read_splits, from_arrow_schema(_RECORD_SCHEMA))


def parse_page_id(header: str) -> Column:
    """Extract the page id from a header set by ``write_archives``, such as ``warc-record-id`` or ``warc-refers-to``."""
    return F.regexp_extract(
        F.try_element_at("headers", F.lit(header)), rf"^<{_PAGE_URN}(-?\d+)>$", 1
    ).try_cast("long")


def _start_or_resume_write(folder: Location, plan: dict, captured_at: datetime) -> str:
    """Save the write plan, or validate it against an interrupted write's plan. Return the capture date to use."""
    if not (folder / _STARTED).exists():
        (folder / _STARTED).write_json(
            plan | {"date": captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")}
        )
    saved_plan = (folder / _STARTED).read_json()
    if mismatched_keys := [
        name for name, value in plan.items() if saved_plan[name] != value
    ]:
        raise FileExistsError(
            f"{folder.path} holds a stopped write with other {' and '.join(mismatched_keys)}"
        )
    return saved_plan["date"]


def _require_complete_archives(listing: DataFrame) -> None:
    def find_folders_with(marker: str) -> DataFrame:
        return listing.where(F.col("path").endswith(f"/{marker}")).select(
            F.regexp_replace("path", "/[^/]*$", "")
        )

    if (
        incomplete := find_folders_with(_STARTED)
        .subtract(find_folders_with(_FINISHED))
        .first()
    ):
        raise FileNotFoundError(
            f"the archives in {incomplete[0]} are not finished; write them again"
        )


def _digests(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Materialize a ``fingerprint`` of each page, and a ``digest`` of each payload of at least ``min_bytes``.

    Payloads are compared by SHA-256 because SHA-1 has known collisions.
    """
    digest = F.when(F.length("payload") >= min_bytes, F.unhex(F.sha2("payload", 256)))
    return materialize(
        pages.select(
            "page_id",
            digest.alias("digest"),
            F.xxhash64(*pages.columns).alias("fingerprint"),
        )
    )


def _find_revisits(digests: DataFrame) -> DataFrame:
    """Map each duplicate ``page_id`` to ``refers_to``, the smallest page id with the same digest."""
    digests = digests.where("digest IS NOT NULL")
    id_bounds = [F.min("page_id").alias("refers_to"), F.max("page_id").alias("last")]
    duplicates = add_group_aggregates(
        digests,
        "digest",
        "page_id",
        id_bounds,
        lambda groups: groups.where("refers_to < last"),
    )
    return duplicates.where("page_id != refers_to").select("page_id", "refers_to")


def _serialize_record(
    date: str, page_id: int, url: str | None, payload: bytes, refers_to: int | None
) -> bytes:
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{_PAGE_URN}{page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe="%:/?#[]@!$&'()*+,;="),
        "WARC-Payload-Digest": f"sha1:{_sha1(payload)}",
    }
    if refers_to is None:
        block += payload
    else:
        headers |= {
            "WARC-Refers-To": f"<{_PAGE_URN}{refers_to}>",
            "WARC-Profile": _REVISIT_PROFILE,
        }
    headers |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header_lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return f"WARC/1.1\r\n{header_lines}\r\n".encode() + block + b"\r\n\r\n"


def _sha1(payload: bytes) -> str:
    return b32encode(hashlib.sha1(payload).digest()).decode()


def _publish(members: Iterator[bytes], folder_uri: str, name: str) -> int:
    """Write ``members`` to a hidden temp file, rename it unless another attempt committed first, and return the count."""
    file_system, path = FileSystem.from_uri(folder_uri)
    temp_path = f"{path}/_{uuid4().hex}.draft"
    count = 0
    with file_system.open_output_stream(temp_path, buffer_size=1 << 20) as file:
        for member in members:
            file.write(member)
            count += 1
    if file_system.get_file_info(f"{path}/{name}").type == FileType.NotFound:
        file_system.move(temp_path, f"{path}/{name}")
    else:
        file_system.delete_file(temp_path)
    return count


class _ArchiveReader:
    """Random-access archive reader. Reads are buffered because each read from remote storage is a request."""

    def __init__(self, file: pa.NativeFile):
        self.size = file.size()
        self._file = file
        self._start = 0
        self._buffer = b""

    def first_member(self, start: int, end: int) -> int | None:
        """Return the offset of the first record that starts in ``[start, end)``, or None if there is none."""
        for window_start in range(start, end, _READ_BYTES):
            window = self._read(
                window_start,
                min(_READ_BYTES, end - window_start) + len(_GZIP_MAGIC) - 1,
            )
            for match in re.finditer(_GZIP_MAGIC, window):
                if self.is_boundary(window_start + match.start()):
                    return window_start + match.start()
        return None

    def is_boundary(self, offset: int) -> bool:
        """Return whether ``offset`` is the start of a top-level record or the end of the archive.

        A payload may itself be an archive, whose members deflate stores verbatim. Unlike top-level records, nested
        members cannot be contiguous for longer than one stored block, or up to the end of the file.
        """
        lookahead_end = min(offset + _MAX_STORED_BLOCK_BYTES + 1, self.size)
        while offset < lookahead_end:
            if (member := self.member(offset)) is None:
                return False
            _, offset = member
        return True

    def member(self, offset: int) -> tuple[bytes, int] | None:
        """Return the content and end offset of the gzip member at ``offset``, or None if it is invalid or not WARC."""
        decompressor = zlib.decompressobj(wbits=31)
        content = bytearray()
        while not decompressor.eof:
            compressed = self._read(offset, _READ_BYTES)
            offset += len(compressed)
            try:
                content += decompressor.decompress(compressed)
            except zlib.error:
                return None
            if not compressed or not b"WARC/".startswith(content[:5]):
                return None
        return (
            (bytes(content), offset - len(decompressor.unused_data))
            if b"\r\n\r\n" in content
            else None
        )

    def _read(self, offset: int, count: int) -> bytes:
        end = min(offset + count, self.size)
        if offset < self._start or end > self._start + len(self._buffer):
            self._start, self._buffer = offset, self._file.read_at(
                min(4 << 20, self.size - offset), offset
            )
        return self._buffer[offset - self._start : end - self._start]


def _iter_gzip_members(uri: str, start: int, end: int) -> Iterator[tuple[int, bytes]]:
    """Yield the offset and content of each gzip member that starts in ``[start, end)``."""
    file_system, path = FileSystem.from_uri(quote(uri, safe="%:/@"))
    with file_system.open_input_file(path) as file:
        archive = _ArchiveReader(file)
        end = min(end, archive.size)
        offset = archive.first_member(start, end) if start else 0
        if offset is None:
            return
        while offset < end and (member := archive.member(offset)):
            yield offset, member[0]
            offset = member[1]
        # This also guarantees that the task reading a later split resumes at exactly this offset.
        if not archive.is_boundary(offset):
            raise ValueError(f"{uri} is damaged at or soon after byte {offset}")


def _parse_record(content: bytes) -> dict:
    headers, body = _split_headers(content)
    length = int(headers["content-length"])
    if len(body) < length or body[length:].strip(b"\r\n"):
        raise ValueError(
            f"{headers.get('warc-record-id')} is not one whole record in a gzip member of its own"
        )
    is_http = headers.get("content-type", "").startswith("application/http")
    http_headers, payload = (
        _split_headers(body[:length]) if is_http else ({}, body[:length])
    )
    record = {"record_type": headers.get("warc-type"), "headers": headers}
    if record["record_type"] != "revisit":
        return record | {
            "payload_bytes": len(payload),
            "payload_digest": _sha1(payload),
            "payload": payload,
        }
    size, (algorithm, _, digest) = http_headers.get("content-length", ""), headers.get(
        "warc-payload-digest", ""
    ).partition(":")
    return record | {
        "payload_bytes": int(size) if size.isdecimal() else None,
        "payload_digest": digest if algorithm.lower() == "sha1" else None,
    }


def _split_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a WARC or HTTP message into headers (keyed by lowercase name) and body, skipping the start line."""
    head, _, body = message.partition(b"\r\n\r\n")
    lines = re.sub(r"\r\n[ \t]+", " ", head.decode(errors="replace")).split("\r\n")[1:]
    return {
        name.strip().lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }, body
