"""Write web archives (WARC 1.1), index them for random access, and read them in parallel.

An archive compressed as a single gzip stream is not splittable: one task must read it from the
start. `normalize_archives` does this once, recompressing each record as its own gzip member and
indexing the members in a JSON Lines sidecar, `NAME.idx`. Any task can then fetch any record.
"""

import base64
import gzip
import hashlib
import io
import itertools
import json
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from typing import BinaryIO
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from lotledger.llm.workers import (
    create_output_folder,
    open_file,
    publish_file,
    ship_package,
)
from lotledger.operators.slicing import shuffle_partitions
from lotledger.sources.folders import Folder
from lotledger.sources.scratch import materialize_as_parquet

_TEXT, _NUMBER = pa.string(), pa.int64()
_WRITE_RESULT_SCHEMA = pa.schema({"path": _TEXT, "n_records": _NUMBER})
_NORMALIZE_RESULT_SCHEMA = pa.schema(
    {"source": _TEXT, "archive": _TEXT, "n_records": _NUMBER, "error": _TEXT}
)
_INDEX_SCHEMA = (
    "archive string, offset long, length long, record_type string, url string"
)
_RECORDS_SCHEMA = pa.schema(
    {
        "archive": _TEXT,
        "offset": _NUMBER,
        "record_type": _TEXT,
        "record_id": _TEXT,
        "url": _TEXT,
        "date": _TEXT,
        "page_id": _NUMBER,
        "refers_to": _NUMBER,
        "payload_bytes": _NUMBER,
        "payload_digest": _TEXT,
        "payload": pa.binary(),
    }
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URL_SAFE_CHARACTERS = "!#$%&'()*+,/:;=?@[]"
_BLANK_LINE = b"\r\n\r\n"
_GZIP = 16 + zlib.MAX_WBITS
_CHUNK_BYTES = 1 << 20
_BATCH_BYTES = 4 << 20


def write_pages(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    archive_bytes: int = 1 << 30,
) -> DataFrame:
    """Write one record per (`page_id`, `url`, `html`) row to a new folder and return the files.

    Each file is a single gzip stream, which is fastest to write, and holds about `archive_bytes`
    uncompressed. Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with
    the largest id becomes a response record and the rest become revisit records. Rows tied on that
    id are all responses, and null ids sort lowest. Null html is written as empty and a null url as
    `about:blank`. Other columns are ignored.
    """
    ship_package(pages.sparkSession)
    folder = create_output_folder(pages.sparkSession, path)
    date = (
        f"{(captured_at or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    )
    payload = F.coalesce("html", F.lit("")).cast("binary")
    captures = pages.select(
        F.col("page_id").cast("long"),
        F.coalesce("url", F.lit("about:blank")).alias("url"),
        payload.alias("payload"),
        F.sha1(payload).alias("digest"),
    )
    originals = (
        captures.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(
            F.max(F.struct("page_id", "url")).alias("original"),
            F.count("*").alias("copies"),
        )
        .where(F.col("copies") > 1)
    )

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (_build_page_record(page, date) for page in _iter_rows(batches))
        for part, first_record in enumerate(records):
            uri = f"{folder}/pages-{TaskContext.get().partitionId():06d}-{part:04d}.warc.gz"
            count = _write_stream(
                uri, itertools.chain([first_record], records), archive_bytes
            )
            yield pa.RecordBatch.from_pylist(
                [{"path": uri, "n_records": count}], _WRITE_RESULT_SCHEMA
            )

    # Spark's skew join handling splits the partition if one payload is very common. Sorting makes
    # the output deterministic, so a retried task writes the same files.
    joined = captures.join(
        materialize_as_parquet(originals.drop("copies")), "digest", "left"
    )
    ordered = joined.sortWithinPartitions("page_id", "url", "digest")
    return materialize_as_parquet(
        ordered.mapInArrow(write_partition, from_arrow_schema(_WRITE_RESULT_SCHEMA))
    )


def list_archives(spark: SparkSession, path: str) -> DataFrame:
    """Recursively list the `path` of every `*.warc.gz` file in a folder."""
    reader = spark.read.options(pathGlobFilter="*.warc.gz", recursiveFileLookup=True)
    return (
        reader.format("binaryFile")
        .load(path)
        .select(F.col("_metadata.file_path").alias("path"))
    )


def normalize_archives(
    archives: DataFrame, path: str, level: int = 6, strict: bool = True
) -> DataFrame:
    """Rewrite the archives in the `path` column to a new folder, with one gzip member per record.

    Each source is decompressed in a single streaming pass, whether it has one member or many, and
    record bytes are preserved. Returns each `source` with its new `archive`, `n_records` and
    `error`. A corrupt source fails the job if `strict` is set; otherwise the records before the
    corruption are kept and the failure is reported in `error`. Input paths are deduplicated and
    null paths are ignored.
    """
    ship_package(archives.sparkSession)
    folder = create_output_folder(archives.sparkSession, path)

    def rewrite_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row in _iter_rows(batches):
            result = _rewrite_archive(row["path"], folder, level, strict)
            yield pa.RecordBatch.from_pylist([result], _NORMALIZE_RESULT_SCHEMA)

    sources = (
        archives.select("path")
        .dropna()
        .distinct()
        .repartition(shuffle_partitions(archives))
    )
    return materialize_as_parquet(
        sources.mapInArrow(
            rewrite_partition, from_arrow_schema(_NORMALIZE_RESULT_SCHEMA)
        )
    )


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read a normalized folder's index: `archive`, `offset`, `length`, `record_type`, `url`."""
    return (
        spark.read.schema(_INDEX_SCHEMA)
        .options(pathGlobFilter="*.idx", mode="FAILFAST")
        .json(path)
    )


def read_records(index: DataFrame, path: str) -> DataFrame:
    """Fetch only the records referenced by the given rows of a folder's index.

    The payload is the stored content block without its HTTP headers, and its size and Base32 SHA-1
    are computed on read. Revisit records have no payload and report the original's size and digest
    from their headers.
    """
    ship_package(index.sparkSession)
    folder = Folder(index.sparkSession, path).uri.rstrip("/")

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, buffered_bytes = [], 0
        for name, entries in itertools.groupby(
            _iter_rows(batches), lambda entry: entry["archive"]
        ):
            with open_file(f"{folder}/{quote(name)}") as file:
                for entry in entries:
                    record = zlib.decompress(
                        file.read_at(entry["length"], entry["offset"]), _GZIP
                    )
                    records.append(entry | _parse_record(record))
                    buffered_bytes += len(record)
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(records, _RECORDS_SCHEMA)
                        records, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(records, _RECORDS_SCHEMA)

    entries = index.select("archive", "offset", "length")
    return entries.mapInArrow(read_partition, from_arrow_schema(_RECORDS_SCHEMA))


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), 256):
            yield from batch.slice(start, 256).to_pylist()


def _build_page_record(page: dict, date: str) -> bytes:
    def build_record_id(capture: dict) -> str:
        name = f"{capture['page_id']} {page['digest']} {date} {capture['url']}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"

    original = page["original"]
    is_revisit = original is not None and original["page_id"] != page["page_id"]
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    block += b"Content-Length: %d%b" % (len(page["payload"]), _BLANK_LINE)
    block += b"" if is_revisit else page["payload"]
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": build_record_id(page),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"], _URL_SAFE_CHARACTERS),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(page['digest'])).decode()}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": build_record_id(original),
            "WARC-Refers-To-Target-URI": quote(original["url"], _URL_SAFE_CHARACTERS),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return (
        "\r\n".join(["WARC/1.1", *lines]).encode() + _BLANK_LINE + block + _BLANK_LINE
    )


def _write_stream(uri: str, records: Iterator[bytes], remaining_bytes: int) -> int:
    """Write about `remaining_bytes` (uncompressed) as one gzip stream; return the record count."""
    count = 0
    compressor = zlib.compressobj(1, wbits=_GZIP)
    with publish_file(uri) as file:
        for record in records:
            file.write(compressor.compress(record))
            count, remaining_bytes = count + 1, remaining_bytes - len(record)
            if remaining_bytes <= 0:
                break
        file.write(compressor.flush())
    return count


def _rewrite_archive(source: str, folder: str, level: int, strict: bool) -> dict:
    # Append a hash of the path, since sources in different folders can share a file name.
    stem = unquote(source.rpartition("/")[2]).removesuffix(".warc.gz").lstrip("._")
    name = f"{stem}-{hashlib.sha1(source.encode()).hexdigest()[:16]}.warc.gz"
    result = {"source": source, "archive": name, "n_records": 0, "error": None}
    # The sidecar is published last, so it never points to a missing archive.
    with (
        publish_file(f"{folder}/{quote(name)}.idx") as sidecar,
        publish_file(f"{folder}/{quote(name)}") as archive,
        open_file(source) as file,
    ):
        stream, offset = (
            io.BufferedReader(gzip.GzipFile(fileobj=file, mode="rb"), _CHUNK_BYTES),
            0,
        )
        try:
            for fields, member in _iter_gzip_members(stream, level):
                entry = {"archive": name, "offset": offset, "length": len(member)}
                entry["record_type"] = fields.get("warc-type")
                entry["url"] = fields.get("warc-target-uri")
                archive.write(member)
                sidecar.write(json.dumps(entry).encode() + b"\n")
                offset += len(member)
                result["n_records"] += 1
        except (ValueError, EOFError, zlib.error, gzip.BadGzipFile) as exc:
            result["error"] = f"after {result['n_records']} records: {exc}"
            if strict:
                raise ValueError(f"{source} is damaged {result['error']}") from exc
    return result


def _iter_gzip_members(
    stream: BinaryIO, level: int
) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields and gzip member, compressing in chunks to limit memory."""
    while header := _read_header(stream):
        fields = _fields(header)
        compressor = zlib.compressobj(level, wbits=_GZIP)
        remaining = _parse_int(fields.get("content-length"))
        parts = [compressor.compress(header)]
        if remaining is None or remaining < 0:
            raise ValueError("a record has no valid Content-Length")
        while remaining and (chunk := stream.read(min(remaining, _CHUNK_BYTES))):
            parts.append(compressor.compress(chunk))
            remaining -= len(chunk)
        if remaining or stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
            raise ValueError("a record does not end where its Content-Length says")
        yield fields, b"".join(
            [*parts, compressor.compress(_BLANK_LINE), compressor.flush()]
        )


def _read_header(stream: BinaryIO) -> bytes:
    """Read a record's version line, fields and trailing blank line. Return empty bytes at EOF."""
    while (line := stream.readline(_CHUNK_BYTES)) in (b"\r\n", b"\n"):
        pass
    if line and not line.startswith(b"WARC/"):
        raise ValueError("a record does not begin with WARC/")
    lines = [line]
    while line and lines[-1] != b"\r\n":
        lines.append(stream.readline())
        if not lines[-1]:
            raise ValueError("a record's fields are cut off")
    return b"".join(lines)


def _fields(header: bytes) -> dict[str, str]:
    """Parse a WARC or HTTP header into fields keyed by lowercase name, skipping the first line."""
    unfolded = (
        header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    pairs = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.lower(): value.strip() for name, _, value in pairs}


def _parse_int(text: str | None) -> int | None:
    return int(text) if text and text.removeprefix("-").isdecimal() else None


def _parse_record(record: bytes) -> dict:
    header, _, body = record.partition(_BLANK_LINE)
    fields = _fields(header)
    payload = body[: -len(_BLANK_LINE)]
    http_header = b""
    if fields.get("content-type", "").startswith("application/http"):
        http_header, _, payload = payload.partition(_BLANK_LINE)
    if fields.get("warc-type") == "revisit":
        payload = None
        size = _parse_int(_fields(http_header).get("content-length"))
        digest = fields.get("warc-payload-digest", "").partition(":")[2] or None
    else:
        size = len(payload)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    return {
        "record_type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id"),
        "url": fields.get("warc-target-uri"),
        "date": fields.get("warc-date"),
        "page_id": _parse_int(fields.get("page-id")),
        "refers_to": _parse_int(fields.get("refers-to-page-id")),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload,
    }
