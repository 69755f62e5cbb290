"""Read and write WARC 1.1 archives of web pages, deduplicating identical payloads on write.

Each record is a separate gzip member, so an index can reference it by offset. Tasks stream the files through
Arrow's file systems, which support shared mounts, HDFS and the common object stores.
"""

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_format,
    length,
    lit,
    nullif,
    sha2,
    struct,
    timestamp_add,
    unhex,
    unix_seconds,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tillhouse.llm.rows import to_record_batches, slices, utf8
from tillhouse.operators.joins import lookup_join
from tillhouse.sources.files import Location
from tillhouse.sources.scratch import Scratch, materialize

RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "stored_bytes": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to_record": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "captured_at": pa.string(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)

# Defaults for pages with a missing URL or capture time.
DEFAULT_URL = "about:blank"
DEFAULT_DATE = "1970-01-01T00:00:00Z"

# Constants defined by the WARC 1.1 standard (ISO 28500).
_VERSION = "WARC/1.1"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"

_URL_SAFE_CHARS = "%/:=&?~#+!$,;'@()*[]"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_READ_BYTES = 1 << 14
_BUFFER_BYTES = 1 << 20


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def write_warc(
    pages: DataFrame,
    folder: str,
    captured_at: Column | None = None,
    min_revisit_bytes: int = 0,
) -> None:
    """Write one record per row of `page_id`, `url` and `html` to a new folder, one archive per partition.

    Among pages with identical payloads of at least `min_revisit_bytes`, the one with the largest `page_id` is
    written as a response record and the others as revisit records. Null ids sort lowest, and ties are broken by
    capture time and URL; exact duplicate rows produce identical records. Null html is written as an empty payload,
    and payloads are never truncated. A null URL or capture time is written as `DEFAULT_URL` or `DEFAULT_DATE`.
    Other columns are ignored, and empty input produces no archives.

    Each task renames its archive into place once it is complete, so task retries don't create duplicates.
    """
    target = Location(pages.sparkSession, folder)
    if target.exists():
        raise FileExistsError(folder)
    target.make_folder()
    folder_uri = quote(target.absolute(), safe="/:@")

    epoch_seconds = unix_seconds(
        (lit(None) if captured_at is None else captured_at).cast("timestamp")
    )
    captured_at_utc = timestamp_add(
        "SECOND", epoch_seconds, lit("1970-01-01").cast("timestamp_ntz")
    )
    capture = struct(
        col("page_id").cast("long").alias("page_id"),
        coalesce(
            date_format(captured_at_utc, "yyyy-MM-dd'T'HH:mm:ss'Z'"), lit(DEFAULT_DATE)
        ).alias("date"),
        coalesce(nullif(col("url").cast("string"), lit("")), lit(DEFAULT_URL)).alias(
            "url"
        ),
    )
    content_hash = unhex(sha2(utf8("html"), 256))
    captures = pages.select(
        capture.alias("capture"),
        utf8("html").alias("payload"),
        content_hash.alias("content"),
    )
    by_content = captures.filter(length("payload") >= min_revisit_bytes).groupBy(
        "content"
    )
    originals = (
        by_content.agg(F.max("capture").alias("original"), count("*").alias("n"))
        .filter("n > 1")
        .drop("n")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for sub_batch in chain.from_iterable(map(slices, batches))
            for row in sub_batch.to_pylist()
        )
        _write_archive(folder_uri, (_build_capture_record(**row) for row in rows))
        return iter(())

    with Scratch(pages.sparkSession) as scratch:
        with_originals = lookup_join(captures, scratch.keep(originals), "content")
        with_originals.mapInArrow(write_partition, "nothing int").write.format(
            "noop"
        ).mode("append").save()
    (target / "_SUCCESS").write_text("")


def _write_archive(folder_uri: str, records: Iterator[bytes]) -> None:
    first_record = next(records, None)
    if first_record is None:
        return
    fs, folder = FileSystem.from_uri(folder_uri)
    filename = f"part-{TaskContext.get().partitionId():06d}.warc.gz"
    temp_path = f"{folder}/_{uuid.uuid4().hex}.open"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as archive:
        for record in chain(
            [_build_warcinfo_record(folder_uri, filename), first_record], records
        ):
            archive.write(zlib.compress(record, wbits=_GZIP_WBITS))
    fs.move(temp_path, f"{folder}/{filename}")


def _serialize_record(headers: dict[str, object], block: bytes) -> bytes:
    headers = headers | {
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Length": len(block),
    }
    lines = [
        _VERSION,
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE + block + _BLANK_LINE


def _record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def _build_warcinfo_record(folder_uri: str, filename: str) -> bytes:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(folder_uri, filename),
        "WARC-Date": DEFAULT_DATE,
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    return _serialize_record(
        headers, b"software: tillhouse\r\nformat: WARC File Format 1.1\r\n"
    )


def _build_capture_record(
    capture: dict, payload: bytes, content: bytes, original: dict | None
) -> bytes:
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}".encode()
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(*capture.values(), content),
        "WARC-Date": capture["date"],
        "WARC-Target-URI": quote(capture["url"], _URL_SAFE_CHARS),
        "WARC-Page-ID": capture["page_id"],
        "WARC-Payload-Digest": f"sha1:{sha1_base32(payload)}",
        "Content-Type": "application/http; msgtype=response",
    }
    if original in (None, capture):
        return _serialize_record(headers, http_headers + _BLANK_LINE + payload)
    revisit_headers = {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(*original.values(), content),
        "WARC-Refers-To-Target-URI": quote(original["url"], _URL_SAFE_CHARS),
        "WARC-Refers-To-Date": original["date"],
        "WARC-Truncated": "length",
    }
    return _serialize_record(headers | revisit_headers, http_headers + _BLANK_LINE)


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read the response and revisit records of a folder's `.warc.gz` files into a DataFrame with `RECORD_SCHEMA`.

    `payload` is null for revisit records. A truncated file or a payload digest mismatch fails the read.
    """
    archives = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.gz")
        .load(folder)
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            record
            for batch in batches
            for uri in batch[0].to_pylist()
            for record in _iter_captures(uri)
        )
        return to_record_batches(
            records, RECORD_SCHEMA, size=lambda record: len(record[-1] or b"")
        )

    return archives.select("_metadata.file_path").mapInArrow(
        read_partition, from_arrow_schema(RECORD_SCHEMA)
    )


def _iter_captures(uri: str) -> Iterator[tuple]:
    for offset, stored_bytes, record in _iter_gzip_members(uri):
        raw_headers, _, body = record.partition(_BLANK_LINE)
        version, *lines = raw_headers.decode(errors="replace").split("\r\n")
        headers = {
            name.lower(): value.strip()
            for name, _, value in (line.partition(":") for line in lines)
        }
        content_length = int(headers.get("content-length", -1))
        if not version.startswith("WARC/") or body[content_length:] != _BLANK_LINE:
            raise ValueError(
                f"{uri}: the gzip member at {offset} is not one whole WARC record"
            )
        if headers["warc-type"] not in ("response", "revisit"):
            continue

        algorithm, _, digest = headers.get("warc-payload-digest", "").partition(":")
        payload = None
        page_id = headers.get("warc-page-id")
        if headers["warc-type"] == "response":
            payload = body[:content_length].partition(_BLANK_LINE)[2]
            expected_digest = digest
            digest = sha1_base32(payload)
            if algorithm == "sha1" and expected_digest != digest:
                raise ValueError(
                    f"{uri}: the payload at {offset} doesn't match its digest"
                )
        yield (
            uri,
            offset,
            stored_bytes,
            headers["warc-type"],
            headers["warc-record-id"],
            headers.get("warc-refers-to"),
            None if page_id is None else int(page_id),
            headers["warc-target-uri"].strip("<>"),
            headers["warc-date"],
            digest,
            payload,
        )


def _iter_gzip_members(uri: str) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed size and content of each gzip member, holding only one in memory at a time."""
    fs, path = FileSystem.from_uri(uri)
    with fs.open_input_stream(
        path, compression=None, buffer_size=_BUFFER_BYTES
    ) as archive:
        offset, buffer = 0, archive.read(_READ_BYTES)
        while buffer:
            decompressor, chunks, stored_bytes = zlib.decompressobj(_GZIP_WBITS), [], 0
            while not decompressor.eof:
                if not buffer:
                    raise ValueError(f"{uri} ends within the record at {offset}")
                chunks.append(decompressor.decompress(buffer))
                stored_bytes += len(buffer) - len(decompressor.unused_data)
                buffer = decompressor.unused_data or archive.read(_READ_BYTES)
            yield offset, stored_bytes, b"".join(chunks)
            offset += stored_bytes


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Resolve revisits in `read_warc` output, replacing every `payload` with its full size in `payload_bytes`.

    Revisits also get their response's page id in `refers_to`. Both columns are null if that response is missing.
    """
    captures = materialize(
        records.withColumn("payload_bytes", length("payload").cast("long")).drop(
            "payload"
        )
    )
    is_revisit = col("record_type") == "revisit"
    responses = captures.filter(~is_revisit)
    revisits = captures.filter(is_revisit).drop("payload_bytes")
    originals = responses.groupBy(col("record_id").alias("refers_to_record")).agg(
        F.max("page_id").alias("refers_to"),
        F.max("payload_bytes").alias("payload_bytes"),
    )
    resolved = lookup_join(revisits, originals, "refers_to_record")
    return responses.unionByName(resolved, allowMissingColumns=True).drop(
        "refers_to_record"
    )
