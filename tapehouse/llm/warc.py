"""Write web pages to WARC archives and read them back, recovering valid records from corrupt files.

Tasks open files through Arrow file systems, so the folder must be accessible from every executor.
"""

from __future__ import annotations

import re
import string
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapehouse.llm.batches import SLICE_BYTES, Columns, map_batches, small_batches
from tapehouse.llm.frames import sanitize_text
from tapehouse.llm.skew import explode_salt_mask, hash_salt, collect_salt_mask
from tapehouse.llm.warc_records import (
    Gap,
    Record,
    digest_to_hex,
    format_record,
    format_sha1_digest,
    parse_fields,
    scan_records,
)
from tapehouse.session import repartition_across_cores, materialize_to_table
from tapehouse.sources import files

# The profile that the WARC standard defines for a revisit with an unchanged payload.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
MANIFEST = "_manifest"
GAP = "gap"

_HEAD_BYTES = 1024
_ENTRY_TYPES = {
    "path": "string",
    "start": "long",
    "end": "long",
    "record_type": "string",
    "reason": "string",
    "page_id": "long",
    "url": "string",
    "refers_to": "long",
    "fields": "map<string, string>",
    "payload": "binary",
    "payload_bytes": "long",
    "payload_digest": "string",
}


@dataclass(frozen=True)
class ArchiveFormat:
    """Archive options: per-record gzip compression, file rollover size and minimum payload size to deduplicate."""

    compress: bool = True
    file_bytes: int = 256 << 20
    min_revisit_bytes: int = 1000


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    layout: ArchiveFormat = ArchiveFormat(),
) -> DataFrame:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html``, and return the archive manifest.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is written as a
    response and the others as revisits that refer to it. The manifest lists each file's ``path``, ``n_records`` and
    ``n_bytes`` and is stored in ``folder``. Each task attempt writes its own files and only the committed attempt's
    files are listed, so executor loss neither duplicates nor drops records. Fails if the folder already has a manifest.

    Payloads have no size limit. Null html is written as an empty payload and a null URL as ``about:blank``. Invalid
    URL characters are percent-encoded. Rows that tie for the largest id are all written as responses, as are pages
    without an id. Empty input produces no archive files. Other columns are ignored.
    """
    spark = pages.sparkSession
    root_uri = files.to_arrow_uri(spark, folder)
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        rows = (
            page
            for batch in small_batches(batches, "payload")
            for page in batch.to_pylist()
        )
        return _write_files(
            (_format_page_record(page, warc_date, layout.compress) for page in rows),
            root_uri,
            layout,
        )

    manifest = map_batches(
        _mark_duplicate_payloads(pages, layout),
        write_partition,
        "path string, n_records long, n_bytes long",
    )
    manifest.write.parquet(f"{folder}/{MANIFEST}/files")
    return spark.read.schema(manifest.schema).parquet(f"{folder}/{MANIFEST}/files")


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``path`` of each archive in the folder's manifest, or of all WARC files if it has no manifest."""
    if files.exists(spark, f"{folder}/{MANIFEST}"):
        return spark.read.parquet(f"{folder}/{MANIFEST}/files").select("path")
    warc_files = spark.read.load(
        folder,
        "binaryFile",
        pathGlobFilter="*.{warc,warc.gz}",
        recursiveFileLookup=True,
    )
    return warc_files.select(
        F.regexp_replace("_metadata.file_path", "^s3[an]:", "s3:").alias("path")
    )


def read_archives(archives: DataFrame) -> DataFrame:
    """Read the files at ``path``, returning one row per valid record and one per quarantined gap.

    All rows have ``path``, a byte range from ``start`` to ``end`` (exclusive) and ``record_type``. Gaps have the type
    ``gap`` and a ``reason`` naming the failed check. Records have ``fields`` keyed by lowercase name, ``url``,
    ``payload`` (the HTTP body, or the whole block if not HTTP), ``payload_bytes`` and the declared ``payload_digest``
    in hex. A revisit has no payload but carries the size and digest of the original. ``page_id`` and ``refers_to`` are
    populated for archives from :func:`write_archives`. Files are streamed one record at a time, with no limit on
    record size. An empty file produces no rows.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for uri in (uri for batch in batches for uri in batch["path"].to_pylist()):
            filesystem, path = fs.FileSystem.from_uri(uri)
            with filesystem.open_input_file(path) as file:
                yield from _batch_entries(
                    _build_entry(uri, item)
                    for item in scan_records(partial(_read_bounded, file))
                )

    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _ENTRY_TYPES.items()
    )
    return map_batches(
        repartition_across_cores(archives.select("path").dropna()).distinct(),
        read_partition,
        schema,
    )


def get_quarantined_gaps(entries: DataFrame) -> DataFrame:
    """Return the ``path``, ``start``, ``end`` and ``reason`` of each byte range :func:`read_archives` rejected."""
    return entries.where(F.col("record_type") == GAP).select(
        "path", "start", "end", "reason"
    )


def _mark_duplicate_payloads(pages: DataFrame, layout: ArchiveFormat) -> DataFrame:
    """Set ``refers_to`` on pages that duplicate another page's payload. Only digests are shuffled to find them."""
    payload = sanitize_text("html").cast("binary")
    hashed_pages = pages.select(
        F.col("page_id").cast("long"),
        sanitize_text("url").alias("url"),
        payload.alias("payload"),
        F.sha2(payload, 256).alias("digest"),
        hash_salt("page_id", "url").alias("salt"),
    )
    originals = (
        hashed_pages.where(F.length("payload") >= layout.min_revisit_bytes)
        .groupBy("digest")
        .agg(
            F.max("page_id").alias("original"),
            F.count("*").alias("copies"),
            collect_salt_mask(F.col("salt")).alias("salts"),
        )
        .where(F.col("copies") > 1)
        .select("digest", "original", explode_salt_mask("salts").alias("salt"))
    )
    refers_to = F.when(F.col("original") != F.col("page_id"), F.col("original"))
    joined = hashed_pages.join(
        materialize_to_table(originals, "repeated-payloads"), ["digest", "salt"], "left"
    )
    return joined.select("page_id", "url", "payload", refers_to.alias("refers_to"))


def _record_id(page_id: int | None, digest: str) -> str:
    """Derive a record id from the page id and payload digest, so a revisit can compute the id of its original.

    Pages without an id get a random record id.
    """
    return f"<{(uuid.uuid4() if page_id is None else uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}/{digest}')).urn}>"


def _format_page_record(page: dict, warc_date: str, compress: bool) -> bytes:
    payload = page["payload"]
    original_page_id = page["refers_to"]
    digest = format_sha1_digest(payload)
    fields = {
        "WARC-Type": "response" if original_page_id is None else "revisit",
        "WARC-Record-ID": _record_id(page["page_id"], digest),
        "WARC-Date": warc_date,
        "WARC-Target-URI": quote(page["url"], safe=string.punctuation) or "about:blank",
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    if original_page_id is None:
        return format_record(fields, http_header.encode() + payload, compress)
    revisit_fields = {
        "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": _record_id(original_page_id, digest),
        "WARC-Refers-To-Page-ID": original_page_id,
    }
    return format_record(fields | revisit_fields, http_header.encode(), compress)


def _write_files(
    records: Iterator[bytes], root_uri: str, layout: ArchiveFormat
) -> Iterator[Columns]:
    filesystem, folder = fs.FileSystem.from_uri(root_uri)
    while record := next(records, None):
        filename = f"{uuid.uuid4().hex}.warc{'.gz' * layout.compress}"
        filesystem.create_dir(folder)
        with filesystem.open_output_stream(
            f"{folder}/{filename}", compression=None, buffer_size=1 << 20
        ) as file:
            n_records, n_bytes = 1, file.write(record)
            while n_bytes < layout.file_bytes and (record := next(records, None)):
                n_records, n_bytes = n_records + 1, n_bytes + file.write(record)
        yield {
            "path": [f"{root_uri}/{filename}"],
            "n_records": [n_records],
            "n_bytes": [n_bytes],
        }


def _read_bounded(file: pa.NativeFile, size: int, offset: int) -> bytes:
    """Read up to ``size`` bytes at ``offset``, returning empty bytes at or past EOF.

    A corrupt length can produce an offset past EOF, which some file systems reject.
    """
    return file.read_at(size, offset) if offset < file.size() else b""


def _build_entry(path: str, item: Record | Gap) -> dict:
    location = {"path": path, "start": item.start, "end": item.end}
    if isinstance(item, Gap):
        return location | {"record_type": GAP, "reason": item.reason}

    fields = item.fields
    payload = item.block
    declared_size = None
    if fields.get("content-type", "").startswith("application/http"):
        http_header, _, payload = item.block.partition(b"\r\n\r\n")
        declared_size = _parse_long(parse_fields(http_header).get("content-length"))
    is_revisit = fields["warc-type"] == "revisit"
    return location | {
        "record_type": fields["warc-type"],
        "page_id": _parse_long(fields.get("warc-page-id")),
        "url": fields.get("warc-target-uri"),
        "refers_to": _parse_long(fields.get("warc-refers-to-page-id")),
        "fields": fields,
        "payload": None if is_revisit else payload,
        "payload_bytes": declared_size if is_revisit else len(payload),
        "payload_digest": digest_to_hex(fields.get("warc-payload-digest", "")),
    }


def _parse_long(text: str | None) -> int | None:
    is_long = (
        text
        and re.fullmatch(r"-?[0-9]{1,19}", text)
        and -(1 << 63) <= int(text) < 1 << 63
    )
    return int(text) if is_long else None


def _batch_entries(entries: Iterator[dict]) -> Iterator[Columns]:
    """Group entries into columnar batches of a few megabytes each."""
    rows, batch_bytes = [], 0
    for row in entries:
        rows.append(row)
        batch_bytes += _HEAD_BYTES + len(row.get("payload") or b"")
        if batch_bytes >= SLICE_BYTES:
            yield _rows_to_columns(rows)
            rows, batch_bytes = [], 0
    yield _rows_to_columns(rows)


def _rows_to_columns(rows: list[dict]) -> Columns:
    return {name: [row.get(name) for row in rows] for name in _ENTRY_TYPES}
