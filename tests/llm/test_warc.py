"""Tests for WARC reading and writing, using synthetic and deliberately corrupted archives."""

from __future__ import annotations

import gzip
import hashlib
import random
import tracemalloc
import zlib
from collections import Counter
from itertools import accumulate, pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tapehouse.llm import plans, plans_sql
from tapehouse.llm.warc import (
    ArchiveFormat,
    list_archives,
    get_quarantined_gaps,
    read_archives,
    write_archives,
)
from tapehouse.llm.warc_records import Gap, Record, format_record, scan_records
from tapehouse.session import create_literal_df
from tests.comparison import assert_same_rows, run_sql
from tests.llm.corpora import simulate_cluster, generate_text

PAGES_SCHEMA = "page_id long, url string, html string"
BLOCKS = [
    f"{generate_text(seed, 30)}\r\n\r\nWARC/1.1\r\n\x1f\x8b\x08".encode("latin-1")
    for seed in range(5)
]


def record(block: bytes, compress: bool) -> bytes:
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<urn:{zlib.crc32(block)}>",
        "WARC-Date": "2024-01-01",
    }
    return format_record(fields, block, compress)


def salvage_bytes(content: bytes) -> list[Record | Gap]:
    return list(scan_records(lambda size, offset: content[offset : offset + size]))


def get_record_blocks(entries: list) -> list[bytes]:
    return [entry.block for entry in entries if isinstance(entry, Record)]


@settings(max_examples=400, deadline=None, database=None)
@given(st.booleans(), st.floats(0, 1), st.integers(0, 400), st.binary(max_size=30))
def test_scan_recovers_intact_records_and_covers_every_byte(
    compress, relative_offset, num_deleted, inserted_bytes
):
    records = [record(block, compress) for block in BLOCKS]
    archive = b"".join(records)
    start = int(relative_offset * len(archive))
    corrupted = archive[:start] + inserted_bytes + archive[start + num_deleted :]
    entries = salvage_bytes(corrupted)

    byte_ranges = pairwise([0, *accumulate(map(len, records))])
    intact_blocks = {
        block
        for block, (a, b) in zip(BLOCKS, byte_ranges, strict=True)
        if b <= start or a >= start + num_deleted
    }
    assert intact_blocks <= set(get_record_blocks(entries)) <= set(BLOCKS)
    assert [0, *(entry.end for entry in entries)] == [
        *(entry.start for entry in entries),
        len(corrupted),
    ]


@pytest.mark.parametrize(
    ("compress", "spoil", "reason"),
    [
        (
            False,
            lambda data: data.replace(BLOCKS[1][:8], b"x" * 8),
            "wrong block digest",
        ),
        (False, lambda data: data.replace(BLOCKS[1][:8], b""), "wrong length"),
        (
            False,
            lambda data: data.replace(b"Length: ", b"Length: 99999999"),
            "wrong length",
        ),
        (False, lambda data: data.replace(b"Length: ", b"Length: -"), "malformed head"),
        (False, lambda data: data[:40], "head cut short"),
        (False, lambda data: bytes(200_000), "no version line"),
        (True, lambda data: data[:-6] + bytes(6), "broken gzip member"),
        (
            True,
            lambda data: gzip.compress(b"something else"),
            "gzip member without a record",
        ),
    ],
)
def test_gap_reports_byte_range_and_failure_reason(compress, spoil, reason):
    first, second, third = (record(block, compress) for block in BLOCKS[:3])
    entries = salvage_bytes(first + spoil(second) + third)
    assert get_record_blocks(entries) == [BLOCKS[0], BLOCKS[2]]
    assert entries[1] == Gap(len(first), len(first) + len(spoil(second)), reason)


def test_reads_large_records_and_single_member_gzip_files():
    blocks = [random.Random(1).randbytes(3 << 20), b"", bytes(5 << 20), BLOCKS[0]]
    uncompressed = b"".join(record(block, False) for block in blocks)
    for archive in (
        uncompressed,
        gzip.compress(uncompressed, 1),
        b"".join(record(block, True) for block in blocks),
    ):
        assert [entry.block for entry in salvage_bytes(archive)] == blocks


@pytest.mark.parametrize("compress", [True, False])
def test_large_valid_record_is_not_quarantined(compress):
    block = bytes(300 << 20)
    url = "http://example.org/" + "x" * (3 << 20)
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": "<urn:test>",
        "WARC-Date": "2024",
        "WARC-Target-URI": url,
    }
    (entry,) = salvage_bytes(format_record(fields, block, compress))
    assert entry.block == block and entry.fields["warc-target-uri"] == url


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_memory_stays_bounded_with_corrupt_content_length(pack):
    corrupted = record(BLOCKS[0], False).replace(b"Length: ", b"Length: 50000")
    archive = pack(corrupted + record(bytes(1 << 20), False) * 60)
    tracemalloc.start()
    type_counts = Counter(
        map(type, scan_records(lambda size, offset: archive[offset : offset + size]))
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert type_counts == {Gap: 1, Record: 60} and peak_bytes < 16 << 20


@pytest.mark.parametrize("level", [0, 6])
@pytest.mark.parametrize(
    "spoil", [lambda data: data[:-8], lambda data: data[:-8] + bytes(8)]
)
def test_corrupt_single_member_gzip_yields_valid_records_without_duplicates(
    level, spoil
):
    blocks = [generate_text(seed).encode() for seed in range(1000)]
    entries = salvage_bytes(
        spoil(gzip.compress(b"".join(record(block, False) for block in blocks), level))
    )
    assert get_record_blocks(entries) == blocks
    assert entries[1000].start == 0 and "gzip member" in entries[1000].reason


def test_finds_record_start_across_read_boundary():
    for size in range((1 << 16) - 12, (1 << 16) + 3):
        assert get_record_blocks(
            salvage_bytes(bytes(size) + record(BLOCKS[0], False))
        ) == [BLOCKS[0]]


@pytest.mark.parametrize("compress", [True, False])
def test_edge_case_pages_round_trip(spark, tmp_path, compress):
    large_html = "é" * 500
    small_html = "x" * 999
    huge_html = generate_text("huge", 400_000)
    rows = [
        (page_id, f"http://example.org/{page_id}", large_html)
        for page_id in range(-1, 200)
    ]
    rows += [
        (199, None, large_html),
        (None, None, large_html),
        (300, "http://example.org/é\r\n\r\nx", small_html),
        (301, "", small_html),
    ]
    rows += [
        (302, None, None),
        (303, None, ""),
        (304, None, huge_html),
        (305, None, "\r\n\r\nWARC/1.1\r\n"),
    ]
    pages_df = create_literal_df(spark, rows, PAGES_SCHEMA).withColumns(
        dict.fromkeys(("payload", "digest", "salt"), F.lit(1))
    )
    with simulate_cluster(spark):
        manifest = write_archives(
            pages_df,
            str(tmp_path / "new folder"),
            layout=ArchiveFormat(compress, file_bytes=5000),
        )
        entries = read_archives(manifest).collect()

    def build_expected_row(page_id, html):
        payload = (html or "").encode()
        is_revisit = html == large_html and page_id not in (199, None)
        size_and_digest = len(payload), hashlib.sha1(payload).hexdigest()
        return (
            (page_id, "revisit", 199, None, *size_and_digest)
            if is_revisit
            else (page_id, "response", None, payload, *size_and_digest)
        )

    columns = (
        "page_id",
        "record_type",
        "refers_to",
        "payload",
        "payload_bytes",
        "payload_digest",
    )
    assert Counter(tuple(row[name] for name in columns) for row in entries) == Counter(
        build_expected_row(*r[::2]) for r in rows
    )
    referenced_ids = {row.fields["warc-refers-to"] for row in entries if row.refers_to}
    assert referenced_ids == {
        row.fields["warc-record-id"] for row in entries if row.page_id == 199
    }
    assert {row.url for row in entries if row.page_id in (300, 302)} == {
        "http://example.org/%C3%A9%0D%0A%0D%0Ax",
        "about:blank",
    }


def test_lists_only_committed_files_and_rejects_reused_output_directory(
    spark, tmp_path
):
    pages_df = create_literal_df(
        spark, [(1, "http://example.org/", "<p>")], PAGES_SCHEMA
    )
    write_archives(pages_df, str(tmp_path))
    (tmp_path / "left-by-a-lost-task.warc.gz").write_bytes(record(BLOCKS[0], True))
    assert [
        row.page_id
        for row in read_archives(list_archives(spark, str(tmp_path))).collect()
    ] == [1]
    with pytest.raises(AnalysisException):
        write_archives(pages_df, str(tmp_path))


def test_recovers_records_and_quarantines_gaps_in_external_archives(spark, tmp_path):
    first = record(BLOCKS[0], True)
    second = record(BLOCKS[1], True)
    (tmp_path / "a b.warc.gz").write_bytes(first + second[:50] + second + first[:-1])
    (tmp_path / "empty.warc").touch()
    entries_df = read_archives(list_archives(spark, str(tmp_path)))
    assert [
        row.payload for row in entries_df.where("record_type = 'resource'").collect()
    ] == BLOCKS[:2]
    gaps = [
        (gap.start, gap.end - gap.start)
        for gap in get_quarantined_gaps(entries_df).collect()
    ]
    assert gaps == [(len(first), 50), (len(first) + 50 + len(second), len(first) - 1)]


def test_empty_input_produces_no_records(spark, tmp_path):
    assert (
        read_archives(
            write_archives(create_literal_df(spark, [], PAGES_SCHEMA), str(tmp_path))
        ).count()
        == 0
    )


def test_archived_pages_match_reference_sql(spark, sample):
    assert_same_rows(
        plans.archived_pages(spark, sample), run_sql(sample, plans_sql.ARCHIVED_PAGES)
    )
