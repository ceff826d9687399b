"""Tests for WARC reading, writing and recovery, using synthetic and deliberately corrupted archives."""

import base64
import gzip
import hashlib
import io
from itertools import accumulate, pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from haulstats.llm import jobs, jobs_sql
from haulstats.llm.warc import (
    resolve_revisits,
    salvage_archives,
    scan_archives,
    write_archives,
)
from haulstats.llm.warc_format import recover_records
from tests.llm.support import EDGE_CASE_TEXTS, random_words, run_sql, table
from tests.support import assert_same_table, to_sorted_tuples

PAGES_SCHEMA = "page_id bigint, url string, html string"
BLOCKS = [" ".join(random_words(seed, 10 * seed)).encode() for seed in range(6)]
FALSE_RECORD_MARKERS = b"\x1f\x8b\x08WARC/1.1\r\n"


def plain_record(block: bytes) -> bytes:
    digest = base64.b32encode(hashlib.sha1(block).digest())
    header = (
        b"WARC/1.0\r\nwarc-type: resource\r\nX-Note: a\r\n b\r\nWARC-Block-Digest: sha1:%s\r\n"
        % digest
    )
    return header + b"Content-Length: %d\r\n\r\n" % len(block) + block + b"\r\n\r\n"


def member(block: bytes) -> bytes:
    return gzip.compress(plain_record(block))


def salvage_segments(content: bytes, limit: int = 10**6):
    return list(recover_records(io.BytesIO(content), 0, len(content), limit))


@pytest.mark.parametrize("encode", [plain_record, member])
@given(
    place=st.floats(0, 1),
    lost=st.integers(0, 400),
    junk=st.binary(max_size=9) | st.just(FALSE_RECORD_MARKERS),
)
def test_recovery_returns_all_intact_records_and_covers_every_byte(
    encode, place, lost, junk
):
    encoded_records = list(map(encode, BLOCKS))
    archive = b"".join(encoded_records)
    offset = int(place * len(archive))
    content = archive[:offset] + junk + archive[offset + lost :]
    segments = salvage_segments(content)
    assert [0] + [segment.end for segment in segments] == [
        segment.start for segment in segments
    ] + [len(content)]
    byte_ranges = pairwise(accumulate(map(len, encoded_records), initial=0))
    intact = {
        block
        for block, (start, end) in zip(BLOCKS, byte_ranges)
        if end <= offset or start >= offset + lost
    }
    assert (
        intact
        <= {record.block for segment in segments for record in segment.records}
        <= set(BLOCKS)
    )


@pytest.mark.parametrize(
    ("broken", "reason"),
    [
        (member(b"abc")[:-8] + bytes(8), "bad_member"),
        (plain_record(b"abc").replace(b"Length: 3", b"Length: x"), "bad_header"),
        (plain_record(b"abc").replace(b"Length: 3", b"Length: 9"), "bad_length"),
        (plain_record(b"abc").replace(b"abc", b"abd"), "bad_digest"),
        (member(bytes(5000)), "too_large"),
    ],
    ids=range(5),
)
def test_corrupt_segment_reports_failure_reason(broken, reason):
    segments = salvage_segments(
        member(b"before") + broken + plain_record(b"after"), limit=1000
    )
    assert [(seg.damage, seg.end - seg.start) for seg in segments if seg.damage] == [
        (reason, len(broken))
    ]
    assert [record.block for seg in segments for record in seg.records] == [
        b"before",
        b"after",
    ]


@pytest.mark.parametrize("range_bytes", [97, 1500, 10**9])
def test_range_splits_preserve_records_and_ignore_nested_records(
    spark, tmp_path, output, range_bytes
):
    nested = b"".join(map(plain_record, BLOCKS))
    content = (
        b"junk" * 60
        + nested
        + plain_record(nested)
        + b"?" * 700
        + b"".join(map(member, BLOCKS))[:-5]
    )
    (tmp_path / "in").mkdir()
    for name, file_content in {"a b.warc": content, "empty.warc": b""}.items():
        (tmp_path / "in" / name).write_bytes(file_content)
    result = salvage_archives(spark, str(tmp_path / "in"), output, range_bytes)
    assert [
        row[1] for row in to_sorted_tuples(result.accepted().select("start", "payload"))
    ] == [*BLOCKS, nested, *BLOCKS[:-1]]
    gaps = [
        (segment.start, segment.end, segment.damage)
        for segment in salvage_segments(content)
        if segment.damage
    ]
    assert len(gaps) == 3 and to_sorted_tuples(result.quarantine().drop("file")) == gaps


def test_edge_case_pages_round_trip_through_revisit_records(spark, output):
    htmls = [*EDGE_CASE_TEXTS, "WARC/1.1\r\n\r\n" * 20, "long " * 500_000] * 2
    rows = [
        (n, "http://example.org/a b\r\nX: é", html, 1) for n, html in enumerate(htmls)
    ]
    rows += [rows[-1], rows[len(EDGE_CASE_TEXTS)], (None, None, htmls[-1], None)]
    write_archives(table(spark, f"{PAGES_SCHEMA}, digest int", rows), output)
    records = resolve_revisits(scan_archives(spark, output.path), ["payload"]).collect()
    restored = [
        (row.page_id or 0, (row.original or row).payload.decode()) for row in records
    ]
    assert sorted(restored) == sorted(
        (page_id or 0, html or "") for page_id, _, html, _ in rows
    )
    assert {row.url for row in records} == {
        "http://example.org/a%20b%0D%0AX:%20é",
        "about:blank",
    }
    archives = [
        gzip.decompress(path.read_bytes()) for path in Path(output.path).iterdir()
    ]
    assert sum(archive.count(b"WARC-Type: revisit\r\n") for archive in archives) == 5
    with pytest.raises(FileExistsError):
        write_archives(table(spark, PAGES_SCHEMA, []), output)


@pytest.mark.parametrize(
    "htmls",
    [[], [None, "", "x" * 99, "é" * 50, "y" * 100] * 3 + ["hot " * 50] * 200],
    ids=len,
)
def test_archived_pages_matches_sql_with_duplicate_payloads(spark, tmp_path, htmls):
    pages_df = table(
        spark,
        PAGES_SCHEMA,
        [(-n, "http://example.org/", html) for n, html in enumerate(htmls)],
    )
    pq.write_table(pages_df.toArrow(), tmp_path / "pages.parquet")
    assert_same_table(
        jobs.archived_pages(spark, str(tmp_path)),
        run_sql(tmp_path, "pages", jobs_sql.ARCHIVED_PAGES),
    )


def test_archived_pages_matches_sql(spark, sample_dir):
    assert_same_table(
        jobs.archived_pages(spark, sample_dir),
        run_sql(sample_dir, "pages", jobs_sql.ARCHIVED_PAGES),
    )
