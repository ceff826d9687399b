"""Write pages as WARC files, and read WARC files that may be partially corrupt.

The reader validates each record's gzip CRC, header, length, terminator and block digest. After a
failure it resumes at the next valid gzip member or version line, and reports the skipped bytes
as a gap. Records and gaps together account for every byte of every file.
"""

import hashlib
import io
import re
import uuid
from collections.abc import Iterator, Sequence
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from haulstats.functions.names import column
from haulstats.functions.status import OK
from haulstats.llm.task_files import (
    list_file_ranges,
    open_file,
    repartition_by_bytes,
    task_output,
)
from haulstats.llm.tasks import map_rows, columns_except, sanitize_text
from haulstats.llm.warc_format import (
    Record,
    Segment,
    gzip_record,
    parse_digest,
    recover_records,
)
from haulstats.operators.joins import broadcast_if_small, join_lookup
from haulstats.storage.checked_table import ValidatedTable
from haulstats.storage.folders import Folder
from haulstats.storage.scratch import materialize

RESPONSE = "response"
REVISIT = "revisit"

_LOCATION_SCHEMA = "file string, start bigint, end bigint"
_CONTENT_SCHEMA = (
    "record_type string, record_id string, refers_to_record string, page_id bigint, url string, date string, "
    "payload_bytes bigint, payload_digest string, payload binary"
)
RECORD_SCHEMA = f"{_LOCATION_SCHEMA}, {_CONTENT_SCHEMA}"
GAP_SCHEMA = f"{_LOCATION_SCHEMA}, status string"

# WARC files are conventionally about 1 GB. Those are read in one pass, and only larger files are split.
RANGE_BYTES = 1536 * 1024 * 1024
MAX_RECORD_BYTES = 512 * 1024 * 1024

_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_HTTP_LENGTH = re.compile(
    rb"^content-length: *([0-9]{1,18})\s*$", re.IGNORECASE | re.MULTILINE
)
# The standard WARC profile for a revisit whose payload is identical to that of an earlier record.
_REVISIT_PROFILE_URI = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)


def write_archives(
    pages: DataFrame,
    folder: Folder,
    min_revisit_bytes: int = 100,
    captured_at: datetime | None = None,
    gzip_level: int = 1,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> None:
    """Atomically write one record per row to the new ``folder``, with one ``.warc.gz`` file per task.

    Payloads of at least ``min_revisit_bytes`` are deduplicated by SHA-256: every row with the smallest id
    is written as a response, and the rest as revisits that refer to it. Null HTML becomes an empty
    payload, a null id is omitted from its record, and a null URL becomes ``about:blank``. Spaces and
    control characters in URLs are percent-encoded. Other columns are ignored.
    """
    hashed_pages = pages.select(
        column(id_column).cast("bigint").alias("id"),
        F.coalesce(F.make_valid_utf8(column(url_column)), F.lit("about:blank")).alias(
            "url"
        ),
        sanitize_text(html_column).cast("binary").alias("payload"),
    ).withColumn("digest", F.sha2("payload", 256))
    by_digest = hashed_pages.select(
        "id", "digest", F.length("payload").alias("size")
    ).groupBy("digest")
    dupes = by_digest.agg(
        F.min("id").alias("first_id"),
        F.count("*").alias("pages"),
        F.max("size").alias("size"),
    )
    dupes = dupes.where(
        (F.col("pages") > 1) & (F.col("size") >= min_revisit_bytes)
    ).select("digest", "first_id")
    joined = join_lookup(
        hashed_pages, broadcast_if_small(dupes, "repeated-payloads"), ["digest"], "left"
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    with folder.building() as staging:
        staging.create()
        output_uri = staging.uri()

        def write_partition(partition: Iterator[tuple]) -> Iterator[tuple[str]]:
            if first := next(partition, None):
                with task_output(output_uri, ".warc.gz") as (name, stream):
                    for page in chain([first], partition):
                        stream.write(
                            gzip_record(*_build_page_record(*page, date), gzip_level)
                        )
                yield (name,)

        map_rows(
            joined.select("id", "url", "payload", "digest", "first_id"),
            write_partition,
            "file string",
        ).count()


def scan_archives(
    spark: SparkSession,
    path: str,
    range_bytes: int = RANGE_BYTES,
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> DataFrame:
    """Return one row per valid record (``status`` is ok) and one per gap (``status`` is the failure reason).

    The other columns follow ``RECORD_SCHEMA``; ``start`` and ``end`` are byte offsets in the file. The payload
    is the block without any HTTP header, and its digest is its SHA-256. A revisit has no payload and reports
    its declared size and digest. A record or gzip member over ``max_record_bytes`` is a gap. Empty
    files produce no rows. ``range_bytes`` sets the input split size and does not affect the result.
    """

    def read_segments(file: str, start: int, end: int) -> Iterator[Segment]:
        with io.BufferedReader(open_file(file), 1024 * 1024) as stream:
            yield from recover_records(stream, start, end, max_record_bytes)

    def find_boundaries(ranges: Iterator[tuple]) -> Iterator[tuple[str, int, int]]:
        for file, size, start, end in ranges:
            next_starts = (
                seg.start
                for seg in read_segments(file, start, size)
                if seg.records and seg.start >= end
            )
            yield file, start, next(next_starts, size) if end < size else size

    def read_ranges(ranges: Iterator[tuple]) -> Iterator[tuple]:
        for file, start, end in ranges:
            for seg in read_segments(file, start, end):
                if seg.damage:
                    yield seg.damage, file, seg.start, seg.end, *[None] * len(
                        _CONTENT_SCHEMA.split(",")
                    )
                for record in seg.records:
                    yield OK, file, seg.start, seg.end, *_parse_record_content(record)

    # Align the end of each range to a record boundary. A range that starts inside a nested archive can find
    # a false boundary, but an earlier range then extends further and overrides it through the running max.
    splits = repartition_by_bytes(list_file_ranges(spark, path, range_bytes))
    boundaries = materialize(
        map_rows(splits, find_boundaries, "file string, place bigint, border bigint"),
        "borders",
    )
    file_window = Window.partitionBy("file").orderBy("place")
    start = F.zeroifnull(
        F.max("border").over(file_window.rowsBetween(Window.unboundedPreceding, -1))
    )
    ranges = boundaries.select(
        "file", start.alias("start"), F.max("border").over(file_window).alias("end")
    )
    return map_rows(
        repartition_by_bytes(ranges), read_ranges, f"status string, {RECORD_SCHEMA}"
    )


def salvage_archives(
    spark: SparkSession, path: str, folder: Folder, range_bytes: int = RANGE_BYTES
) -> ValidatedTable:
    """Write the valid records from ``scan_archives`` to ``records`` and its gaps to ``quarantine`` in one pass."""
    folder.require_absent()
    table = ValidatedTable(
        folder / "records", RECORD_SCHEMA, folder / "quarantine", GAP_SCHEMA
    )
    table.append(scan_archives(spark, path, range_bytes))
    return table


def resolve_revisits(
    records: DataFrame, columns: Sequence[str] = ("page_id",)
) -> DataFrame:
    """Add an ``original`` struct with the ``columns`` of the record each revisit refers to, if it is in ``records``."""
    originals = records.where(F.col("record_type") != REVISIT).groupBy(
        F.col("record_id").alias("refers_to_record")
    )
    originals = originals.agg(F.min(F.struct(*columns)).alias("original"))
    records = records.select(columns_except(records, "original"))
    has_reference = F.col("refers_to_record").isNotNull()
    revisits = join_lookup(
        records.where(has_reference), originals, ["refers_to_record"], "left"
    )
    return records.where(~has_reference).unionByName(revisits, allowMissingColumns=True)


def _build_page_record(
    page_id: int | None,
    url: str,
    payload: bytes,
    digest: str,
    first_id: int | None,
    date: str,
) -> tuple[dict, bytes]:
    def make_record_id(source_page_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{source_page_id}.{digest}').urn}>"

    is_revisit = first_id not in (None, page_id)
    fields = {
        "WARC-Type": REVISIT if is_revisit else RESPONSE,
        "WARC-Record-ID": make_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(
            r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url
        ),
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http;msgtype=response",
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE_URI,
            "WARC-Refers-To": make_record_id(first_id),
        }
    return fields, _HTTP_HEADER % len(payload) + (b"" if is_revisit else payload)


def _parse_record_content(record: Record) -> tuple:
    field = record.fields.get
    http_header = b""
    payload = record.block
    if field("content-type", "").startswith("application/http"):
        http_header, _, payload = record.block.partition(b"\r\n\r\n")
    if field("warc-type") == REVISIT:
        length_match = _HTTP_LENGTH.search(http_header)
        digest = parse_digest(field("warc-payload-digest"))
        content = length_match and int(length_match[1]), digest and digest[1], None
    else:
        content = len(payload), hashlib.sha256(payload).hexdigest(), payload
    metadata = field("warc-type"), field("warc-record-id"), field("warc-refers-to")
    return (
        *metadata,
        _parse_page_id(field("warc-page-id", "")),
        field("warc-target-uri"),
        field("warc-date"),
        *content,
    )


def _parse_page_id(text: str) -> int | None:
    return (
        int(text)
        if re.fullmatch("-?[0-9]{1,19}", text) and -(2**63) <= int(text) < 2**63
        else None
    )
