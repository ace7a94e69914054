"""Write web pages to WARC archives and read archives back, tolerating corrupt records.

The reader validates each record's gzip checksum, header, length and digest. When validation fails, it
resynchronizes at the next valid gzip member or version line and logs the skipped byte range.
Resynchronization also lets a task start mid-file, so a large archive can be split across many tasks.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator, Sequence
from datetime import datetime, timezone
from itertools import chain
from typing import Any, NamedTuple
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    least,
    length,
    lit,
    sequence,
    sha2,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.llm.files import resolve_uri, publishing
from tillhouse.llm.frames import keep, deduplicate_by_id, get_shuffle_partitions
from tillhouse.llm.warc_records import (
    Gap,
    Record,
    TolerantWarcReader,
    format_record,
    sha1_base32,
)
from tillhouse.operators.joins import skew_safe_join
from tillhouse.sources.storage import Folder

SPLIT_BYTES = 128 << 20
MAX_RECORD_BYTES = 1 << 30
PAGE_ID_FIELD = "warc-page-id"

_BATCH_BYTES = 8 << 20
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_SCAN_RESULT_SCHEMA = """file string, start long, offset long, length long, problem string, record_type string,
    record_id string, refers_to string, url string, fields map<string, string>, payload binary, payload_digest string"""


class WarcReadResult(NamedTuple):
    """Valid records and corrupt byte ranges. Both DataFrames locate rows by ``file``, ``offset`` and ``length``.

    ``records`` adds record_type, record_id, refers_to, url, all header ``fields`` keyed by lowercase name, the
    ``payload`` and its base32 SHA-1, ``payload_digest``. ``gaps`` is the quarantine log, with the failure
    reason in ``problem``.
    """

    records: DataFrame
    gaps: DataFrame


def _record_id(page_id: int, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id} {digest}').urn}>"


def _format_page_record(page: dict[str, Any], warc_date: str, compress: bool) -> bytes:
    payload = page["payload"]
    original_page_id = page["original"]
    digest = sha1_base32(payload)
    is_revisit = original_page_id is not None
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page["page_id"], digest),
        "WARC-Date": warc_date,
        # Percent-encode the URL: whitespace or a suffix that looks like a version line would break the header.
        "WARC-Target-URI": page["url"]
        and re.sub(r"[\x00-\x20]|(?<=WARC)/", lambda m: quote(m[0], ""), page["url"]),
        "WARC-Page-ID": page["page_id"],
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": _record_id(original_page_id, digest) if is_revisit else None,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    return format_record(
        fields, headers.encode() + (b"" if is_revisit else payload), compress=compress
    )


def write_warc(
    pages: DataFrame,
    folder: str,
    *,
    revisit_from: int = 0,
    compress: bool = True,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one WARC record per (page_id, url, html) row to a new or empty folder.

    Identical payloads of at least ``revisit_from`` bytes are deduplicated: the page with the largest ID is stored
    as a response and the others as revisit records that refer to it. A null html becomes an empty payload, a null
    url is omitted from the header, and whitespace in a url is percent-encoded. Rows with a null ID are dropped
    and the rest are deduplicated by ID (see ``deduplicate_by_id``). Other columns are ignored.

    Return each output ``file`` with its record count in ``records``. Empty input produces no files.
    """
    target = Folder(pages.sparkSession, folder)
    if target.names():
        raise ValueError(f"{target.uri} must be new or empty")
    filesystem, path = resolve_uri(target.uri)
    filesystem.create_dir(path)
    payload = coalesce(col("html").cast("string"), lit("")).cast("binary")
    pages = pages.select(
        col("page_id").cast("long"), col("url").cast("string"), payload.alias("payload")
    )
    pages = deduplicate_by_id(pages, "page_id", "payload")

    dedup_candidates = pages.where(length("payload") >= revisit_from)
    payload_hashes = keep(
        dedup_candidates.select("page_id", sha2("payload", 256).alias("sha"))
    )
    originals = payload_hashes.groupBy("sha").agg(F.max("page_id").alias("original"))
    revisits = keep(
        skew_safe_join(payload_hashes, originals, ["sha"])
        .where("page_id != original")
        .drop("sha")
    )

    warc_date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    prefix = f"{target.uri}/pages-"
    suffix = ".warc.gz" if compress else ".warc"

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (page for batch in batches for page in batch.to_pylist())
        if first_row := next(rows, None):
            # Name the file by partition ID so that a retried task overwrites its own output.
            file_uri = f"{prefix}{TaskContext.get().partitionId():06d}{suffix}"
            with publishing(file_uri) as stream:
                for record_count, page in enumerate(chain([first_row], rows), 1):
                    stream.write(_format_page_record(page, warc_date, compress))
            yield pa.record_batch({"file": [file_uri], "records": [record_count]})

    return keep(
        pages.join(revisits, "page_id", "left").mapInArrow(
            write_partition, "file string, records long"
        )
    )


def _to_scan_row(result: Record | Gap) -> dict[str, Any]:
    if isinstance(result, Gap):
        return result._asdict()
    fields, payload = result.fields, result.payload
    return {
        "offset": result.offset,
        "length": result.length,
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"],
        "refers_to": fields.get("warc-refers-to"),
        "url": fields.get("warc-target-uri"),
        "fields": fields,
        "payload": payload,
        "payload_digest": sha1_base32(payload),
    }


def _scan(splits: DataFrame, max_record_bytes: int) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(_SCAN_RESULT_SCHEMA))

    def scan_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for split in (split for batch in batches for split in batch.to_pylist()):
            file_uri = unquote(split["uri"])
            filesystem, path = resolve_uri(file_uri)
            with filesystem.open_input_file(path) as input_file:
                for result in TolerantWarcReader(input_file, max_record_bytes).scan(
                    split["start"], split["end"]
                ):
                    rows.append(
                        {
                            "file": file_uri,
                            "start": split["start"],
                            **_to_scan_row(result),
                        }
                    )
                    buffered_bytes += max(
                        result.length, len(rows[-1].get("payload", b""))
                    )
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return splits.mapInArrow(scan_partition, _SCAN_RESULT_SCHEMA)


def _drop_nested_results(scan_results: DataFrame) -> DataFrame:
    """Drop results that start inside a record from an earlier split, e.g. when a payload is itself an archive."""
    split_ends = scan_results.groupBy("file", "start").agg(
        F.max(col("offset") + col("length")).alias("end")
    )
    window = (
        Window.partitionBy("file")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    overlaps = keep(
        split_ends.select(
            "file", "start", F.max("end").over(window).alias("reach")
        ).where("reach > start")
    )
    joined = scan_results.join(overlaps, ["file", "start"], "left")
    return joined.where("reach IS NULL OR offset >= reach").drop("start", "reach")


def read_warc(
    spark: SparkSession,
    folder: str,
    *,
    split_bytes: int = SPLIT_BYTES,
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> WarcReadResult:
    """Recursively read all non-hidden files in a folder. Every byte is assigned to a record or a logged gap.

    Files may be uncompressed or contain one gzip member per record. A record larger than ``max_record_bytes``
    is logged as a gap, which also guards against decompression bombs. An empty file or folder produces no rows.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(folder)
        .where("length > 0")
    )
    starts = explode(
        sequence(lit(0).cast("long"), col("length") - 1, lit(split_bytes).cast("long"))
    )
    splits = files.select(
        col("_metadata.file_path").alias("uri"), "length", starts.alias("start")
    )
    splits = splits.select(
        "uri", "start", least(col("start") + split_bytes, "length").alias("end")
    )
    repartitioned_splits = splits.repartition(
        get_shuffle_partitions(spark), "uri", "start"
    )
    scan_results = _drop_nested_results(
        keep(_scan(repartitioned_splits, max_record_bytes))
    )
    return WarcReadResult(
        scan_results.where("problem IS NULL").drop("problem"),
        scan_results.where("problem IS NOT NULL").select(
            "file", "offset", "length", "problem"
        ),
    )


def resolve_revisits(
    records: DataFrame, columns: Sequence[str] = ("payload", "payload_digest")
) -> DataFrame:
    """Populate each revisit's ``columns`` from the record it refers to, or with nulls if that record is missing."""
    is_revisit = col("record_type") == "revisit"
    non_revisits = records.where(~is_revisit)
    revisits = records.where(is_revisit).drop(*columns)
    originals = non_revisits.select(
        col("record_id").alias("refers_to"), *columns
    ).dropDuplicates(["refers_to"])
    return non_revisits.unionByName(
        skew_safe_join(revisits, originals, ["refers_to"], "left")
    )
