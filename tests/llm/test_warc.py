"""Tests for WARC round trips and corruption recovery. All pages and archive corruption are synthetic."""

import base64
import gzip
import hashlib
import random
from itertools import accumulate

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import with_conflicting_columns, with_duplicate_and_null_ids
from tests.support import assert_rows_equal
from tillhouse.llm.warc import read_warc, resolve_revisits, write_warc
from tillhouse.llm.warc_records import Gap, Record, TolerantWarcReader, format_record
from tillhouse.sources.lookups import literal_table

PAGES_SCHEMA = "page_id long, url string, html string"


def record(record_id, block, compress):
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": record_id,
        "WARC-Date": "2025-01-01T00:00:00Z",
    }
    return format_record(fields, block, compress=compress)


def scan(data, max_record_bytes=1 << 20):
    return list(
        TolerantWarcReader(pa.BufferReader(data), max_record_bytes).scan(0, len(data))
    )


def corrupt_byte(data, offset):
    return data[:offset] + bytes([data[offset] ^ 0x55]) + data[offset + 1 :]


@pytest.mark.parametrize("compress", [True, False])
def test_round_trip_preserves_pages_and_deduplicates_payloads(
    spark, tmp_path, compress
):
    nested_archive = (
        "x" * 3000 + record("inner", b"nested", compress=False).decode() * 60
    )
    large_html = random.Random(1).randbytes(99_999).hex()
    htmls = [
        "<p>same</p>",
        None,
        "<p>same</p>",
        "",
        "é😀\r\n\r\nWARC/1.1\r\n",
        nested_archive,
        large_html,
    ]
    urls = [None, "http://example.com/a b\r\n", *["http://example.com/"] * 5]
    pages_df = with_conflicting_columns(
        literal_table(spark, zip(range(7), urls, htmls), PAGES_SCHEMA)
    )
    archive_dir = f"{tmp_path}/an archive"
    files_df = write_warc(
        with_duplicate_and_null_ids(pages_df, "page_id"), archive_dir, compress=compress
    )
    assert sum(row.records for row in files_df.collect()) == 7

    result = read_warc(spark, archive_dir, split_bytes=2000)
    expected = []
    for page_id, html in enumerate(htmls):
        digest = base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()
        expected.append(
            (page_id, "revisit" if page_id < 2 else "response", html or "", digest)
        )
    columns = [
        "bigint(fields['warc-page-id'])",
        "record_type",
        "string(payload)",
        "payload_digest",
    ]
    assert_rows_equal(resolve_revisits(result.records).selectExpr(*columns), expected)
    assert result.gaps.collect() == []


def test_small_payloads_can_skip_revisits_and_output_is_standard_gzip(spark, tmp_path):
    pages_df = literal_table(
        spark,
        [(1, None, "ab"), (2, None, "ab"), (3, None, "abc"), (4, None, "abc")],
        PAGES_SCHEMA,
    )
    write_warc(pages_df, str(tmp_path), revisit_from=3)
    content = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.iterdir()
    )
    assert (
        content.count(b"WARC-Type: response"),
        content.count(b"WARC-Type: revisit"),
    ) == (3, 1)
    with pytest.raises(ValueError, match="new or empty"):
        write_warc(pages_df, str(tmp_path))


@pytest.mark.parametrize("split_bytes", [97, 1 << 20])
def test_recovers_records_after_corruption_and_reports_exact_gap_ranges(
    spark, tmp_path, split_bytes
):
    plain, gzipped = (
        record("lost", b"payload " * 40, compress) for compress in (False, True)
    )
    corruptions = {
        "no version line or gzip member": b"junk \x1f\x8b\x08 WARC/1.1\r\n junk",
        "block digest mismatch": corrupt_byte(plain, len(plain) - 20),
        "corrupt gzip member": corrupt_byte(gzipped, len(gzipped) - 6),
        "block does not end at its stated length": plain[:-50],
        "required header field missing or invalid": plain.replace(
            b"Content-Length", b"Content-Lenght"
        ),
    }
    segments = []
    for i, (error, data) in enumerate(corruptions.items()):
        segments += [
            (error, data),
            (f"kept {i}", record(f"kept {i}", b"fine", compress=i % 2 == 0)),
        ]
    segments.append(("truncated gzip member", gzipped[:-9]))
    (tmp_path / "damaged.warc").write_bytes(b"".join(data for _, data in segments))
    (tmp_path / "empty.warc").touch()

    offsets = accumulate((len(data) for _, data in segments), initial=0)
    expected = [
        (name, offset, len(data)) for (name, data), offset in zip(segments, offsets)
    ]
    result = read_warc(spark, str(tmp_path), split_bytes=split_bytes)
    assert_rows_equal(result.gaps.select("problem", "offset", "length"), expected[::2])
    assert_rows_equal(
        result.records.select("record_id", "offset", "length"), expected[1::2]
    )


@settings(max_examples=300, deadline=None, derandomize=True)
@given(st.booleans(), st.floats(0, 1), st.integers(0, 400), st.binary(max_size=40))
def test_arbitrary_corruption_affects_only_overlapping_records(
    compress, relative_offset, n_removed, inserted_bytes
):
    records = [record(str(i), b"block %d " % i * 20, compress) for i in range(6)]
    archive = b"".join(records)
    offsets = list(accumulate(map(len, records), initial=0))
    start = int(relative_offset * len(archive))
    corrupted = archive[:start] + inserted_bytes + archive[start + n_removed :]

    items = scan(corrupted)
    assert [item.offset for item in items] + [len(corrupted)] == [
        *accumulate((item.length for item in items), initial=0)
    ]
    intact_ids = {
        str(i)
        for i in range(6)
        if offsets[i + 1] <= start or offsets[i] >= start + n_removed
    }
    assert intact_ids <= {
        item.fields["warc-record-id"] for item in items if isinstance(item, Record)
    }


def test_decompression_bomb_is_quarantined():
    bomb = record("bomb", bytes(5_000_000), compress=True)
    gap, valid_record = scan(bomb + record("next", b"fine", compress=True))
    assert (gap, valid_record.payload) == (
        Gap(0, len(bomb), "record too large"),
        b"fine",
    )


def test_empty_input_produces_no_files_or_records(spark, tmp_path):
    assert (
        write_warc(literal_table(spark, [], PAGES_SCHEMA), f"{tmp_path}/new").collect()
        == []
    )
    assert [df.collect() for df in read_warc(spark, f"{tmp_path}/new")] == [[], []]
