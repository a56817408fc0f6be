from __future__ import annotations

import hashlib
import random
import struct
from datetime import UTC, datetime

import pytest
import zstandard
from pyspark.errors import PythonException

from leadtrail.llm.warc import ArchiveOptions, read_archives, write_archives
from leadtrail.llm.warc_format import read_records
from tests.compare import create_df, sort_rows, collect_sorted
from tests.llm.corpus import random_words, with_conflicting_columns

PAGE_SCHEMA = "page_id long, url string, html string"


def test_round_trips_response_and_revisit_records(spark, tmp_path):
    large_html = "é" * 500
    small_html = "x" * 999
    same_id_html = "t" * 1000
    # Synthetic payload that mimics a WARC record boundary.
    fake_boundary = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00😀"
    cases = [
        (1, large_html, 7),
        (1, large_html, 7),
        (7, large_html, None),
        (None, large_html, 7),
        (2, small_html, None),
        (3, small_html, None),
        (4, None, None),
        (5, "", None),
        (6, fake_boundary, None),
        (8, same_id_html, None),
        (8, same_id_html, None),
        (9, "long " * 1_000_000, None),
    ]
    pages_df = create_df(
        spark, PAGE_SCHEMA, [(page_id, None, html) for page_id, html, _ in cases]
    )
    output_dir = str(tmp_path / "with space")
    write_archives(with_conflicting_columns(pages_df, "payload", "sha1"), output_dir)

    expected = []
    for page_id, html, refers_to in cases:
        payload = (html or "").encode()
        metadata = page_id, len(payload), hashlib.sha1(payload).hexdigest()
        record_type, stored_payload = (
            ("revisit", None) if refers_to else ("response", payload)
        )
        expected.append((*metadata, record_type, refers_to, None, stored_payload))
    assert collect_sorted(read_archives(spark, output_dir)) == sort_rows(expected)

    headers = []
    for path in (tmp_path / "with space").glob("*.warc.zst"):
        with path.open("rb") as file:
            headers += [fields for fields, _ in read_records(file)]
    response_ids = {
        header["warc-record-id"]
        for header in headers
        if header["warc-type"] == "response"
    }
    referenced_ids = [
        header["warc-refers-to"]
        for header in headers
        if header["warc-type"] == "revisit"
    ]
    assert len(referenced_ids) == 3
    assert set(referenced_ids) <= response_ids


def test_each_record_is_a_separate_zstd_frame_using_embedded_dictionary(
    spark, tmp_path
):
    rng = random.Random(1)
    template = " ".join(random_words(rng, 150))
    html = [
        f"<html>{template}<p>{' '.join(random_words(rng, 10))}</html>"
        for _ in range(400)
    ]
    rows = [
        (page_id, f"http://example.com/{page_id} \r\nX: y", text)
        for page_id, text in enumerate(html)
    ]
    options = ArchiveOptions(
        file_bytes=30_000, dictionary_bytes=8000, sample_records=100
    )
    pages_df = create_df(spark, PAGE_SCHEMA, rows).coalesce(2)
    index_df = write_archives(
        pages_df, str(tmp_path), options, datetime(2024, 5, 6, tzinfo=UTC)
    )

    entries = index_df.collect()
    assert sorted(entry.page_id for entry in entries) == list(range(400))
    assert len({entry.file for entry in entries}) > 2
    for entry in entries:
        content = (tmp_path / entry.file).read_bytes()
        magic, length = struct.unpack_from("<II", content)
        assert magic == 0x184D2A5D
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(content[8 : 8 + length])
        )
        compressed = content[entry.offset : entry.offset + entry.length]
        record = zstandard.ZstdDecompressor(dictionary).decompress(compressed)
        assert record.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
        assert b"WARC-Date: 2024-05-06T00:00:00Z\r\n" in record
        assert (
            f"URI: http://example.com/{entry.page_id}%20%0D%0AX:%20y\r\n".encode()
            in record
        )
        assert record.endswith(html[entry.page_id].encode() + b"\r\n\r\n")
        assert entry.length < len(zstandard.compress(record)) / 2
    assert read_archives(spark, str(tmp_path), payloads=False).count() == 400


def test_rejects_existing_output_and_truncated_file(spark, tmp_path):
    pages_df = create_df(
        spark,
        PAGE_SCHEMA,
        [(1, "http://example.com/", " ".join(random_words(random.Random(2), 99)))],
    )
    write_archives(pages_df, str(tmp_path))
    with pytest.raises(FileExistsError):
        write_archives(pages_df, str(tmp_path))
    (path,) = tmp_path.glob("*.warc.zst")
    # Deliberately truncate the archive to simulate corruption.
    path.write_bytes(path.read_bytes()[:-50])
    with pytest.raises(PythonException, match="cut short"):
        read_archives(spark, str(tmp_path)).collect()


def test_empty_input_produces_no_records(spark, tmp_path):
    assert (
        write_archives(create_df(spark, PAGE_SCHEMA, []), str(tmp_path)).collect() == []
    )
    assert read_archives(spark, str(tmp_path)).collect() == []
