"""Read and write web pages as WARC archives compressed with a shared Zstandard dictionary."""

from __future__ import annotations

import base64
import hashlib
import itertools
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    length,
    lit,
    pmod,
    sha1,
    struct,
    substring,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from leadtrail.llm.frames import limit_arrow_batch_size
from leadtrail.llm.warc_format import (
    BLANK_LINE,
    create_compressor,
    build_dictionary_frame,
    format_record,
    parse_fields,
    read_records,
)
from leadtrail.llm.words import text_or_empty
from leadtrail.operators.joins import broadcast_if_small
from leadtrail.scratch import materialize
from leadtrail.storage.files import create_folder, glob_paths

ARCHIVES = "*.warc.zst"
INDEX_FOLDER = "index"
NO_URL = "about:blank"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}"
)
READ_BATCH_BYTES = 2 * 2**20
INDEX_FIELDS = pa.schema(
    {
        "page_id": pa.int64(),
        "record_type": pa.string(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
RECORD_FIELDS = pa.schema(
    {
        "page_id": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "url": pa.string(),
        "payload": pa.binary(),
    }
)


@dataclass(frozen=True)
class ArchiveOptions:
    """Writer options. Dictionary training samples at most ``sample_records`` x ``sample_bytes``."""

    min_revisit_bytes: int = 1000
    file_bytes: int = 256 * 2**20
    level: int = 3
    dictionary_bytes: int = 110 * 2**10
    sample_records: int = 2000
    sample_bytes: int = 16 * 2**10


def write_archives(
    pages: DataFrame,
    folder: str,
    options: ArchiveOptions = ArchiveOptions(),
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html``, and return the index.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is
    written as a response and the others as revisits of it. The index holds each record's ``file``,
    ``offset`` and ``length``. It is committed last, under ``folder/index``, so it also serves as a
    completion marker.

    ``folder`` must be new or empty, and on a filesystem that Arrow can access from every executor.
    Files are renamed into place only once complete, and task retries write the same files.

    Null html is written as an empty payload. A null id or url is read back as null, and null ids
    sort lowest. Rows that tie for the largest id are all responses, and duplicate rows produce
    duplicate records. Empty input produces no archives; input too small to train on produces
    archives without a dictionary. Pages are never split across records. Other columns are ignored.
    """
    spark = pages.sparkSession
    if glob_paths(spark, folder, "*"):
        raise FileExistsError(f"{folder} is not empty")
    create_folder(spark, f"{folder}/{INDEX_FOLDER}")
    (index_path,) = glob_paths(spark, folder, INDEX_FOLDER)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    payload = text_or_empty("html").cast("binary")
    captures = pages.select(
        col("page_id").cast("long").alias("page_id"),
        col("url").cast("string").alias("url"),
        payload.alias("payload"),
        # Pair SHA-1 with a second hash, since SHA-1 is vulnerable to collision attacks.
        sha1(payload).alias("sha1"),
        xxhash64(payload).alias("checksum"),
    )
    dictionary = _train_dictionary(captures, options, date)
    originals = _find_duplicate_payloads(captures, options.min_revisit_bytes)
    records = captures.join(broadcast_if_small(originals), ["sha1", "checksum"], "left")

    limit_arrow_batch_size(spark)
    writer = partial(
        _write_files,
        index_path.removesuffix(f"/{INDEX_FOLDER}"),
        dictionary,
        options,
        date,
    )
    sorted_records = records.sortWithinPartitions("page_id", "url", "sha1", "checksum")
    index_df = sorted_records.mapInArrow(writer, from_arrow_schema(INDEX_FIELDS))
    index_df.write.mode("append").parquet(index_path)
    return spark.read.schema(index_df.schema).parquet(index_path)


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Read the response and revisit records from the ``.warc.zst`` files in ``folder``.

    ``payload_bytes`` and ``payload_digest`` (SHA-1) describe the full payload. For a response, they
    are computed from the payload and the digest is validated against the header. A revisit takes
    them from its headers, has a null ``payload``, and holds its response's page id in
    ``refers_to``. Each file is streamed by a single task.
    """
    files = (
        spark.read.format("binaryFile").option("pathGlobFilter", ARCHIVES).load(folder)
    )
    reader = partial(_read_files, payloads)
    records = files.select("path").mapInArrow(reader, from_arrow_schema(RECORD_FIELDS))
    return records if payloads else records.drop("payload")


def _find_duplicate_payloads(captures: DataFrame, min_bytes: int) -> DataFrame:
    """Return the ``original`` page for each duplicated payload of at least ``min_bytes``."""
    large_captures = captures.where(length("payload") >= min_bytes)
    return materialize(
        large_captures.groupBy("sha1", "checksum")
        .agg(
            F.max(struct("page_id", "url")).alias("original"), count("*").alias("pages")
        )
        .where("pages > 1")
        .drop("pages")
    )


def _train_dictionary(captures: DataFrame, options: ArchiveOptions, date: str) -> bytes:
    """Train a Zstandard dictionary on a uniform sample of records, including their headers."""
    bucket = pmod(xxhash64("page_id", "url"), lit(max(captures.count(), 1)))
    sample = (
        captures.where(bucket < options.sample_records)
        .select("page_id", "url", "sha1", substring("payload", 1, options.sample_bytes))
        .toDF("page_id", "url", "sha1", "payload")
        .orderBy("sha1", "page_id", "url")
        .limit(options.sample_records)
    )
    records = [_build_record(page.asDict(), date)[1] for page in sample.collect()]
    try:
        return zstandard.train_dictionary(
            options.dictionary_bytes, records, k=512, d=8
        ).as_bytes()
    except zstandard.ZstdError:
        return b""


def _build_record(page: dict, date: str) -> tuple[str, bytes]:
    """Serialize a page as a WARC record and return the record type and bytes."""
    original = page.get("original") or page
    is_revisit = original["page_id"] != page["page_id"]
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page["page_id"], page["url"], page["sha1"], date),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page["url"]),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(page['sha1'])).decode()}",
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = HTTP_HEAD.format(len(page["payload"])).encode() + BLANK_LINE
    if not is_revisit:
        return "response", format_record(fields, http_header + page["payload"])
    fields |= {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Truncated": "length",
        "WARC-Refers-To": _record_id(
            original["page_id"], original["url"], page["sha1"], date
        ),
        "WARC-Refers-To-Target-URI": _target_uri(original["url"]),
        "WARC-Refers-To-Date": date,
        "WARC-Refers-To-Page-ID": original["page_id"],
    }
    return "revisit", format_record(fields, http_header)


def _record_id(*key_parts: object) -> str:
    """Return a deterministic id, so a revisit can reference a response written by any task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def _target_uri(url: str | None) -> str:
    return (
        NO_URL
        if url is None
        else re.sub(r"[\x00-\x20\x7f]", lambda m: quote(m[0]), url)
    )


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    if uri.startswith("file:"):
        return LocalFileSystem(), uri.removeprefix("file:")
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))


def _write_files(
    folder: str,
    dictionary: bytes,
    options: ArchiveOptions,
    date: str,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    task = TaskContext.get()
    file_system, path = _resolve_filesystem(folder)
    compress = create_compressor(dictionary, options.level).compress
    pages = (page for batch in batches for page in batch.to_pylist())
    for file_number, first_page in enumerate(pages):
        name = f"part-{task.partitionId():06}-{file_number:04}.warc.zst"
        temp_path = f"{path}/.{name}.{task.taskAttemptId()}"
        index_rows = []
        with file_system.open_output_stream(temp_path, None, buffer_size=2**20) as file:
            file.write(
                build_dictionary_frame(dictionary)
                + compress(_build_warcinfo_record(name, date))
            )
            for page in itertools.chain([first_page], pages):
                record_type, record = _build_record(page, date)
                frame = compress(record)
                index_rows.append(
                    (page["page_id"], record_type, name, file.tell(), len(frame))
                )
                file.write(frame)
                if file.tell() >= options.file_bytes:
                    break
        file_system.move(temp_path, f"{path}/{name}")
        yield _to_record_batch(index_rows, INDEX_FIELDS)


def _build_warcinfo_record(filename: str, date: str) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(filename, date),
        "WARC-Date": date,
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    return format_record(
        fields, b"software: leadtrail\r\nformat: WARC File Format 1.1\r\n"
    )


def _read_files(
    payloads: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, batch_bytes = [], 0
    for uri in (uri for batch in batches for uri in batch["path"].to_pylist()):
        file_system, path = _resolve_filesystem(uri)
        with file_system.open_input_file(path) as file:
            for fields, block in read_records(file):
                if fields["warc-type"] in ("response", "revisit"):
                    rows.append(_parse_page_record(fields, block, payloads))
                    batch_bytes += len(block)
                if batch_bytes >= READ_BATCH_BYTES:
                    yield _to_record_batch(rows, RECORD_FIELDS)
                    rows, batch_bytes = [], 0
    yield _to_record_batch(rows, RECORD_FIELDS)


def _parse_page_record(
    fields: dict[str, str], block: bytes, include_payload: bool
) -> tuple:
    http_header, _, payload = block.partition(BLANK_LINE)
    algorithm, _, encoded_digest = fields.get("warc-payload-digest", "").partition(":")
    declared_digest = (
        base64.b32decode(encoded_digest).hex() if algorithm == "sha1" else None
    )
    if fields["warc-type"] == "revisit":
        payload = None
        size = _get_int_field(parse_fields(http_header), "content-length")
        digest = declared_digest
    else:
        size = len(payload)
        digest = hashlib.sha1(payload).hexdigest()
        if declared_digest not in (None, digest):
            raise ValueError(
                f"the payload of {fields['warc-record-id']} has the wrong digest"
            )
    url = fields["warc-target-uri"]
    return (
        _get_int_field(fields, "warc-page-id"),
        size,
        digest,
        fields["warc-type"],
        _get_int_field(fields, "warc-refers-to-page-id"),
        None if url == NO_URL else url,
        payload if include_payload else None,
    )


def _get_int_field(fields: dict[str, str], name: str) -> int | None:
    return int(fields[name]) if name in fields else None


def _to_record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))
