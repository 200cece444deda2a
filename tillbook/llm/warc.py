"""Write web pages to WARC archives, make whole-file gzip archives seekable, and read records by offset.

A single-stream gzip archive is not splittable: one task must read it from the start. :func:`normalise_archives`
decompresses each such file once and rewrites it with one gzip member per record, plus a sidecar index. Tasks can
then read any of its records in parallel.

Tasks stream the files through ``pyarrow.fs``, so the folders must be on storage shared by all executors. An
``archives`` table has one ``path`` per file.
"""

import base64
import gzip
import hashlib
import io
import string
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import groupby, islice
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm import warc_records as records
from tillbook.llm.groups import with_group_aggregates
from tillbook.llm.staging import stage
from tillbook.operators.frames import broadcast_if_small, get_shuffle_partitions
from tillbook.sources import files

_INDEX_SCHEMA = "path string, offset long, length long, record_id string, record_type string, url string"
_RECORDS_SCHEMA = (
    "record_id string, record_type string, url string, page_id long, refers_to long, "
    "payload_bytes long, payload_digest string, payload binary"
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_ROW_BATCH_SIZE = 256

# Records that start in the same byte range of this size within an archive are read by the same task.
_READ_RANGE_BYTES = 4 << 20


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _ROW_BATCH_SIZE):
            yield from batch.slice(start, _ROW_BATCH_SIZE).to_pylist()


def _to_record_batches(
    rows: Iterator[tuple], schema_ddl: str
) -> Iterator[pa.RecordBatch]:
    arrow_types = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    schema = pa.schema(
        [
            (name, arrow_types[type_name])
            for name, type_name in map(str.split, schema_ddl.split(","))
        ]
    )
    while chunk := list(islice(rows, _ROW_BATCH_SIZE)):
        yield pa.record_batch(list(zip(*chunk)), schema=schema)


def _create_output_folder(spark: SparkSession, folder: str) -> str:
    if files.exists(spark, folder):
        raise FileExistsError(folder)
    files.create_dir(spark, folder)
    return files.qualify_path(spark, folder)


def _target_uri(page_id: int | None, url: str | None) -> str:
    return quote(url, safe=string.punctuation) if url else f"urn:page:{page_id}"


def _format_page_record(page: dict, date: str) -> bytes:
    """Serialise a page as a response record, or as a revisit record with only HTTP headers if it is a duplicate."""
    digest = base64.b32encode(page["sha1"]).decode()
    is_revisit = page["original_id"] is not None
    page_key = (page["page_id"], page["url"])
    original_key = (page["original_id"], page["original_url"])

    def make_record_id(page_id: int | None, url: str | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{_target_uri(page_id, url)} {page_id} {digest} {date}').urn}>"

    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(*page_key),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(*page_key),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % page["n_bytes"]
    )
    if not is_revisit:
        return records.format_record(fields, http_header + page["payload"])
    revisit_fields = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": make_record_id(*original_key),
        "WARC-Refers-To-Target-URI": _target_uri(*original_key),
        "WARC-Refers-To-Date": date,
        "WARC-Refers-To-Page-ID": page["original_id"],
    }
    return records.format_record(fields | revisit_fields, http_header)


def _deduplicate_payloads(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Replace each duplicate ``payload`` with the ``original_id`` and ``original_url`` of its first page by id."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    metadata_cols = [
        F.unhex(F.sha1(payload)).alias("sha1"),
        F.octet_length(payload).alias("n_bytes"),
    ]
    pages = pages.select(
        F.col("page_id").cast("long"), "url", payload.alias("payload"), *metadata_cols
    )

    is_eligible = F.col("page_id").isNotNull() & (F.col("n_bytes") >= min_revisit_bytes)
    digests = stage(pages.filter(is_eligible).select("page_id", "url", "sha1"))
    original = F.struct(
        F.col("page_id").alias("original_id"), F.col("url").alias("original_url")
    )
    grouped = with_group_aggregates(
        digests, ["sha1"], {"original": (F.min, original)}, ["page_id"]
    )
    revisits = (
        grouped.filter("page_id > original.original_id")
        .select("page_id", "sha1", "original.*")
        .distinct()
    )
    joined = pages.join(broadcast_if_small(revisits), ["page_id", "sha1"], "left")
    return joined.withColumn(
        "payload", F.when(F.col("original_id").isNull(), F.col("payload"))
    )


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    date: datetime | None = None,
    level: int = 1,
) -> DataFrame:
    """Write a record per row of ``page_id``, ``url`` and ``html`` to a new folder, one gzip stream per partition.

    The payload is the UTF-8 encoded HTML. Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the
    page with the smallest id is written as a response and the rest as revisits. Returns the ``archives`` table.

    Null HTML is treated as empty, and long HTML is not truncated. A null or empty URL becomes ``urn:page:<id>``,
    and other URLs are percent-encoded as needed. Pages with a null id and rows tied for the smallest id are always
    written as responses. Other columns are ignored, and empty input produces no files.
    """
    folder = _create_output_folder(pages.sparkSession, folder)
    timestamp = (
        (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pages = _iter_rows(batches)
        if (first_page := next(pages, None)) is None:
            return
        path = f"{folder}/part-{TaskContext.get().partitionId():05d}.warc.gz"
        with records.create_archive(path) as file, gzip.GzipFile(
            "", "wb", level, file, mtime=0
        ) as stream:
            stream.write(_format_page_record(first_page, timestamp))
            stream.writelines(_format_page_record(page, timestamp) for page in pages)
        yield pa.record_batch({"path": [path]})

    return stage(
        _deduplicate_payloads(pages, min_revisit_bytes).mapInArrow(
            write_partition, "path string"
        )
    )


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the ``*.warc.gz`` files in a folder as an ``archives`` table."""
    archives = spark.read.load(
        folder, "binaryFile", pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    return archives.select("path")


def _rewrite_archive(source: str, target: str, level: int) -> Iterator[tuple]:
    """Rewrite an archive with one gzip member per record, yielding an index row for each."""
    with records.open_archive(source) as file, gzip.open(
        file
    ) as stream, records.create_archive(target) as output:
        while header := records.read_record_header(stream):
            fields, offset = records.parse_fields(header), output.tell()
            compressor = zlib.compressobj(level, wbits=16 + zlib.MAX_WBITS)
            output.write(compressor.compress(header))
            for chunk in records.iter_content_block(stream, fields):
                output.write(compressor.compress(chunk))
            output.write(compressor.compress(records.RECORD_END) + compressor.flush())
            metadata = map(
                fields.get, ["warc-record-id", "warc-type", "warc-target-uri"]
            )
            yield target, offset, output.tell() - offset, *metadata


def normalise_archives(archives: DataFrame, folder: str, level: int = 6) -> DataFrame:
    """Rewrite gzip archives into a new folder with one member per record, and return the sidecar index.

    The index is the Parquet table ``<folder>/index``: each record's ``path``, ``offset`` and ``length``, with its
    ``record_id``, ``record_type`` and ``url``. It is committed last, so it lists only complete archives.

    Record bytes and order are preserved regardless of record type, size or the source's gzip member boundaries.
    Null paths are skipped, duplicate paths are rewritten once, and empty input produces an empty index. A corrupt
    archive fails the job with an error that includes its path.
    """
    folder = _create_output_folder(archives.sparkSession, folder)

    def normalise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for source in map(itemgetter("path"), _iter_rows(batches)):
            # Prefix a hash of the source path, since files from different folders may have the same name.
            target = f"{folder}/{hashlib.sha1(source.encode()).hexdigest()[:16]}-{source.rpartition('/')[2]}"
            try:
                yield from _to_record_batches(
                    _rewrite_archive(source, target, level), _INDEX_SCHEMA
                )
            except (
                records.DamagedArchive,
                gzip.BadGzipFile,
                zlib.error,
                EOFError,
            ) as error:
                raise records.DamagedArchive(f"{source}: {error}") from error

    sources = (
        archives.select("path")
        .dropna()
        .repartition(get_shuffle_partitions(archives), "path")
        .distinct()
    )
    return stage(
        sources.mapInArrow(normalise_partition, _INDEX_SCHEMA), f"{folder}/index"
    )


def _record_to_row(record: bytes, with_payload: bool) -> tuple:
    stream = io.BytesIO(record)
    fields = records.parse_fields(records.read_record_header(stream))
    http_header = b""
    payload = b"".join(records.iter_content_block(stream, fields))
    if fields.get("content-type", "").startswith("application/http"):
        http_header, _, payload = payload.partition(b"\r\n\r\n")

    def parse_int(text: str | None) -> int | None:
        return int(text) if text and text.removeprefix("-").isdecimal() else None

    if fields.get("warc-type") == "revisit":
        size = parse_int(records.parse_fields(http_header).get("content-length"))
        payload = None
        digest = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
    else:
        size = len(payload)
        digest = records.sha1_base32(payload)
    metadata = map(fields.get, ["warc-record-id", "warc-type", "warc-target-uri"])
    page_ids = (
        parse_int(fields.get(name))
        for name in ["warc-page-id", "warc-refers-to-page-id"]
    )
    return *metadata, *page_ids, size, digest, payload if with_payload else None


def read_records(index: DataFrame, with_payload: bool = True) -> DataFrame:
    """Read the records referenced by a full or filtered index, seeking to each by offset.

    The columns are ``record_id``, ``record_type``, ``url``, ``page_id``, ``refers_to`` (a revisit's original page),
    ``payload_bytes``, ``payload_digest`` (SHA-1 in base32) and ``payload``. Size and digest are computed from the
    payload. Revisit records have no payload, so their size and digest come from the HTTP and WARC headers.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for path, entries in groupby(_iter_rows(batches), itemgetter("path")):
            with records.open_archive(path) as file, io.BufferedReader(
                file, 1 << 20
            ) as archive:
                for entry in entries:
                    archive.seek(entry["offset"])
                    yield _record_to_row(
                        zlib.decompress(
                            archive.read(entry["length"]), 16 + zlib.MAX_WBITS
                        ),
                        with_payload,
                    )

    entries = index.select("path", "offset", "length")
    partitioned = entries.repartition(
        get_shuffle_partitions(index), "path", F.expr(f"offset div {_READ_RANGE_BYTES}")
    )
    ordered = partitioned.sortWithinPartitions("path", "offset")
    return ordered.mapInArrow(
        lambda batches: _to_record_batches(read_partition(batches), _RECORDS_SCHEMA),
        _RECORDS_SCHEMA,
    )
