"""Read and write web pages as dictionary-compressed WARC archives.

An archive is a ``.warc.zst`` file. It begins with a skippable frame containing a Zstandard
dictionary, followed by one frame per WARC 1.1 record. The dictionary captures content shared across
records, so they compress nearly as well as a single stream while still allowing random access by
offset.
"""

import io
import re
import struct
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    lit,
    md5,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    sha1,
    substring,
    substring_index,
    when,
    xxhash64,
)

from twinprint.errors import InputError
from twinprint.functions.keys import deterministic_uniform
from twinprint.operators.skew import salted_join
from twinprint.session import shuffle_partitions
from twinprint.settings import SEED
from twinprint.sources.files import find, resolve_hadoop_path
from twinprint.sources.scratch import materialize

SUFFIX = ".warc.zst"

# Magic numbers of the skippable frame that holds the dictionary, and of an ordinary frame.
DICTIONARY_MAGIC = b"\x5d\x2a\x4d\x18"
FRAME_MAGIC = b"\x28\xb5\x2f\xfd"

# The standard WARC profile URI for revisits of an unchanged payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Dictionary training sample: the number of records, and the bytes kept from each end of a record.
SAMPLE_RECORDS, SAMPLE_EDGE_BYTES = 2_000, 2_048
DICTIONARY_BYTES = 112_640

# Target size of the record batches emitted by a read task.
BATCH_BYTES = 4 << 20


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1000,
    captured_at: datetime | None = None,
    level: int = 3,
) -> DataFrame:
    """Write one record per row of ``pages`` ``(page_id, url, html)`` and return the record index.

    The payload is the UTF-8 encoded html, or empty if that is null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the largest id becomes the response, and
    the others become revisit records that refer to it. Rows sharing that id are also responses, and
    a null id sorts lowest. A null URL is written as ``about:blank``; other columns are ignored.

    Each task attempt writes its own archive to a hidden staging folder. Once all tasks finish, the
    archives from the attempts that Spark accepted are moved into place. A lost or late attempt
    therefore cannot make the index inconsistent, and a job that fails while writing can be rerun.
    ``folder`` must not already contain archives. Empty input writes no archives.

    Returns:
        ``(page_id, archive, offset, length)``: the location of each record's frame.
    """
    if find(pages.sparkSession, f"{folder}/*{SUFFIX}"):
        raise InputError(f"The folder holds archives already: {folder}")
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    payload = coalesce("html", lit("")).cast("binary").alias("payload")
    rows = pages.select(
        col("page_id").cast("long"), _sanitize_uri("url").alias("uri"), payload
    )
    rows = rows.withColumn("digest", sha1("payload"))
    record = _serialize_record(date).alias("record")
    as_responses = rows.withColumn("original", F.struct("page_id", "uri"))
    dictionary = _build_dictionary(as_responses.select("page_id", record))
    records = _with_originals(rows, min_revisit_bytes).select("page_id", record)
    return _write_and_publish(records, folder, dictionary, level)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per response or revisit record in ``folder``, streaming one archive per task.

    Columns: ``page_id``, ``url``, ``captured_at``, ``record_type``, ``refers_to`` (the page id of a
    revisit's response), ``payload`` (null for a revisit), and ``payload_bytes`` and
    ``payload_digest`` (hex SHA-1) of the full payload. The last two are computed from the payload
    for a response, and taken from the headers for a revisit. A corrupt archive raises an error.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{SUFFIX}")
        .load(folder)
    )
    paths = files.select(col("_metadata.file_path").alias("path"))
    records = paths.mapInArrow(
        _read_archives, "header string, http string, body binary"
    )

    def extract_field(name: str, header: str = "header") -> Column:
        return nullif(regexp_extract(header, rf"(?i)\n{name}: *([^\r]*)", 1), lit(""))

    record_type = extract_field("WARC-Type")
    payload = when(record_type == "response", col("body"))
    declared_size = extract_field("Content-Length", "http").try_cast("long")
    declared_digest = substring_index(extract_field("WARC-Payload-Digest"), ":", -1)
    return records.where(record_type.isin("response", "revisit")).select(
        extract_field("Page-ID").try_cast("long").alias("page_id"),
        extract_field("WARC-Target-URI").alias("url"),
        extract_field("WARC-Date").try_cast("timestamp").alias("captured_at"),
        record_type.alias("record_type"),
        extract_field("Refers-To-Page-ID").try_cast("long").alias("refers_to"),
        payload.alias("payload"),
        coalesce(F.length(payload), declared_size).alias("payload_bytes"),
        coalesce(sha1(payload), declared_digest).alias("payload_digest"),
    )


def read_record(archive: str, offset: int, length: int) -> bytes:
    """Read one record at its indexed location, fetching only its frame and the dictionary."""
    file_system, path = _resolve_filesystem(archive)
    with file_system.open_input_file(path) as file:
        return _create_decompressor(file).decompress(file.read_at(length, offset))


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the PyArrow file system and path for a Hadoop URI, mapping ``s3a:`` to ``s3:``."""
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))


def _sanitize_uri(url: str) -> Column:
    """Make a URL safe as a header value, dropping control characters as a browser would."""
    cleaned = replace(regexp_replace(url, r"\p{Cntrl}", ""), lit(" "), lit("%20"))
    return coalesce(nullif(cleaned, lit("")), lit("about:blank"))


def _with_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add ``original``, the id and URI of the page whose record holds the payload."""
    page = F.struct("page_id", "uri")
    large_pages = pages.where(F.length("payload") >= min_revisit_bytes)
    groups = large_pages.groupBy("digest").agg(
        F.max(page).alias("original"), count("*").alias("count")
    )
    originals = materialize(groups.where("count > 1")).withColumnRenamed(
        "digest", "group"
    )
    # Small payloads are not counted for salting, so sharing a join key could cause skew.
    join_key = when(F.length("payload") >= min_revisit_bytes, col("digest"))
    keyed = pages.withColumn("group", join_key.otherwise(xxhash64(page).cast("string")))
    joined = salted_join(keyed, originals, "group", page, "left", sizes=originals)
    return joined.withColumn("original", coalesce("original", page))


def _serialize_record(date: str) -> Column:
    """Serialize a row as a WARC record, omitting headers whose value is null."""

    def build_record_id(page_id: str, uri: str) -> Column:
        hex_digest = md5(concat_ws(" ", page_id, uri, "digest", lit(date)))
        uuid_format = (
            r"(.{8})(.{4}).(.{3}).(.{3})(.{12})",
            "<urn:uuid:$1-$2-3$3-8$4-$5>",
        )
        return regexp_replace(hex_digest, *uuid_format)

    def format_header(first_line: str, fields: dict[str, Column]) -> Column:
        lines = (
            concat(lit(f"{name}: "), fields[name].cast("string")) for name in fields
        )
        return concat_ws("\r\n", lit(first_line), *lines, lit("\r\n")).cast("binary")

    is_revisit = ~col("page_id").eqNullSafe(col("original.page_id"))
    http_fields = {
        "Content-Type": lit("text/html; charset=utf-8"),
        "Content-Length": F.length("payload"),
    }
    block = format_header("HTTP/1.1 200 OK", http_fields), when(
        is_revisit, lit(b"")
    ).otherwise(col("payload"))
    warc_fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": build_record_id("page_id", "uri"),
        "WARC-Date": lit(date),
        "WARC-Target-URI": col("uri"),
        "WARC-Payload-Digest": concat(lit("sha1:"), "digest"),
        "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": when(
            is_revisit, build_record_id("original.page_id", "original.uri")
        ),
        "WARC-Refers-To-Target-URI": when(is_revisit, col("original.uri")),
        "WARC-Refers-To-Date": when(is_revisit, date),
        "Page-ID": col("page_id"),
        "Refers-To-Page-ID": when(is_revisit, col("original.page_id")),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": F.length(block[0]) + F.length(block[1]),
    }
    return concat(format_header("WARC/1.1", warc_fields), *block, lit(b"\r\n\r\n"))


def _build_dictionary(records: DataFrame) -> bytes:
    """Train a Zstandard dictionary on a bounded sample of records. Affects only compressed size."""
    sample_key = deterministic_uniform("page_id", SEED)
    oversampled = records.where(sample_key * records.count() < 1.2 * SAMPLE_RECORDS)
    head_and_tail = (
        substring("record", start, SAMPLE_EDGE_BYTES)
        for start in (1, -SAMPLE_EDGE_BYTES)
    )
    truncated = when(F.length("record") > 2 * SAMPLE_EDGE_BYTES, concat(*head_and_tail))
    candidates = oversampled.select(
        sample_key.alias("draw"), coalesce(truncated, "record").alias("sample")
    )
    samples = (
        candidates.orderBy("draw", "sample")
        .limit(SAMPLE_RECORDS)
        .toArrow()["sample"]
        .to_pylist()
    )
    # Training fails with too few samples, so repeat them for very small tables.
    samples = (samples or [REVISIT_PROFILE.encode()]) * (1 + 32 // max(len(samples), 1))
    size = min(DICTIONARY_BYTES, max(1024, sum(map(len, set(samples))) // 20))
    return zstandard.train_dictionary(size, samples, k=200, d=8).as_bytes()


def _write_and_publish(
    records: DataFrame, folder: str, dictionary: bytes, level: int
) -> DataFrame:
    spark = records.sparkSession
    staging_dir = f".drafts-{uuid.uuid4().hex}"
    hadoop_fs, staging_path = resolve_hadoop_path(spark, f"{folder}/{staging_dir}")
    target = hadoop_fs.makeQualified(staging_path.getParent()).toUri().toASCIIString()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        name = f"part-{task.partitionId():05d}-{task.taskAttemptId()}{SUFFIX}"
        if (first := next(batches, None)) is not None:
            staged_archive = f"{target}/{staging_dir}/{name}"
            archive = f"{target}/{name}"
            for index_batch in _write_archive(
                chain([first], batches), staged_archive, dictionary, level
            ):
                yield index_batch.add_column(
                    1, "archive", pa.repeat(archive, len(index_batch))
                )

    def publish(row: Row) -> None:
        file_system, path = _resolve_filesystem(row.archive)
        if not file_system.get_file_info(
            path
        ).is_file:  # An earlier attempt may have moved it.
            parent, _, name = path.rpartition("/")
            file_system.move(f"{parent}/{staging_dir}/{name}", path)

    hadoop_fs.mkdirs(staging_path)
    try:
        schema = "page_id long, archive string, offset long, length long"
        index = materialize(records.mapInArrow(write_partition, schema))
        index.select("archive").distinct().repartition(
            shuffle_partitions(spark)
        ).foreach(publish)
        return index
    finally:
        hadoop_fs.delete(staging_path, True)


def _write_archive(
    batches: Iterator[pa.RecordBatch], archive: str, dictionary: bytes, level: int
) -> Iterator[pa.RecordBatch]:
    """Write the records and yield the ``page_id``, ``offset`` and ``length`` of their frames."""
    file_system, path = _resolve_filesystem(archive)
    zstd_dict = zstandard.ZstdCompressionDict(dictionary)
    compressor = zstandard.ZstdCompressor(level, zstd_dict, write_checksum=True)
    compressed_dict = zstandard.ZstdCompressor(level, write_checksum=True).compress(
        dictionary
    )
    with file_system.open_output_stream(path, compression=None) as file:
        bytes_written = file.write(
            DICTIONARY_MAGIC + struct.pack("<I", len(compressed_dict)) + compressed_dict
        )
        for batch in batches:
            frames = [
                compressor.compress(record.as_buffer()) for record in batch["record"]
            ]
            lengths = np.array(list(map(len, frames)), np.int64)
            offsets = bytes_written + np.cumsum(lengths) - lengths
            bytes_written += file.write(b"".join(frames))
            columns = batch["page_id"], offsets, lengths
            yield pa.record_batch(list(columns), ["page_id", "offset", "length"])


def _create_decompressor(file: pa.NativeFile) -> zstandard.ZstdDecompressor:
    """Load the archive's dictionary, if any, leaving the file positioned at the first record."""
    if file.read(4) != DICTIONARY_MAGIC:
        file.seek(0)
        return zstandard.ZstdDecompressor()
    dict_bytes = file.read(*struct.unpack("<I", file.read(4)))
    if dict_bytes.startswith(FRAME_MAGIC):
        dict_bytes = zstandard.decompress(dict_bytes)
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dict_bytes))


def _read_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def to_batch(records: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch(
            list(zip(*records, strict=True)), ["header", "http", "body"]
        )

    pending, pending_bytes = [], 0
    for archive in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
        for record in _iter_records(archive):
            pending.append(record)
            pending_bytes += sum(map(len, record))
            if pending_bytes >= BATCH_BYTES:
                yield to_batch(pending)
                pending, pending_bytes = [], 0
    if pending:
        yield to_batch(pending)


def _iter_records(archive: str) -> Iterator[tuple[str, str, bytes]]:
    """Yield the WARC header, HTTP header and body of each record in an archive."""
    file_system, path = _resolve_filesystem(archive)
    with file_system.open_input_file(path) as file:
        decompressor, buffer = _create_decompressor(file), b""
        while buffer := buffer or file.read(io.DEFAULT_BUFFER_SIZE):
            decoder = decompressor.decompressobj()
            parts = [decoder.decompress(buffer)]
            while not decoder.eof and (chunk := file.read(io.DEFAULT_BUFFER_SIZE)):
                parts.append(decoder.decompress(chunk))
            record, buffer = b"".join(parts), decoder.unused_data
            if not (
                decoder.eof
                and record.startswith(b"WARC/")
                and record.endswith(b"\r\n\r\n")
            ):
                raise InputError(f"A frame of {archive} is not one whole WARC record")
            warc_header, _, block = record[:-4].partition(b"\r\n\r\n")
            http_header, _, body = block.partition(b"\r\n\r\n")
            yield warc_header.decode(errors="replace"), http_header.decode(
                errors="replace"
            ), body
