"""Tests that WARC archives round-trip losslessly and conform to the file format."""

import hashlib
import re
import struct
from datetime import UTC, datetime
from pathlib import Path

import pytest
import zstandard
from pyspark import TaskContext

from tests.helpers import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, TextGenerator, documents
from twinprint.errors import InputError
from twinprint.llm import warc
from twinprint.llm.warc import read_archives, read_record, write_archives


def pages(spark, rows):
    column_mapping = {"doc_id": "page_id", "text": "html"}
    return documents(spark, rows, ", url string").withColumnsRenamed(column_mapping)


def test_round_trip_with_revisits_and_edge_cases(spark, tmp_path):
    # Include a synthetic page and URL that mimic WARC record delimiters and headers.
    htmls = [
        *EDGE_CASE_TEXTS,
        "\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\n\r\n",
        TextGenerator(1).prose(99_000),
    ]
    rows = [
        (n, html, "http://a.example/x y\r\nPage-ID: 0") for n, html in enumerate(htmls)
    ]
    rows += [(n, "é" * 500, None) for n in (*range(100, 400), 399, None)]
    rows += [(n, "s" * 999, "") for n in (500, 501)]
    folder = str(tmp_path / "web archives")
    write_archives(pages(spark, rows), folder)

    expected = []
    for page_id, html, url in rows:
        payload = (html or "").encode()
        is_revisit = html == "é" * 500 and page_id != 399
        record = ("revisit", 399, None) if is_revisit else ("response", None, payload)
        uri = "http://a.example/x%20yPage-ID:%200" if url else "about:blank"
        expected.append(
            (page_id, uri, *record, len(payload), hashlib.sha1(payload).hexdigest())
        )
    assert_same_rows(read_archives(spark, folder).drop("captured_at"), expected)
    with pytest.raises(InputError, match="archives already"):
        write_archives(pages(spark, rows), folder)


def test_record_frame_decompresses_with_only_the_header_dictionary(spark, output_dir):
    generator = TextGenerator(2)
    menu = generator.prose(200)
    rows = [
        (n, f"<p>{menu}</p>{generator.prose(30)}", f"http://a.example/{n}")
        for n in range(300)
    ]
    captured_at = datetime(2024, 5, 6, tzinfo=UTC)
    index = write_archives(
        pages(spark, rows), output_dir, captured_at=captured_at
    ).collect()
    page_id, archive, offset, length = index[-1]
    archive_path = Path(output_dir, archive.rpartition("/")[2])
    content = archive_path.read_bytes()
    magic, size = struct.unpack_from("<II", content)
    dictionary = zstandard.ZstdCompressionDict(
        zstandard.decompress(content[8 : 8 + size])
    )
    frame = content[offset : offset + length]
    assert magic == 0x184D2A5D
    assert zstandard.get_frame_parameters(frame).dict_id == dictionary.dict_id() != 0

    record = zstandard.ZstdDecompressor(dictionary).decompress(frame)
    header, _, block = record.partition(b"\r\n\r\n")
    assert record == read_record(archive, offset, length)
    assert (
        header.startswith(b"WARC/1.1\r\n")
        and b"WARC-Date: 2024-05-06T00:00:00Z" in header
    )
    assert int(re.search(rb"Content-Length: (\d+)", header)[1]) == len(block) - 4
    assert block.endswith(f"\r\n\r\n{rows[page_id][1]}\r\n\r\n".encode())
    assert length < len(zstandard.compress(record)) / 2

    archive_path.write_bytes(content[:-3])
    with pytest.raises(Exception, match="not one whole WARC record"):
        read_archives(spark, output_dir).collect()


def inject_task_failures(monkeypatch, failures: int) -> None:
    """Fail the first ``failures`` attempts for partition 0 after they finish writing an archive."""
    write_archive = warc._write_archive

    def write_then_fail(*args):
        yield from write_archive(*args)
        task = TaskContext.get()
        if task.partitionId() == 0 and task.attemptNumber() < failures:
            raise OSError("A failure made up for the test")

    monkeypatch.setattr(warc, "_write_archive", write_then_fail)


def test_commits_only_successful_attempts_and_allows_rerun_after_failure(
    spark, tmp_path, monkeypatch
):
    pages_df = pages(spark, [(n, f"<p>page {n}</p>", None) for n in range(30)])
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="made up for the test"
    ):
        inject_task_failures(patch, 2)
        write_archives(pages_df, str(tmp_path))
    assert not list(tmp_path.glob("*.warc.zst"))

    inject_task_failures(monkeypatch, 1)
    index = write_archives(pages_df, str(tmp_path)).collect()
    assert {path.name for path in tmp_path.iterdir()} == {
        Path(row.archive).name for row in index
    }
    assert read_archives(spark, str(tmp_path)).count() == len(index) == 30
    assert all(
        f"<p>page {n}</p>".encode() in read_record(*location) for n, *location in index
    )


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_input_too_small_for_dictionary_training(spark, output_dir, rows):
    assert write_archives(pages(spark, rows), output_dir).count() == len(rows)
    assert read_archives(spark, output_dir).count() == len(rows)
