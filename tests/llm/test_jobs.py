"""Tests for the corpus jobs and pipeline, using the sample tables."""

import os
import zlib
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests import brute_force
from tests.helpers import assert_same_rows, to_sorted_rows, run_sql
from tests.llm.corpus import EDGE_CASE_TEXTS, TextGenerator, documents
from twinprint.llm import jobs, jobs_sql
from twinprint.llm.__main__ import main
from twinprint.sources.files import exists
from twinprint.sources.scratch import materialize


@pytest.fixture(scope="module")
def tables(samples) -> str:
    return str(samples / "sf0.01")


@pytest.mark.parametrize(
    ("job", "label", "folds", "remainder"),
    [
        (jobs.quality_predictions, "quality", 3, 1),
        (jobs.toxicity_predictions, "toxic", 5, 0),
    ],
)
def test_classifiers_stay_accurate_when_held_out_labels_are_flipped(
    spark, tables, tmp_path, job, label, folds, remainder
):
    def is_held_out(doc_id: int) -> bool:
        return zlib.crc32(str(doc_id).encode()) % folds == remainder

    targets = {row["doc_id"]: row[label] for row in brute_force.read(tables, "labels")}
    flipped = [
        {"doc_id": n, label: value ^ is_held_out(n)} for n, value in targets.items()
    ]
    pq.write_table(pa.Table.from_pylist(flipped), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{tables}/documents.parquet")
    rows = to_sorted_rows(job(spark, str(tmp_path)))
    assert [row[:2] for row in rows] == [(n, is_held_out(n)) for n in range(1000)]
    assert all(pred == (score >= 0.5) for *_, score, pred in rows)
    correct = [
        pred == targets[n] for n, held_out, _, pred in rows if held_out and n in targets
    ]
    assert sum(correct) >= 0.95 * len(correct)


def test_archive_pages_matches_reference_sql(spark, tables):
    result = jobs.archive_pages(spark, tables)
    expected = run_sql(jobs_sql.ARCHIVE_PAGES, tables)
    assert result.columns == expected.column_names
    assert_same_rows(result, expected)


def test_shard_manifest_covers_every_document(spark, tables):
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in brute_force.read(tables, "documents")
    }
    expected = [
        (n, len(text) + 1, zlib.crc32(text), "rows", None) for n, text in texts.items()
    ]
    assert_same_rows(
        jobs.shard_manifest(spark, tables).drop("shard", "slot", "source"), expected
    )


def test_written_shards_match_manifest(spark, tables, output_dir):
    counts = jobs.sharded_corpus(spark, tables, output_dir, shards=3)
    manifest = jobs.shard_manifest(spark, tables, shards=3).collect()
    stored = pq.read_table(f"{output_dir}/shards").to_pylist()
    actual = [
        (row["shard"], row["slot"], zlib.crc32(row["text"].encode())) for row in stored
    ]
    assert actual == sorted((row.shard, row.slot, row.text_crc32) for row in manifest)
    expected_counts = Counter((row.shard, row.source) for row in manifest)
    assert_same_rows(counts, [(*key, count) for key, count in expected_counts.items()])


def test_cli_writes_sequences_matching_manifest(spark, tables, output_dir, capsys):
    assert main(["list"]) == 0
    assert "training_sequences              Assemble" in capsys.readouterr().out
    options = ["--set", "capacity=512", "--result", output_dir]
    assert main(["job", "training_sequences", tables, *options]) == 0
    sequences = {
        row["sequence_id"]: row["ids"] for row in pq.read_table(output_dir).to_pylist()
    }
    chunks = jobs.packing_manifest(spark, tables, 512).collect()
    assert sequences.keys() == {chunk.sequence_id for chunk in chunks}
    for chunk in chunks:
        ids = sequences[chunk.sequence_id][4 * chunk.offset :][: 4 * chunk.length]
        assert zlib.crc32(ids) == chunk.ids_crc32


def test_each_stage_removes_exactly_the_expected_rows(spark, tmp_path):
    generator = TextGenerator(1)
    item = generator.prose(25)
    texts = {n: generator.prose(100 + n) for n in range(120)} | dict(
        enumerate(EDGE_CASE_TEXTS, 120)
    )
    junk = {200 + n: "### ".join(generator.draw(80 + n)) for n in range(40)}
    # The inserted words are placeholders for insults.
    toxic = {
        300 + n: generator.prose(100 + n, "grub", "snarf", "grub") for n in range(40)
    }
    duplicates = {400: texts[0], 401: generator.edit(texts[119], 2)}
    leaks = {500: f"{generator.prose(90)} {generator.edit(item, 2)}"}
    label_rows = [
        {"doc_id": n, "quality": int(n not in junk), "toxic": int(n in toxic)}
        for n in texts | junk | toxic
    ]
    pq.write_table(pa.Table.from_pylist(label_rows), tmp_path / "labels.parquet")
    pq.write_table(
        pa.table({"item_id": [0], "text": [item]}), tmp_path / "benchmark.parquet"
    )

    remaining = texts | junk | toxic | duplicates | leaks | {None: generator.prose(150)}
    docs = input_df = documents(spark, [*remaining.items(), (7, texts[7])])
    *filters, (_, pack) = corpus_pipeline.STAGES
    for (_, stage), removed in zip(
        filters, (junk, toxic, duplicates, leaks), strict=True
    ):
        docs = materialize(stage(spark, docs, str(tmp_path)))
        stage_output = dict(docs["doc_id", "text"].collect())
        assert docs.dtypes == input_df.dtypes
        assert stage_output.items() <= remaining.items()
        # The quality model may either keep or drop the edge-case texts.
        ignored_ids = range(120, 200) if removed is junk else ()
        assert (remaining.keys() - stage_output.keys()).difference(
            ignored_ids
        ) == removed.keys()
        remaining = stage_output

    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER_FILE)
    )
    expected = []
    for doc_id, text in remaining.items():
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for start in range(0, len(ids), 2048):
            chunk = b"".join(
                token.to_bytes(4, "little") for token in ids[start : start + 2048]
            )
            expected.append(
                (doc_id, start, len(chunk) // 4, zlib.crc32(chunk), len(ids))
            )
    assert_same_rows(
        pack(spark, docs, str(tmp_path)).drop("sequence_id", "offset"), expected
    )


def test_pipeline_handles_empty_corpus(spark, tables, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        pq.write_table(
            pq.read_table(f"{tables}/{name}.parquet")[:0], tmp_path / f"{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_pipeline_resumes_from_checkpoint_unless_input_changed(
    spark, tmp_path, output_dir, monkeypatch
):
    for name in corpus_pipeline.INPUT_TABLES:
        pq.write_table(pa.table({"doc_id": [1, 2, 3]}), tmp_path / f"{name}.parquet")
    scratch_files = []

    def first_stage(spark, docs, data_dir):
        materialized_df = materialize(docs)
        scratch_files.append(materialized_df.inputFiles()[0])
        return materialized_df.where("doc_id > 1")

    def run_pipeline(condition: str) -> list[tuple]:
        stages = [
            ("first", first_stage),
            ("second", lambda spark, docs, _: docs.where(condition)),
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        return to_sorted_rows(corpus_pipeline.run(spark, str(tmp_path), output_dir))

    with pytest.raises(Exception, match="midway"):
        run_pipeline("if(doc_id < 3, true, raise_error('midway'))")
    assert run_pipeline("doc_id < 3") == [(2,)]
    assert len(scratch_files) == 1
    pq.write_table(pa.table({"doc_id": [7]}), tmp_path / "labels.parquet")
    assert run_pipeline("doc_id < 3") == [(2,)]
    assert [exists(spark, path) for path in scratch_files] == [False, False]
