"""Tests that shards are evenly sized and each preserves the source distribution."""

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from tests.helpers import to_sorted_rows
from tests.llm.corpus import documents, uses_python_udf
from twinprint.llm.sharding import interleave_shards, write_shards

SIZES = {"hot": 700, "warm": 250, None: 50, "cold": 3}


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(n, None, source) for n, source in enumerate(Counter(SIZES).elements())]
    return documents(spark, rows, ", source string").withColumn("Shard", lit("mine"))


def test_shards_and_their_prefixes_preserve_source_distribution(
    docs, capsys, output_dir
):
    sharded_df = interleave_shards(docs, 7)
    assert sharded_df.columns == [*docs.columns[:-1], "shard", "slot"]
    assert not uses_python_udf(sharded_df, capsys)
    write_shards(sharded_df, output_dir)
    shards = [
        pq.read_table(folder).to_pydict() for folder in Path(output_dir).glob("shard=*")
    ]
    assert sorted(doc_id for shard in shards for doc_id in shard["doc_id"]) == list(
        range(1003)
    )
    for shard in shards:
        assert shard["slot"] in (list(range(143)), list(range(144)))
        for sources in (shard["source"], shard["source"][:40]):
            assert all(
                abs(sources.count(s) - n * len(sources) / 1003) < 2
                for s, n in SIZES.items()
            )


def test_shard_assignment_depends_on_seed_not_partitioning(docs):
    def assign(df, seed):
        return to_sorted_rows(
            interleave_shards(df, 7, seed=seed)["doc_id", "shard", "slot"]
        )

    assert (
        assign(docs.repartition(5, "source"), 1) == assign(docs, 1) != assign(docs, 2)
    )


@pytest.mark.parametrize("hot_id", ["0", "NULL"])
def test_hot_key_is_spread_across_shards(spark, hot_id):
    df = spark.range(3000).selectExpr(
        f"if(id % 3 = 0, {hot_id}, id) AS doc_id", "'a' AS source"
    )
    assignments = to_sorted_rows(interleave_shards(df, 10)["shard", "slot", "doc_id"])
    assert [row[:2] for row in assignments] == [divmod(n, 300) for n in range(3000)]
    hot_key_counts = Counter(shard for shard, _, doc_id in assignments if not doc_id)
    assert all(70 < hot_key_counts[shard] < 130 for shard in range(10))
    assert (
        to_sorted_rows(
            interleave_shards(df.repartition(7), 10)["shard", "slot", "doc_id"]
        )
        == assignments
    )


@pytest.mark.parametrize("rows", [[], [(None, None, None)] * 3 + [(1, "", "a")] * 2])
def test_fewer_rows_than_shards(spark, rows):
    small_df = documents(spark, rows, ", source string")
    assignments = to_sorted_rows(interleave_shards(small_df, 16)["shard", "slot"])
    assert len(set(assignments)) == len(rows)
    assert all(0 <= shard < 16 and slot == 0 for shard, slot in assignments)
