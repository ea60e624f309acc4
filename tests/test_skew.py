"""Tests for data skew: a hot fingerprint implies billions of pairs that must not be generated."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.helpers import make_collection, to_sorted_rows
from twinprint.operators import labels, scaffolds
from twinprint.operators.collection import Collection
from twinprint.operators.families import cluster_molecules
from twinprint.operators.neighbors import nearest_replicas
from twinprint.operators.pairs import count_pairs, molecule_pairs, top_pairs
from twinprint.operators.search import link_sets
from twinprint.operators.skew import salted_join

COPIES = 100_000
PAIRS = math.comb(COPIES, 2)


@pytest.fixture(scope="module")
def three_groups(spark) -> Collection:
    molecules_df = spark.range(3 * COPIES).selectExpr(
        "id",
        "array(int(id % 3)) AS bits",
        "int(id % 2) AS sa_label",
        "double(1 + id % 2) AS sa_score",
        "'c1ccccc1' AS scaffold",
    )
    return Collection(molecules_df)


def test_counts_and_rankings(three_groups):
    links_df = link_sets(three_groups, 0.8)
    assert count_pairs(links_df, [0.8]) == {0.8: 3 * PAIRS}
    assert to_sorted_rows(top_pairs(links_df, three_groups, 2)) == [
        (0, 3, 1.0, 1),
        (0, 6, 1.0, 2),
    ]
    nearest_df = nearest_replicas(three_groups, links_df).where("id IN (0, 3000)")
    assert to_sorted_rows(nearest_df) == [
        (0, COPIES - 1, 3, 1.0),
        (3000, COPIES - 1, 0, 1.0),
    ]


def test_clusters(three_groups):
    sizes_df = (
        cluster_molecules(three_groups, 0.8)
        .groupBy("cluster_id", "cluster_size")
        .count()
    )
    assert to_sorted_rows(sizes_df) == [(min_id, COPIES, COPIES) for min_id in range(3)]


def test_label_and_scaffold_reports(three_groups):
    mixed_label_pairs = (COPIES // 2) ** 2
    report = labels.agreement(three_groups, [0.8]).first()
    assert report.agreeing_pairs == 3 * (PAIRS - mixed_label_pairs)
    assert report.mean_score_gap == pytest.approx(mixed_label_pairs / PAIRS)
    assert (
        scaffolds.replica_summary(three_groups, 0.8).first().pairs_within == 3 * PAIRS
    )


def test_pair_expansion_for_one_group_is_spread_across_partitions(spark):
    duplicates = make_collection(spark, dict.fromkeys(range(3000), [1]))
    pairs_df = molecule_pairs(link_sets(duplicates, 0.8), duplicates.members)
    partition_sizes = [
        n for _, n in pairs_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == math.comb(3000, 2)
    assert max(partition_sizes) < sum(partition_sizes) / 2


def test_search_plan_uses_equi_joins(three_groups, capsys):
    molecule_pairs(link_sets(three_groups, 0.8), three_groups.members).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin [key_a" in plan
    assert not any(
        operator in plan for operator in ("Cartesian", "NestedLoop", "BatchEvalPython")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_spreads_hot_key_without_aqe_or_auto_broadcast(spark, how):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.shuffle.partitions", 16)
    skewed_df = session.range(9000).selectExpr(
        "if(id % 3 = 0, 0, nullif(id % 500, 1)) AS key", "id"
    )
    lookup_df = session.range(0, 500, 2).selectExpr("id AS key", "-id AS value")
    joined_df = salted_join(skewed_df, lookup_df, "key", "id", how)
    rows = joined_df.select("*", spark_partition_id()).collect()
    assert to_sorted_rows(row[:-1] for row in rows) == to_sorted_rows(
        skewed_df.join(lookup_df, "key", how)
    )
    assert (
        max(Counter(row[-1] for row in rows if row.key == 0).values(), default=0) < 1000
    )
