"""Stratified sharding: shuffle a corpus into shards that preserve its source mix. Spark SQL only."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, struct, xxhash64

from twinprint.errors import InputError
from twinprint.functions.keys import deterministic_uniform
from twinprint.llm.documents import nest_row, unnest_row, with_rank, with_shuffled_rank
from twinprint.settings import SEED
from twinprint.sources.scratch import materialize


def interleave_shards(
    df: DataFrame,
    n_shards: int,
    stratify_by: str = "source",
    keys: Sequence[str] = ("doc_id",),
    seed: int = SEED,
) -> DataFrame:
    """Add each row's zero-based ``shard`` and its ``slot``, numbered consecutively from 0 per shard.

    Each source's rows are shuffled by a seeded hash of their ``keys``, and row r of n gets the
    fractional rank (r + phase) / n. Sorting by this rank interleaves the sources proportionally, and
    the sorted rows are split into shards whose sizes differ by at most one. Every shard, and every
    slot range within it, therefore matches the source mix. The phase is a random offset per source;
    without it, all small sources would cluster in the middle shards.

    A null source is its own stratum. Rows with duplicate or null keys are distributed across shards
    like any others, with ties broken arbitrarily. Otherwise the result does not depend on row order
    or partitioning. Empty input gives an empty result.
    """
    if n_shards < 1:
        raise InputError(f"The number of shards must be positive, not {n_shards}")
    keyed = nest_row(
        df, xxhash64(stratify_by).alias("stratum"), struct(*keys).alias("key")
    )
    fractional_rank = (col("rank") + deterministic_uniform("stratum", seed)) / col(
        "peers"
    )
    shuffled = with_shuffled_rank(keyed, ["stratum"], "key", seed)
    ranked = materialize(
        shuffled.select("row", "stratum", fractional_rank.alias("fraction"))
    )
    ordered = with_rank(ranked, [], "fraction", ["stratum"])
    sharded = ordered.withColumn("shard", expr(f"int(rank * {n_shards} DIV peers)"))
    slot = expr(f"rank - (shard * peers + {n_shards - 1}) DIV {n_shards}")
    return unnest_row(sharded.withColumn("slot", slot), "shard", "slot")


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write one Parquet partition ``shard=<n>`` per shard, with slots sorted in file name order."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(output_dir)
