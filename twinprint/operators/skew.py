"""Salted lookup joins for skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from twinprint.session import shuffle_partitions

# Target rows per salt value. A key's salt count is capped at the number of shuffle partitions.
ROWS_PER_SALT = 128

# Only the most frequent keys are salted. Any other key holds at most 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 2_000


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    salt_by: Column | str,
    how: str = "inner",
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Compute ``df.join(lookup, on, how)``, salting hot keys to spread their rows across tasks.

    ``lookup`` must have few rows per key, since its hot-key rows are replicated for every salt.

    Args:
        salt_by: column hashed to derive the salt; it should vary among the rows of one key.
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        sizes: optional precomputed ``(*on, count)``, with one row per key of ``df``.
    """
    on = [on] if isinstance(on, str) else list(on)
    key_hash = xxhash64(*on)
    if sizes is None:
        key_counts = df.groupBy(key_hash.alias("hot_key")).count()
    else:
        key_counts = sizes.select(key_hash.alias("hot_key"), "count")
    max_salts = lit(shuffle_partitions(df.sparkSession))
    hot_keys = broadcast(
        key_counts.where(col("count") > ROWS_PER_SALT)
        .orderBy(desc("count"), "hot_key")
        .limit(MAX_HOT_KEYS)
        .groupBy("hot_key")
        .agg(least(ceil(F.max("count") / ROWS_PER_SALT), max_salts).alias("hot_parts"))
    )
    salt_count = coalesce("hot_parts", lit(1))

    def add_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        joined = side_df.join(hot_keys, key_hash == col("hot_key"), "left")
        return joined.withColumn("hot_part", salt).drop("hot_key", "hot_parts")

    salted_df = add_salt(df, pmod(xxhash64(salt_by), salt_count))
    salted_lookup = add_salt(
        lookup, explode(sequence(lit(0).cast("long"), salt_count - 1))
    )
    return salted_df.join(salted_lookup, [*on, "hot_part"], how).drop("hot_part")
