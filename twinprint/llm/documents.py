"""DataFrame transformations shared by the corpus operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    broadcast,
    coalesce,
    col,
    crc32,
    expr,
    floor,
    monotonically_increasing_id,
    row_number,
    struct,
    when,
    xxhash64,
)

from twinprint.functions.keys import deterministic_uniform
from twinprint.session import shuffle_partitions
from twinprint.sources.scratch import lookup_table, materialize

# Number of ranges per shuffle task that each group is split into for ranking.
RANGES_PER_TASK = 4


def in_fold(n_folds: int, fold: int, key: str = "doc_id") -> Column:
    """Check whether CRC-32 of the key string modulo ``n_folds`` is ``fold``. False for null keys."""
    checksum = crc32(col(key).cast("string").cast("binary"))
    return (checksum % n_folds).eqNullSafe(fold)


def nest_row(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Return ``(row, *columns)``, nesting the input in a ``row`` struct to avoid name collisions."""
    return docs.select(struct("*").alias("row"), *columns)


def unnest_row(df: DataFrame, *added_cols: str) -> DataFrame:
    """Flatten the ``nest_row`` struct and append ``added_cols``, replacing same-named columns."""
    names = (
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in added_cols
    )
    return df.select(*(col("row")[name].alias(name) for name in names), *added_cols)


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Keep the row whose text sorts first for each ``doc_id``, and all rows with a null id.

    Only the ids and the rows with duplicate ids are shuffled.
    """
    counts = docs.groupBy("doc_id").count().where("count > 1 AND doc_id IS NOT NULL")
    duplicate_ids = lookup_table(counts.select("doc_id"))
    if duplicate_ids is None:
        return docs
    nested = nest_row(docs, "doc_id", "text")
    row_num = row_number().over(
        Window.partitionBy("doc_id").orderBy(asc_nulls_last("text"))
    )
    duplicates = nested.join(duplicate_ids, "doc_id", "left_semi").withColumn(
        "place", row_num
    )
    deduplicated = duplicates.where("place = 1").drop("place")
    return unnest_row(
        nested.join(duplicate_ids, "doc_id", "left_anti").unionByName(deduplicated)
    )


def training_sample(
    docs: DataFrame, labels: DataFrame, max_rows: int, seed: int
) -> DataFrame:
    """Sample up to ``max_rows`` labelled documents by id hash, as ``(doc_id, label, text)``.

    ``labels`` has ``doc_id`` and ``label``; values other than 0 and 1 are ignored. Identical texts
    are deduplicated so copies cannot dominate the sample, and dropped if their labels conflict.
    """
    valid_labels = (
        labels.select("doc_id", col("label").cast("int"))
        .where("label IN (0, 1)")
        .distinct()
    )
    texts = docs.select("doc_id", "text", xxhash64("text").alias("digest"))
    agg_exprs = F.min("doc_id").alias("doc_id"), avg("label").alias("label")
    deduplicated = (
        texts.drop("text")
        .join(valid_labels, "doc_id")
        .groupBy("digest")
        .agg(*agg_exprs)
    )
    consistent = materialize(deduplicated.where("label IN (0, 1)"))
    sample_key = deterministic_uniform("doc_id", seed)
    candidates = consistent.where(sample_key * consistent.count() < 2 * max_rows + 100)
    selected = broadcast(
        materialize(candidates.orderBy(sample_key, "doc_id", "digest").limit(max_rows))
    )
    sample = deduplicate_by_doc_id(texts).join(selected, ["doc_id", "digest"])
    return sample.select("doc_id", col("label").cast("int"), "text")


def with_shuffled_rank(
    df: DataFrame, group_cols: Sequence[str], key: str, seed: int
) -> DataFrame:
    """Apply ``with_rank``, ordering rows by a seeded hash of the ``key`` column.

    Rows with the same key within a group are first numbered range by range, and each duplicate is
    rehashed with its number. Any number of duplicates is therefore spread like other rows, and
    partitioning only affects how their ranks are assigned among them.
    """
    hashed = df.withColumn("draw", deterministic_uniform(key, seed))
    tie_cols = [*group_cols, "draw"]
    if not hashed.groupBy(tie_cols).count().where("count > 1").isEmpty():
        tiebreaker = deterministic_uniform(monotonically_increasing_id(), seed)
        ranked = with_rank(
            materialize(hashed.withColumn("ticket", tiebreaker)), tie_cols, "ticket"
        )
        rehashed = when(
            col("rank") > 0, deterministic_uniform(struct("draw", "rank"), seed)
        )
        hashed = materialize(
            ranked.withColumn("draw", coalesce(rehashed, "draw"))[hashed.columns]
        )
    return with_rank(hashed, group_cols, "draw", [key]).drop("draw")


def with_rank(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    tiebreakers: Sequence[str] = (),
) -> DataFrame:
    """Add each row's zero-based ``rank`` within its group, and the group size as ``peers``.

    Rows are ordered by ``order_col``, which should be uniform over [0, 1), then by ``tiebreakers``.
    Each range of values is ranked separately and offset by the row count of the preceding ranges,
    so no task has to process a whole group. The ``group_cols`` must not contain nulls.
    """
    range_count = RANGES_PER_TASK * shuffle_partitions(df.sparkSession)
    df = df.withColumn("range", floor(col(order_col) * range_count))
    keys = [*group_cols, "range"]
    group_window = Window.partitionBy(*group_cols)
    offsets = df.groupBy(keys).count()
    offsets = offsets.select(
        *keys,
        (F.sum("count").over(group_window.orderBy("range")) - col("count")).alias(
            "before"
        ),
        F.sum("count").over(group_window).alias("peers"),
    )
    row_num = row_number().over(
        Window.partitionBy(keys).orderBy(order_col, *tiebreakers)
    )
    ranked = df.withColumn("rank", row_num).join(offsets, keys)
    return ranked.withColumn("rank", expr("before + rank - 1")).drop("range", "before")
