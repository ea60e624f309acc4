"""Streaming sink tables with exactly-once semantics for each micro-batch."""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, unix_date

from twinprint.sources import files
from twinprint.sources.store import Store, Table
from twinprint.sources.tables import create_report_df

# Compaction factor: the number of batches per segment, and of segments per next-level segment.
BATCHES_PER_SEGMENT = 32

# An upsert table writes a full snapshot whenever the batch ID is a multiple of this interval.
BATCHES_PER_SNAPSHOT = 32


class AppendTable:
    """Append table with idempotent batch writes. Replaying a batch overwrites its previous output.

    Batches are also compacted into tiered segments, so the number of directories read grows
    logarithmically with the batch count. Set ``per_segment=None`` to disable compaction.
    """

    def __init__(
        self, store: Store, schema: str, per_segment: int | None = BATCHES_PER_SEGMENT
    ):
        self._store = store
        self._schema = schema
        self._per_segment = per_segment

    def write(self, df: DataFrame, batch_id: int) -> None:
        end = batch_id + 1
        self._table(end, 1).publish(df)
        for size in list(self._sizes_ending_at(end))[1:]:
            segment_df = self._load(self._folders(end - size, end, longest=size - 1))
            self._table(end, size).publish(segment_df.hint("rebalance"))

    def has(self, batch_id: int) -> bool:
        return self._table(batch_id + 1, 1).is_finished()

    def next_batch(self) -> int:
        """Return the highest started batch ID plus one, or 0 if no batch has started."""
        batch_paths = files.find(self._store.spark, f"{self._store.path}/batch_*")
        return int(batch_paths[-1].rpartition("_")[2]) + 1 if batch_paths else 0

    def read(self, before: int | None = None, since: int = 0) -> DataFrame:
        """Read the batches from ``since`` (inclusive) to ``before`` (exclusive)."""
        end = self.next_batch() if before is None else before
        return self._load(self._folders(since, end, longest=end))

    def _table(self, end: int, size: int) -> Table:
        prefix = "batch" if size == 1 else f"segment_of_{size}"
        return self._store.table(f"{prefix}_{end - size:010d}")

    def _sizes_ending_at(self, end: int) -> Iterator[int]:
        yield (size := 1)
        while self._per_segment and end % (size := size * self._per_segment) == 0:
            yield size

    def _folders(self, since: int, end: int, longest: int) -> list[str]:
        """Return the fewest committed directories that cover a range of batches."""
        paths = []
        while end > since:
            valid_sizes = [
                n for n in self._sizes_ending_at(end) if n <= min(end - since, longest)
            ]
            candidates = (
                (size, self._table(end, size).current())
                for size in reversed(valid_sizes)
            )
            size, path = next(
                (candidate for candidate in candidates if candidate[1]), (1, None)
            )
            paths += [path] if path else []
            end -= size
        return paths

    def _load(self, paths: Sequence[str]) -> DataFrame:
        return _read_folders(self._store, paths, self._schema)


class DayTable:
    """Table with a unique key, partitioned by ``day`` so reads scan only the requested partitions.

    Replaying a batch appends duplicate rows, which are deduplicated on read.
    """

    def __init__(self, store: Store, schema: str, key: str):
        self._store = store
        self._schema = schema
        self._key = key

    def write(self, df: DataFrame, batch_id: int) -> None:
        output_df = df.withColumns(
            {"batch": lit(batch_id).cast("long"), "day_no": unix_date("day")}
        )
        writer = output_df.hint("rebalance", "day_no").write.partitionBy("day_no")
        writer.mode("append").parquet(self._store.path)

    def read(self, days_df: DataFrame, before: int) -> DataFrame:
        """Read rows whose ``day`` appears in ``days_df``, from batches earlier than ``before``."""
        epoch_days = days_df.select(unix_date("day")).distinct().collect()
        partition_paths = (
            f"{self._store.path}/day_no={epoch_day}" for (epoch_day,) in epoch_days
        )
        existing_paths = [
            path for path in partition_paths if files.exists(self._store.spark, path)
        ]
        df = _read_folders(self._store, existing_paths, f"{self._schema}, batch bigint")
        return df.where(col("batch") < before).drop("batch").dropDuplicates([self._key])


class UpsertTable:
    """Merge-on-read table. Batches write only changed rows, and reads return the latest row per key.

    Periodic snapshots bound the number of batches that a reader has to merge.
    """

    def __init__(
        self,
        store: Store,
        schema: str,
        key: Sequence[str],
        snapshot_every: int = BATCHES_PER_SNAPSHOT,
    ):
        self._log = AppendTable(store, f"batch bigint, {schema}", per_segment=None)
        self._key = list(key)
        self._snapshot_every = snapshot_every

    def write(self, df: DataFrame, batch_id: int) -> None:
        if batch_id % self._snapshot_every == 0:
            df = df.unionByName(
                self.read(before=batch_id).join(df, self._key, "left_anti")
            )
        self._log.write(df.withColumn("batch", lit(batch_id).cast("long")), batch_id)

    def read(self, before: int | None = None) -> DataFrame:
        end = self._log.next_batch() if before is None else before
        snapshot_ids = filter(
            self._log.has, reversed(range(0, end, self._snapshot_every))
        )
        versions_df = self._log.read(end, since=next(snapshot_ids, 0))
        latest = F.max(struct(versions_df.drop(*self._key).columns)).alias("latest")
        return (
            versions_df.groupBy(self._key)
            .agg(latest)
            .select(*self._key, "latest.*")
            .drop("batch")
        )


def _read_folders(store: Store, paths: Sequence[str], schema: str) -> DataFrame:
    if not paths:
        return create_report_df(store.spark, [], schema)
    return store.spark.read.schema(schema).parquet(*paths)
