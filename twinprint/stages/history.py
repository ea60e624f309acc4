"""Point-in-time library history, built from the base molecules and a daily change log."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    inline,
    lead,
    lit,
    monotonically_increasing_id,
)

from twinprint.functions.counting import safe_divide, total
from twinprint.functions.vectorized import (
    with_encoded_bits,
    with_decoded_bits,
    delta_encode,
)
from twinprint.operators.changes import get_latest_changes
from twinprint.operators.collection import Collection
from twinprint.operators.pairs import aggregate_by_threshold, reaches
from twinprint.operators.search import link_sets
from twinprint.sources.scratch import materialize
from twinprint.sources.store import Store
from twinprint.streaming.feed import utc_day
from twinprint.streaming.sinks import AppendTable

CHANGE_LOG_SCHEMA = (
    "id bigint, day date, "
    "last struct<submitted_at: timestamp, submission_id: bigint, bits: array<int>>"
)

# Effective start date of the base molecules.
MIN_DATE = "date '1600-01-01'"


class LibraryHistory:
    """Library history backed by a log of the latest change per id and UTC day of receipt."""

    def __init__(self, store: Store, base_molecules: DataFrame):
        self._log = AppendTable(store, CHANGE_LOG_SCHEMA)
        self._original = base_molecules

    def record(self, submissions: DataFrame) -> None:
        """Append changes not yet in the log. Handles duplicate and out-of-order submissions."""
        daily_changes = get_latest_changes(
            submissions, utc_day("received_at").alias("day")
        ).dropna()
        new_changes = materialize(daily_changes.subtract(self._log.read()))
        if not new_changes.isEmpty():
            self._log.write(new_changes, self._log.next_batch())

    def versions(self) -> DataFrame:
        """Return ``(id, bits, first_day, end_day)`` for every fingerprint version of each id.

        ``end_day`` is null for the current version.
        """
        return with_decoded_bits(self._compact_versions())

    def _compact_versions(self) -> DataFrame:
        base_fields = (
            "timestamp(NULL) AS submitted_at, bigint(NULL) AS submission_id, bits"
        )
        base_df = with_encoded_bits(self._original).selectExpr(
            "id", MIN_DATE, f"struct({base_fields})"
        )
        version_window = Window.partitionBy("id").orderBy("day", "last")
        encoded_change = col("last").withField("bits", delta_encode("last.bits"))
        versions = (
            self._log.read()
            .withColumn("last", encoded_change)
            .union(base_df)
            .select(
                "id",
                F.max("last").over(version_window)["bits"].alias("bits"),
                col("day").alias("first_day"),
                lead("day").over(version_window).alias("end_day"),
            )
        )
        return versions.where("bits IS NOT NULL")

    def molecules_on(self, day: date) -> DataFrame:
        """Return an ``(id, bits)`` snapshot of the library as of the end of ``day``."""
        is_active = (col("first_day") <= day) & ~(col("end_day") <= day).eqNullSafe(
            True
        )
        return self.versions().where(is_active).select("id", "bits")

    def redundancy(self, thresholds: Sequence[float]) -> DataFrame:
        """Return molecule and pair counts at each threshold for every day with a change.

        A single search over all historical bit sets covers every day. Each set carries the daily
        deltas of its copy count. For two linked sets, each pair of deltas contributes its product
        to the pair count, effective from the later of the two days.
        """
        collection = Collection.of_sets(self._sets_with_steps())
        cross_set_deltas = (
            link_sets(collection, min(thresholds))
            .selectExpr("similarity", "explode(steps_a) AS a", "steps_b")
            .selectExpr("similarity", "a", "explode(steps_b) AS b")
            .selectExpr(
                "greatest(a.day, b.day) AS day",
                "similarity",
                "a.gain * b.gain AS pairs",
            )
        )
        same_set_deltas = collection.sets.select(inline("steps")).selectExpr(
            "day",
            "1D AS similarity",
            "gain * (2 * held - gain - 1) DIV 2 AS pairs",
            "gain",
        )
        deltas = same_set_deltas.unionByName(
            cross_set_deltas, allowMissingColumns=True
        ).unionByName(
            self._log.read().selectExpr("day", "true AS changed"),
            allowMissingColumns=True,
        )
        daily_deltas = aggregate_by_threshold(
            deltas.groupBy("day"),
            lambda tau: [
                total("pairs", reaches(tau)).alias("pairs"),
                total("gain").alias("gain"),
                F.max("changed").alias("changed"),
            ],
            thresholds,
        )
        cumulative_window = Window.partitionBy("tau").orderBy("day")
        report = daily_deltas.select(
            col("day").alias("as_of_day"),
            "tau",
            F.sum("gain").over(cumulative_window).alias("total_molecules"),
            F.sum("pairs").over(cumulative_window).alias("near_replica_pairs"),
            "changed",
        )
        fraction = safe_divide("near_replica_pairs", "total_molecules")
        return (
            report.where("changed")
            .drop("changed")
            .withColumn("dedup_fraction", fraction)
        )

    def _sets_with_steps(self) -> DataFrame:
        """Return each distinct set with ``steps``: its daily copy count delta and running total."""
        unpivot_expr = "stack(2, first_day, 1, end_day, -1) AS (day, n)"
        events = self._compact_versions().selectExpr("bits", unpivot_expr).dropna()
        daily_deltas = events.groupBy("bits", "day").agg(F.sum("n").alias("gain"))
        running_total = F.sum("gain").over(Window.partitionBy("bits").orderBy("day"))
        steps = daily_deltas.where("gain != 0").withColumn("held", running_total)
        sets = steps.groupBy("bits").agg(
            expr("collect_list(struct(day, gain, held)) AS steps")
        )
        metadata_cols = {"set_id": monotonically_increasing_id(), "copies": lit(1)}
        return with_decoded_bits(sets).withColumns(metadata_cols)
