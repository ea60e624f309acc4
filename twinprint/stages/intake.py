"""Ingest the wide input into the compact working set used by the similarity jobs."""

import logging
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, row_number, size, when, xxhash64
from pyspark.sql.types import IntegralType

from twinprint.functions.keys import structure_id
from twinprint.operators.sampling import sample_bucket_count, structure_sample
from twinprint.sources.scratch import materialize
from twinprint.sources.store import Store, Table
from twinprint.sources.wide import BIT_PREFIX, read_sparse

log = logging.getLogger(__name__)


class IngestionPipeline:
    """Preprocess a wide table and persist the result of each step.

    Results are keyed by the input file metadata and the sample fraction. They are reused when
    both match, and left untouched otherwise.

    Args:
        output: store to write results to.
        input_path: path to the wide Parquet table.
        bit_prefix: prefix of the bit column names.
        scan_once: materialize the full sparse table on first use, to reuse it across fractions.
        allow_empty: accept an empty table instead of raising an error.
    """

    def __init__(
        self,
        output: Store,
        input_path: str,
        bit_prefix: str = BIT_PREFIX,
        scan_once: bool = False,
        allow_empty: bool = False,
    ):
        self._store = output.for_input(input_path, bit_prefix=bit_prefix)
        df = read_sparse(output.spark, input_path, bit_prefix, allow_empty).drop(
            "odd_positions"
        )
        self._scan = df.withColumn("quarantined", size("null_positions") > 0)
        self._scan_once = scan_once

    def store(self, fraction: float) -> Store:
        """Return the store for all results computed from this fraction of the input."""
        return self._store.folder(f"percent_{sample_bucket_count(fraction):03d}")

    def assembled(self, fraction: float = 1.0) -> DataFrame:
        """Return the non-quarantined rows with their sparse fingerprints."""
        return (
            self._stored(fraction)
            .where("NOT quarantined")
            .drop("quarantined", "null_positions")
        )

    def quarantine(self, fraction: float = 1.0) -> DataFrame:
        """Return the rows quarantined for null bit values, with their ``null_positions``."""
        return self._stored(fraction).where("quarantined").drop("quarantined")

    def working_set_table(self, fraction: float = 1.0) -> Table:
        return self.store(fraction).table("working_set")

    def working_set(self, fraction: float = 1.0) -> DataFrame:
        """Return ``(id, smiles, bits, source_rows)`` per molecule; see ``merge_molecules_by_id``."""

        def build_working_set() -> DataFrame:
            sparse_df = self.assembled(fraction)
            _report_dropped_rows(sparse_df)
            return merge_molecules_by_id(sparse_df)

        return self.working_set_table(fraction).obtain(build_working_set)

    def _stored(self, fraction: float) -> DataFrame:
        """Load or build the sparse rows, partitioned by quarantine status in a single write."""
        table = self.store(fraction).partitioned(
            "sparse_rows", "quarantined", self._scan.schema
        )
        if table.is_finished():
            return table.read()
        df = table.publish(structure_sample(self._sparse_rows, fraction))
        if quarantined_count := df.where("quarantined").count():
            log.warning("Set aside %d rows with a null bit column", quarantined_count)
        return df

    @cached_property
    def _sparse_rows(self) -> DataFrame:
        return materialize(self._scan) if self._scan_once else self._scan


def _source_id_or_hash(df: DataFrame) -> Column:
    """Return the ``id`` column if present, else a structure hash. Null where ``smiles`` is null."""
    key = col("id") if "id" in df.columns else structure_id("smiles")
    return when(col("smiles").isNotNull(), key)


def merge_molecules_by_id(df: DataFrame) -> DataFrame:
    """Merge the valid rows of each id into one molecule, keeping the minimum ``bits`` value.

    A non-integer source id is kept as a string in ``source_id`` and hashed to produce ``id``.
    Hash collisions are resolved by rehashing, so that distinct source ids are not merged.
    """
    keyed_df = df.withColumn("id", _source_id_or_hash(df)).where("id IS NOT NULL")
    molecules = (
        keyed_df.where("size(bits) > 0")
        .groupBy("id")
        .agg(
            F.min("smiles").alias("smiles"),
            F.min("bits").alias("bits"),
            count("*").alias("source_rows"),
        )
    )
    if isinstance(molecules.schema["id"].dataType, IntegralType):
        return molecules.withColumn("id", col("id").cast("long"))
    with_source_id = molecules.withColumn("source_id", col("id").cast("string"))
    hashed = structure_id("source_id")
    collision_rank = row_number().over(Window.partitionBy(hashed).orderBy("source_id"))
    rehashed = xxhash64(collision_rank, "source_id")
    return with_source_id.withColumn(
        "id", when(collision_rank == 1, hashed).otherwise(rehashed)
    )


def _report_dropped_rows(df: DataFrame) -> None:
    is_zero = size("bits") == 0
    row_count, all_zero_count, missing_key_count = df.agg(
        count("*"),
        count_if(is_zero),
        count_if(~is_zero & _source_id_or_hash(df).isNull()),
    ).first()
    log.log(
        logging.WARNING if all_zero_count or missing_key_count else logging.INFO,
        "Of %d rows, dropped %d all-zero ones (%.2f%%) and %d without a structure or id",
        *(
            row_count,
            all_zero_count,
            100 * all_zero_count / max(row_count, 1),
            missing_key_count,
        ),
    )
