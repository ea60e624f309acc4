"""Jobs that validate the wide-format input and transform it into the working set."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinprint.functions.bitsets import to_comma_separated, popcount
from twinprint.functions.counting import total
from twinprint.operators import audit
from twinprint.settings import DATA_FRACTION
from twinprint.sources import wide
from twinprint.sources.store import Store
from twinprint.sources.tables import read_table, create_report_df, table_path
from twinprint.stages.intake import IngestionPipeline


def input_schema_check(
    spark: SparkSession,
    data_dir: str,
    table_names: Sequence[str] = ("molecules", "fingerprints"),
) -> DataFrame:
    """Report whether each table is valid wide-format input and which columns are missing."""
    rows = []
    for name in table_names:
        df = read_table(spark, data_dir, name)
        count = df.count()
        missing = wide.missing_columns(df)
        types = wide.column_types(df)
        first_missing = ",".join(missing[: wide.MAX_REPORTED_MISSING_COLUMNS])
        bit_type = types.get(wide.bit_columns()[0])
        accepted = count > 0 and not missing
        rows.append(
            (
                name,
                count,
                len(missing),
                first_missing,
                bit_type,
                "id" in types,
                accepted,
            )
        )
    return create_report_df(
        spark,
        rows,
        "table_name string, row_count bigint, missing_count int, first_missing string, "
        "bit_type string, has_id boolean, accepted boolean",
    )


def bit_column_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count zeros, ones, nulls and other values per bit column to check that it is binary."""
    sparse_df = wide.read_sparse(
        spark, table_path(data_dir, "molecules"), allow_empty=True
    )
    return audit.cell_counts(sparse_df)


def input_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows dropped between the wide-format input and the working set, by reason."""
    sparse_df = wide.read_sparse(
        spark, table_path(data_dir, "molecules"), allow_empty=True
    )
    return audit.summarize_attrition(sparse_df)


def assemble_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Persist rows without null bits, replacing the bit columns with a sparse fingerprint."""
    pipeline = IngestionPipeline(
        Store.open(spark, output_dir), table_path(data_dir, "molecules")
    )
    return pipeline.assembled().select(
        *wide.ATTRIBUTES,
        to_comma_separated("bits").alias("bits"),
        popcount("bits").alias("popcount")
    )


def prepare_working_set(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate and clean the full input, assign IDs, and persist one row per molecule."""
    pipeline = IngestionPipeline(
        Store.open(spark, output_dir), table_path(data_dir, "molecules")
    )
    return pipeline.working_set().select(
        "id",
        "smiles",
        to_comma_separated("bits").alias("bits"),
        popcount("bits").alias("popcount"),
        "source_rows",
    )


def stage_reuse_by_settings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    fractions: Sequence[float] = (DATA_FRACTION, 0.5, DATA_FRACTION, 1.0),
) -> DataFrame:
    """Prepare the working set for each data fraction and report which runs reused stored output."""
    store = Store.open(spark, output_dir)
    pipeline = IngestionPipeline(
        store, table_path(data_dir, "molecules"), scan_once=True, allow_empty=True
    )
    rows = []
    for run_no, fraction in enumerate(fractions, start=1):
        reused = pipeline.working_set_table(fraction).is_finished()
        counts = (
            pipeline.working_set(fraction)
            .agg(F.count("*"), total(popcount("bits")))
            .first()
        )
        rows.append((run_no, fraction, reused, *counts))
    return create_report_df(
        spark,
        rows,
        "run_no int, data_fraction double, reused boolean, molecules bigint, total_bits bigint",
    )
