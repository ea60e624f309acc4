"""Data quality reports on the wide input, computed in one pass over its sparse representation."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, expr, size, when

from twinprint.functions.counting import safe_divide, total
from twinprint.settings import FINGERPRINT_WIDTH

DROP_REASONS = ("null_bit_rows", "all_zero_rows", "null_smiles_rows")


def cell_counts(sparse_rows: DataFrame) -> DataFrame:
    """Count the rows with 0, 1, null or any other value at each ``bit_position``.

    Only the few nonzero cells are exploded; zero counts are derived from the total row count.
    Each row also emits a sentinel position one past the last, so the same pass yields that total.
    """
    positions_by_kind = f"map('set', bits, 'odd', odd_positions, 'null', null_positions, 'row', array({FINGERPRINT_WIDTH}))"
    counts = (
        sparse_rows.selectExpr(f"explode({positions_by_kind}) AS (kind, positions)")
        .select("kind", explode("positions").alias("bit_position"))
        .groupBy("bit_position")
        .agg(
            expr("count_if(kind = 'set') AS set_rows"),
            expr("count_if(kind = 'odd') AS other_rows"),
            expr("count_if(kind = 'null') AS null_rows"),
            expr("count_if(kind = 'row') AS all_rows"),
        )
    )
    positions = counts.sparkSession.range(FINGERPRINT_WIDTH + 1).selectExpr(
        "int(id) AS bit_position"
    )
    non_null_rows = F.sum("all_rows").over(Window.partitionBy()) - col("null_rows")
    report = (
        positions.join(counts, "bit_position", "left")
        .fillna(0)
        .select(
            "bit_position",
            (non_null_rows - col("set_rows")).alias("zero_rows"),
            expr("set_rows - other_rows AS one_rows"),
            "null_rows",
            "other_rows",
            expr("null_rows + other_rows = 0 AS is_binary"),
            safe_divide("set_rows", non_null_rows).alias("set_share"),
        )
    )
    return report.where(col("bit_position") < FINGERPRINT_WIDTH)


def summarize_attrition(sparse_rows: DataFrame) -> DataFrame:
    """Return one row that counts each input row under its first drop reason or as a molecule."""
    drop_reason = (
        when(size("null_positions") > 0, "null_bit_rows")
        .when(size("bits") == 0, "all_zero_rows")
        .when(col("smiles").isNull(), "null_smiles_rows")
    )
    is_valid = col("reason").isNull()
    groups = (
        sparse_rows.withColumn("reason", drop_reason)
        .groupBy("reason", "smiles")
        .count()
    )
    counts = groups.agg(
        total("count").alias("input_rows"),
        *(
            total("count", col("reason") == reason).alias(reason)
            for reason in DROP_REASONS
        ),
        total(col("count") - 1, is_valid).alias("repeated_rows"),
        count_if(is_valid).alias("distinct_molecules"),
    )
    all_zero_pct = safe_divide(
        100.0 * col("all_zero_rows"), expr("input_rows - null_bit_rows")
    )
    return counts.withColumn("all_zero_pct", all_zero_pct)
