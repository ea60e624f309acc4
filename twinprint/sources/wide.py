"""Read the wide input: a structure, its score and label, and one 0/1 column per bit position.

The sparse format keeps the attribute columns, plus ``id`` if present. It replaces the bit columns
with three ascending arrays of positions: ``bits`` for nonzero values, ``odd_positions`` for values
other than 0 or 1, and ``null_positions`` for nulls.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from twinprint.errors import InputError
from twinprint.functions.bitsets import nonzero_cells
from twinprint.settings import FINGERPRINT_WIDTH
from twinprint.sources.tables import read_parquet

ATTRIBUTES = ("smiles", "sa_score", "sa_label")

# Bit columns are named <prefix><position>. With an empty prefix they are "0" to "2047".
BIT_PREFIX = "bit_"

# Maximum number of missing columns to list in an error message.
MAX_REPORTED_MISSING_COLUMNS = 10


def bit_columns(prefix: str = BIT_PREFIX) -> list[str]:
    return [f"{prefix.lower()}{position}" for position in range(FINGERPRINT_WIDTH)]


def column_types(df: DataFrame) -> dict[str, str]:
    """Map each lowercase column name to its SQL type."""
    return {name.lower(): type_name for name, type_name in df.dtypes}


def missing_columns(df: DataFrame, prefix: str = BIT_PREFIX) -> list[str]:
    """Return the required columns missing from ``df``, ignoring case and column order."""
    existing_cols = column_types(df)
    return [
        name
        for name in (*ATTRIBUTES, *bit_columns(prefix))
        if name not in existing_cols
    ]


def read_sparse(
    spark: SparkSession, path: str, prefix: str = BIT_PREFIX, allow_empty: bool = False
) -> DataFrame:
    """Read a wide Parquet table and convert it to the sparse format.

    Fails if the table does not exist, lacks required columns, or is empty (unless ``allow_empty``).
    """
    df = read_parquet(spark, path)
    missing = missing_columns(df, prefix)
    if missing:
        preview = ", ".join(missing[:MAX_REPORTED_MISSING_COLUMNS]) + (
            ", ..." if missing[MAX_REPORTED_MISSING_COLUMNS:] else ""
        )
        raise InputError(f"{path} lacks {len(missing)} required columns: {preview}")
    if not allow_empty and df.isEmpty():
        raise InputError(f"{path} has no rows")
    return to_sparse(df, prefix)


def to_sparse(df: DataFrame, prefix: str = BIT_PREFIX) -> DataFrame:
    """Convert a wide DataFrame to the sparse format using only SQL expressions."""
    passthrough_cols = ["id", *ATTRIBUTES] if "id" in column_types(df) else ATTRIBUTES
    # Use a single SQL string to avoid a JVM call for each of 2,048 Column objects.
    dense_bits = expr(f"array(`{'`, `'.join(bit_columns(prefix))}`)")
    return df.select(
        *passthrough_cols, nonzero_cells(dense_bits).alias("cells")
    ).selectExpr(
        *(f"{name} AS {name}" for name in passthrough_cols),
        "filter(cells, cell -> cell.value IS NOT NULL).position AS bits",
        "filter(cells, cell -> double(cell.value) != 1).position AS odd_positions",
        "filter(cells, cell -> cell.value IS NULL).position AS null_positions",
    )
