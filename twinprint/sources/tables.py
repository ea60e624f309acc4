"""Helpers for reading named tables from a data directory and building DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from twinprint.sources.files import require_path


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(require_path(spark, path))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return read_parquet(spark, table_path(data_dir, name))


def union_with_key(
    dfs: Mapping[int | float, DataFrame], key_col: str, key_type: str
) -> DataFrame:
    """Union DataFrames with the same schema, prepending each one's key as ``key_col``."""
    keyed_dfs = (
        df.select(lit(key).cast(key_type).alias(key_col), "*")
        for key, df in dfs.items()
    )
    return reduce(DataFrame.unionByName, keyed_dfs)


def create_report_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small report DataFrame with the given DDL schema, even if ``rows`` is empty."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
