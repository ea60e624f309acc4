"""Versioned result storage that tolerates interrupted writes.

Each table write goes to a new numbered directory. The current version is the highest-numbered
directory containing Spark's ``_SUCCESS`` marker. Results are therefore replaced atomically,
readers never see partial writes, and earlier files are never deleted.
"""

import hashlib
import json
import posixpath
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from twinprint.errors import InputError
from twinprint.sources import files
from twinprint.sources.scratch import scratch_path
from twinprint.sources.tables import create_report_df

MAX_ROWS_PER_FILE = 5_000_000
VERSION_GLOB = "v[0-9]*"


@dataclass(frozen=True)
class Table:
    """A versioned Parquet table."""

    spark: SparkSession
    path: str

    def versions(self) -> list[str]:
        """Return the paths of the committed versions, oldest first."""
        markers = files.find(self.spark, f"{self.path}/{VERSION_GLOB}/_SUCCESS")
        return [posixpath.dirname(marker) for marker in markers]

    def current(self) -> str | None:
        return max(self.versions(), default=None)

    def is_finished(self) -> bool:
        return self.current() is not None

    def read(self, version: str | None = None) -> DataFrame:
        version_path = version or self.current()
        if version_path is None:
            raise InputError(f"No finished table in {self.path}")
        return self._load(version_path)

    def publish(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as the new current version and return the stored data."""
        existing_paths = files.find(self.spark, f"{self.path}/{VERSION_GLOB}")
        next_version = (
            int(posixpath.basename(existing_paths[-1])[1:]) + 1 if existing_paths else 1
        )
        version_path = f"{self.path}/v{next_version:08d}"
        writer = df.write.option(files.SUCCESS_MARKER, True)
        self._save(writer.option("maxRecordsPerFile", MAX_ROWS_PER_FILE), version_path)
        return self._load(version_path, df.schema)

    def obtain(self, build_fn: Callable[[], DataFrame]) -> DataFrame:
        """Read the current version if one exists; otherwise publish the result of ``build_fn``."""
        return self.read() if self.is_finished() else self.publish(build_fn())

    def _save(self, writer: DataFrameWriter, path: str) -> None:
        writer.parquet(path, compression="snappy")

    def _load(self, path: str, written_schema: StructType | None = None) -> DataFrame:
        return self.spark.read.load(path, "parquet", written_schema)


@dataclass(frozen=True)
class WorkingTable(Table):
    """A versioned Parquet table for internal use, written with zstd for better compression."""

    def _save(self, writer: DataFrameWriter, path: str) -> None:
        writer.parquet(path, compression="zstd")


@dataclass(frozen=True)
class PartitionedTable(Table):
    """A versioned Parquet table partitioned by the column ``by``.

    An empty table has no data files to infer a schema from, so reads always use ``schema``.
    """

    by: str
    schema: StructType

    def _save(self, writer: DataFrameWriter, path: str) -> None:
        super()._save(writer.partitionBy(self.by), path)

    def _load(self, path: str, written_schema: StructType | None = None) -> DataFrame:
        return super()._load(path, self.schema)


@dataclass(frozen=True)
class CsvTable(Table):
    """A versioned CSV table with a header, read with an explicit ``schema``.

    CSV does not distinguish null strings from empty strings; both are read back as empty.
    """

    schema: str

    def _save(self, writer: DataFrameWriter, path: str) -> None:
        writer.csv(
            path,
            header=True,
            escape='"',
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )

    def _load(self, path: str, written_schema: StructType | None = None) -> DataFrame:
        df = self.spark.read.csv(
            path, self.schema, header=True, escape='"', multiLine=True, lineSep="\n"
        )
        return df.fillna("")


@dataclass(frozen=True)
class Store:
    """A directory of versioned tables."""

    spark: SparkSession
    path: str

    @classmethod
    def open(cls, spark: SparkSession, path: str | None = None) -> "Store":
        """Open the store at ``path``, defaulting to a new one in the shared scratch directory."""
        return cls(
            spark, str(path).rstrip("/") if path else scratch_path(spark, "output")
        )

    def folder(self, name: str) -> "Store":
        return Store(self.spark, f"{self.path}/{name}")

    def for_settings(self, name: str, **settings) -> "Store":
        """Return a substore keyed by a hash of ``settings``, isolating each configuration."""
        digest = hashlib.sha256(
            json.dumps(settings, sort_keys=True).encode()
        ).hexdigest()
        return self.folder(f"{name}-{digest[:12]}")

    def for_input(self, input_path: str, **settings) -> "Store":
        """Return a substore keyed by ``settings`` and the file metadata at ``input_path``."""
        input_digest = files.file_metadata_digest(self.spark, input_path)
        return self.for_settings("input", files=input_digest, **settings)

    def table(self, name: str) -> Table:
        return Table(self.spark, f"{self.path}/{name}")

    def working_table(self, name: str) -> WorkingTable:
        return WorkingTable(self.spark, f"{self.path}/{name}")

    def partitioned(
        self, name: str, partition_col: str, schema: StructType
    ) -> PartitionedTable:
        return PartitionedTable(
            self.spark, f"{self.path}/{name}", partition_col, schema
        )

    def csv(self, name: str, schema: str) -> CsvTable:
        return CsvTable(self.spark, f"{self.path}/{name}", schema)

    def write_report(
        self, name: str, rows: Iterable[Sequence], schema: str
    ) -> DataFrame:
        """Publish a small report as a single CSV file and return the stored data."""
        return self.csv(name, schema).publish(
            create_report_df(self.spark, rows, schema).coalesce(1)
        )
