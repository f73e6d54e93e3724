"""Output dataset definitions and storage for job results."""

from __future__ import annotations

import os
from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from curbscore.execution import new_scratch_dir
from curbscore.files import HadoopFileSystems
from curbscore.functions.times import is_on_days
from curbscore.sinks.csv_export import WRITE_OPTIONS, read_csv_export, staged_csv_file


@dataclass(frozen=True)
class Dataset:
    """An output dataset with a declared schema.

    A name ending in ``.csv`` denotes a single file sorted by ``order_by``. Any other name denotes
    a catalog table, stored as CSV part files with headers if ``csv_parts`` is set.
    """

    name: str
    schema: str
    order_by: tuple[str, ...] = ()
    csv_parts: bool = False

    @property
    def is_file(self) -> bool:
        """Whether this is a single CSV file."""
        return self.name.endswith(".csv")


class Outputs:
    """Reads and writes named outputs under one root directory.

    Partial writes are never visible. Data is written to a staging directory and renamed into place,
    so a failed write leaves the previous output intact, and a job can overwrite a table it reads.
    Directories from previous runs are moved to ``_superseded`` rather than deleted.

    Args:
        root: The root directory. Defaults to a new directory under ``spark.checkpoint.dir``.
        database: An existing database for the tables. Defaults to the current database.
        table_format: The file format of tables, such as ``parquet`` or ``orc``.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | os.PathLike | None = None,
        database: str | None = None,
        table_format: str = "parquet",
    ) -> None:
        self.spark = spark
        self.files = HadoopFileSystems(spark)
        self.root = self.files.absolute(
            os.fspath(root) if root else new_scratch_dir(spark)
        )
        self.database = database or spark.catalog.currentDatabase()
        self.table_format = table_format

    @classmethod
    def at(cls, spark: SparkSession, output: Output) -> Outputs:
        """Resolve a job's ``output`` argument to an ``Outputs`` instance."""
        return output if isinstance(output, Outputs) else cls(spark, output)

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.root}/{name}"

    def table_name(self, name: str) -> str:
        """Return the database-qualified table name, which a temporary view cannot shadow."""
        return f"{self.database}.{name}"

    def replace_table(
        self, name: str, df: DataFrame, csv_parts: bool = False
    ) -> DataFrame:
        """Overwrite a table, including its schema, and read it back from the catalog."""
        with self._staged_table(name, df, csv_parts):
            pass
        return self.spark.table(self.table_name(name))

    def replace_days(
        self, name: str, df: DataFrame, days: Sequence[date] | None
    ) -> DataFrame:
        """Write a table partitioned by ``day`` and read the whole table back.

        If ``days`` is given, only those partitions are overwritten; any with no new rows is cleared.
        """
        path = self.path(name)
        output_df = df if days is None else df.filter(is_on_days(col("day"), days))
        with self.files.staging(path) as staging_dir:
            staged_path = f"{staging_dir}/table"
            output_df.hint("rebalance", "day").write.partitionBy("day").save(
                staged_path, self.table_format
            )
            staged_names = self.files.names(staged_path)
            if days is None or not self.files.exists(path):
                self.files.swap_folder(staged_path, path)
            else:
                for partition in {f"day={day}" for day in days}:
                    source_path = (
                        f"{staged_path}/{partition}"
                        if partition in staged_names
                        else None
                    )
                    self.files.swap_folder(source_path, f"{path}/{partition}")
        return self.spark.read.load(path, self.table_format, df.schema).select(
            df.columns
        )

    def write(self, dataset: Dataset, df: DataFrame) -> DataFrame:
        """Overwrite a dataset with the declared columns of ``df`` and read it back."""
        self.write_together({dataset: df})
        if dataset.is_file or dataset.csv_parts:
            return self.read(dataset)
        return self.spark.table(self.table_name(dataset.name))

    def write_together(self, dfs_by_dataset: Mapping[Dataset, DataFrame]) -> None:
        """Overwrite several datasets, staging all of them before publishing any."""
        with ExitStack() as stack:
            for dataset, df in dfs_by_dataset.items():
                name, output_df = dataset.name, df.select(
                    StructType.fromDDL(dataset.schema).names
                )
                if dataset.is_file:
                    stack.enter_context(
                        staged_csv_file(output_df, self.path(name), dataset.order_by)
                    )
                else:
                    stack.enter_context(
                        self._staged_table(name, output_df, dataset.csv_parts)
                    )

    def read(self, dataset: Dataset) -> DataFrame:
        """Read a dataset with its declared schema, even if another session wrote it."""
        path = self.path(dataset.name)
        if not self.is_complete(dataset):
            raise FileNotFoundError(f"{path} is missing or incomplete")
        if dataset.is_file or dataset.csv_parts:
            return read_csv_export(self.spark, path, dataset.schema)
        return self.spark.read.load(path, self.table_format, dataset.schema)

    def is_complete(self, dataset: Dataset) -> bool:
        """Return whether a dataset has been fully written."""
        return self.files.exists(
            self.path(dataset.name) + ("" if dataset.is_file else "/_SUCCESS")
        )

    def register(self, dataset: Dataset) -> None:
        """Register a stored table in the catalog if it is missing, e.g. after a restart."""
        if not (
            dataset.is_file
            or self.spark.catalog.tableExists(self.table_name(dataset.name))
        ):
            self._create_table(
                dataset.name, StructType.fromDDL(dataset.schema), dataset.csv_parts
            )

    @contextmanager
    def _staged_table(
        self, name: str, df: DataFrame, csv_parts: bool
    ) -> Iterator[None]:
        """Stage a table and swap it into place if the ``with`` block succeeds."""
        file_format, options = self._storage(csv_parts)
        table = self.table_name(name)
        catalog = self.spark.catalog
        with self.files.staging(self.path(name)) as staging_dir:
            df.write.save(f"{staging_dir}/table", file_format, **options)
            yield
            # Drop a managed table before the swap: DROP deletes its directory, which may be the target.
            if (
                catalog.tableExists(table)
                and catalog.getTable(table).tableType == "MANAGED"
            ):
                self.spark.sql(f"DROP TABLE {table}")
            self.files.swap_folder(f"{staging_dir}/table", self.path(name))
        self.spark.sql(f"DROP TABLE IF EXISTS {table}")
        self._create_table(name, df.schema, csv_parts)

    def _create_table(self, name: str, schema: StructType, csv_parts: bool) -> None:
        file_format, options = self._storage(csv_parts)
        table = self.table_name(name)
        path = self.path(name)
        self.spark.catalog.createTable(
            table, path, file_format, schema.toNullable(), **options
        )

    def _storage(self, csv_parts: bool) -> tuple[str, dict[str, str]]:
        if csv_parts:
            return "csv", {"multiLine": "true", **WRITE_OPTIONS}
        return self.table_format, {}


Output = str | os.PathLike | Outputs | None
