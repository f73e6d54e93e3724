"""Versioned Parquet tables with atomic updates that need no transactional table format."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import StructType

from curbscore.execution import materialize
from curbscore.files import ManagedPath
from curbscore.operators.joins import KeyFilter
from curbscore.sinks.batches import Batch
from curbscore.sinks.outputs import Outputs

DEFAULT_BUCKETS = 8
_PARTITION_COLUMN = "partition"
_SINGLE_PARTITION_EXPR = "'all'"


def partition_by_day(time_col: str) -> str:
    """Return a SQL expression that partitions by the date of a timestamp column."""
    return f"CAST({time_col} AS DATE)"


def partition_by_hash(key: str, buckets: int = DEFAULT_BUCKETS) -> str:
    """Return a SQL expression that buckets by key hash. Many tasks can still write a large bucket."""
    return f"pmod(xxhash64({key}), {buckets})"


def partition_by_day_and_hash(
    time_col: str, key: str, buckets: int = DEFAULT_BUCKETS
) -> str:
    """Return a SQL expression that partitions by day and then by hash bucket."""
    return (
        f"concat({partition_by_day(time_col)}, '_', {partition_by_hash(key, buckets)})"
    )


def select_partitions_from_day(affected: set[str], existing: set[str]) -> set[str]:
    """Return existing partitions from the first affected day on; if bucketed, only affected buckets."""
    if not affected:
        return set()
    first_day = min(affected).partition("_")[0]
    buckets = {name.partition("_")[2] for name in affected} | {""}
    return {
        name
        for name in existing
        if name >= first_day and name.partition("_")[2] in buckets
    }


@dataclass(frozen=True)
class _TableVersion:
    """The manifest of one table version; ``folders`` maps each partition to its data directory."""

    schema: dict
    partition_by: str
    number: int = 0
    stream_id: str | None = None
    batch_id: int = -1
    folders: dict[str, str] = field(default_factory=dict)

    @property
    def batch(self) -> Batch:
        return Batch(self.stream_id, self.batch_id)

    @property
    def file_name(self) -> str:
        return f"{self.number:012d}.json"


class VersionedTable:
    """A copy-on-write table with atomic commits.

    An update writes only the changed partitions to a new directory, then publishes a numbered
    manifest of the directories that make up the table. A failed update leaves the previous
    manifest current, and if two updates run concurrently, one fails. A replay of the last
    ``batch`` is skipped; an older batch, or one from another stream, raises an error.

    Files written by this instance are deleted two versions after they were last referenced. Files
    from previous runs are never deleted.

    Args:
        schema: The schema of a new table.
        partition_by: The partition expression of a new table, from ``partition_by_day``,
            ``partition_by_hash`` or ``partition_by_day_and_hash``.
    """

    def __init__(
        self,
        outputs: Outputs,
        name: str,
        schema: StructType | str | None = None,
        partition_by: str = _SINGLE_PARTITION_EXPR,
    ) -> None:
        self._spark = outputs.spark
        self._files = outputs.files
        self._path = outputs.path(name)
        self._written: list[ManagedPath] = []
        if latest_manifest := self._latest_file():
            self._version = _TableVersion(
                **self._files.read_json(f"{self._path}/versions/{latest_manifest}")
            )
        elif schema is not None:
            parsed_schema = (
                StructType.fromDDL(schema) if isinstance(schema, str) else schema
            )
            self._version = _TableVersion(
                parsed_schema.toNullable().jsonValue(), partition_by
            )
        else:
            raise FileNotFoundError(f"{self._path} holds no table")
        self._schema = StructType.fromJson(self._version.schema)

    @property
    def exists(self) -> bool:
        """Whether any version has been committed."""
        return self._version.number > 0

    @property
    def partition_by(self) -> str:
        """The SQL expression that partitions the table."""
        return self._version.partition_by

    @property
    def partitions(self) -> set[str]:
        """The non-empty partitions (days or buckets)."""
        return set(self._version.folders)

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current version, optionally restricted to the given partitions."""
        paths = [
            f"{self._path}/{data_dir}/{_PARTITION_COLUMN}={partition}"
            for partition, data_dir in self._version.folders.items()
            if partitions is None or partition in partitions
        ]
        return self._spark.read.schema(self._schema).parquet(*paths)

    def partitions_of(self, rows: DataFrame) -> set[str]:
        """Return the distinct partition values of ``rows``."""
        return {row[0] for row in rows.select(self._partition()).distinct().collect()}

    def touched_by(self, rows: DataFrame) -> set[str]:
        """Return the partitions that an update with ``rows`` must read; empty for a new table."""
        return self.partitions_of(rows) if self.exists else set()

    def overwrite(self, rows: DataFrame, batch: Batch | None = None) -> None:
        """Overwrite the whole table. Columns missing from ``rows`` are set to null."""
        if not self._holds(batch):
            self._commit(
                self._placed(rows).hint("rebalance", _PARTITION_COLUMN),
                self.partitions,
                batch,
            )

    def merge(
        self,
        updates_df: DataFrame,
        keys: Sequence[str],
        merge_fn: Callable[[DataFrame], DataFrame],
        batch: Batch | None = None,
    ) -> None:
        """Upsert by ``keys``, applying ``merge_fn`` to the union of the updates and matched rows."""
        rows = updates_df.to(self._schema)
        affected = self.touched_by(rows)
        self.revise(
            affected,
            KeyFilter(rows, *keys),
            lambda matched_df: merge_fn(rows.union(matched_df)),
            batch,
        )

    def revise(
        self,
        partitions: Collection[str],
        scope: KeyFilter,
        transform_fn: Callable[[DataFrame], DataFrame],
        batch: Batch | None = None,
    ) -> None:
        """Replace the rows of ``partitions`` that match ``scope`` with ``transform_fn(matched rows)``.

        Only matched rows are shuffled. Unchanged partitions are not rewritten, and unmatched rows in
        changed partitions are copied as is. New rows must not belong to any other existing partition.
        """
        if not self.exists:
            self.overwrite(transform_fn(self.read()), batch)
            return
        if self._holds(batch):
            return
        old_df = scope.inside(self.read(partitions))
        new_df = transform_fn(old_df).to(self._schema)
        signed_df = materialize(
            new_df.withColumn("_sign", lit(1)).union(old_df.select("*", lit(-1)))
        )
        diff_df = signed_df.groupBy(self._schema.names).agg(
            F.sum("_sign").alias("_sign")
        )
        if changed := self.partitions_of(diff_df.filter("_sign != 0")):
            replaced = changed.intersection(partitions)
            updated_df = self._placed(signed_df.filter("_sign > 0")).filter(
                col(_PARTITION_COLUMN).isin(changed)
            )
            unmatched_df = self._placed(scope.outside(self.read(replaced)))
            self._commit(
                updated_df.hint("rebalance", _PARTITION_COLUMN).union(unmatched_df),
                replaced,
                batch,
            )

    def _holds(self, batch: Batch | None) -> bool:
        return batch is not None and batch.replays(self._version.batch, self._path)

    def _commit(
        self, df: DataFrame, replaced: Collection[str], batch: Batch | None
    ) -> None:
        """Publish a version that has the placed rows instead of the replaced partitions."""
        old = self._version
        retained = {
            name: data_dir
            for name, data_dir in old.folders.items()
            if name not in replaced
        }
        data_dir, written_partitions = self._write(df, retained)
        partition_dirs = retained | dict.fromkeys(written_partitions, data_dir.name)
        new = _TableVersion(
            old.schema,
            old.partition_by,
            old.number + 1,
            *(batch or old.batch),
            partition_dirs,
        )
        manifest = self._files.create_json(
            f"{self._path}/versions/{new.file_name}", asdict(new)
        )
        self._version = new
        self._written += [data_dir, manifest]
        self._remove_unless_used_by(old, new)

    def _latest_file(self) -> str:
        names = self._files.names(f"{self._path}/versions")
        return max((name for name in names if name.endswith(".json")), default="")

    def _partition(self) -> Column:
        return expr(self.partition_by).cast("string").alias(_PARTITION_COLUMN)

    def _placed(self, rows: DataFrame) -> DataFrame:
        return rows.to(self._schema).select("*", self._partition())

    def _write(
        self, df: DataFrame, retained: Collection[str]
    ) -> tuple[ManagedPath, list[str]]:
        """Write a new data directory, check for conflicts, and return it with its partitions."""
        data_dir = self._files.new_folder(self._path, "data-")
        try:
            df.write.partitionBy(_PARTITION_COLUMN).mode("append").parquet(
                data_dir.path
            )
            written_partitions = self._files.partition_values(
                data_dir.path, _PARTITION_COLUMN
            )
            if any(partition in retained for partition in written_partitions):
                raise ValueError(
                    f"rows fall into partitions of {self._path} that are to be kept"
                )
            if self._latest_file() > self._version.file_name:
                raise FileExistsError(f"a newer version of {self._path} already exists")
        except Exception:
            data_dir.remove()
            raise
        return data_dir, written_partitions

    def _remove_unless_used_by(self, *versions: _TableVersion) -> None:
        referenced = {
            name for v in versions for name in (v.file_name, *v.folders.values())
        }
        for obsolete_path in [
            path for path in self._written if path.name not in referenced
        ]:
            obsolete_path.remove()
            self._written.remove(obsolete_path)
