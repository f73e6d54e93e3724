"""Lightweight file operations on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from typing import Any

from pyspark.sql import SparkSession

SUPERSEDED_MARKER = "_superseded"


class HadoopFileSystems:
    """Wrapper around the Hadoop FileSystem API, using a Spark session's configuration."""

    def __init__(self, spark: SparkSession) -> None:
        self._gateway = spark.sparkContext._gateway
        self._hadoop = self._gateway.jvm.org.apache.hadoop.fs
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._published: dict[str, list[str]] = {}

    def _locate(self, path: str) -> tuple[Any, Any]:
        hadoop_path = self._hadoop.Path(path)
        fs = hadoop_path.getFileSystem(self._settings)
        return fs, fs.makeQualified(hadoop_path)

    def absolute(self, path: str) -> str:
        """Return the fully qualified path, resolved against the working directory."""
        return self._locate(path)[1].toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at the path."""
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def names(self, directory: str) -> list[str]:
        """Return a directory's sorted entry names, or an empty list if it does not exist."""
        fs, hadoop_path = self._locate(directory)
        if not fs.exists(hadoop_path):
            return []
        return sorted(
            status.getPath().getName() for status in fs.listStatus(hadoop_path)
        )

    def partition_values(self, table_dir: str, column: str) -> list[str]:
        """Return the partition values from a table's ``column=value`` directory names."""
        prefix = f"{column}="
        return [
            name.removeprefix(prefix)
            for name in self.names(table_dir)
            if name.startswith(prefix)
        ]

    def publish(self, staged: str, target: str, replace: bool = True) -> None:
        """Rename a staged file or directory to ``target``; overwrite only if ``replace`` is set."""
        rename_option = getattr(self._hadoop, "Options$Rename")
        options = self._gateway.new_array(rename_option, 1)
        options[0] = rename_option.OVERWRITE if replace else rename_option.NONE
        target_path = self._locate(target)[1]
        file_context = self._hadoop.FileContext.getFileContext(
            target_path.toUri(), self._settings
        )
        file_context.rename(self._locate(staged)[1], target_path, options)

    def swap_folder(self, staged: str | None, target: str) -> None:
        """Replace ``target`` with a staged directory, or with nothing if ``staged`` is ``None``.

        The old directory is first moved to a backup and is restored if the swap fails. The backup
        is deleted only if this instance published it; otherwise it stays in sibling ``_superseded``.
        """
        fs, hadoop_path = self._locate(target)
        parent = hadoop_path.getParent().toString()
        backup_path = None
        is_owned = self._published.pop(target, None) == self.names(target)
        if self.exists(target):
            backup_dir = self.new_folder(
                parent if is_owned else f"{parent}/{SUPERSEDED_MARKER}", "_"
            )
            backup_path = f"{backup_dir.path}/{hadoop_path.getName()}"
            self.publish(target, backup_path, replace=False)
        try:
            fs.mkdirs(hadoop_path.getParent())
            if staged:
                self.publish(staged, target, replace=False)
                self._published[target] = self.names(target)
        except Exception:
            if backup_path:
                self.publish(backup_path, target, replace=False)
            raise
        if backup_path and is_owned:
            backup_dir.remove()

    def new_folder(self, parent: str, prefix: str) -> ManagedPath:
        """Create a directory with a unique name."""
        fs, hadoop_path = self._locate(f"{parent}/{prefix}{uuid.uuid4().hex}")
        fs.mkdirs(hadoop_path)
        return ManagedPath(fs, hadoop_path)

    @contextmanager
    def staging(self, target: str) -> Iterator[str]:
        """Yield a hidden staging directory next to ``target`` and delete it on exit."""
        staging_dir = self.new_folder(
            self._locate(target)[1].getParent().toString(), "_staging-"
        )
        try:
            yield staging_dir.path
        finally:
            staging_dir.remove()

    def read_json(self, path: str) -> Any:
        """Read and parse a small JSON document."""
        fs, hadoop_path = self._locate(path)
        with closing(fs.open(hadoop_path)) as stream:
            return json.loads(bytes(stream.readAllBytes()))

    def write_json(self, path: str, document: Any) -> None:
        """Atomically write or overwrite a small JSON document."""
        self._store_json(path, document, replace=True)

    def create_json(self, path: str, document: Any) -> ManagedPath:
        """Like ``write_json``, but fail if the path already exists."""
        self._store_json(path, document, replace=False)
        return ManagedPath(*self._locate(path))

    def _store_json(self, path: str, document: Any, replace: bool) -> None:
        with self.staging(path) as staging_dir:
            fs, staged_path = self._locate(f"{staging_dir}/document.json")
            with closing(fs.create(staged_path)) as stream:
                stream.write(json.dumps(document, indent=2).encode())
            self.publish(staged_path.toString(), path, replace)


class ManagedPath:
    """A file or directory created by this process. Only these paths are ever deleted."""

    def __init__(self, fs: Any, hadoop_path: Any) -> None:
        self._file_system = fs
        self._located = hadoop_path
        self.path: str = hadoop_path.toString()
        self.name: str = hadoop_path.getName()

    def remove(self) -> None:
        """Delete the path recursively."""
        self._file_system.delete(self._located, True)
