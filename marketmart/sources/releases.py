"""Tables under one folder that change together, for any reader at once.

``<root>/data/<folder>/`` holds rows; a folder is written once and never changed.
``<root>/release=<n>/`` names the folders that each table consists of after the n-th change.
A release counts once Spark has committed it with its ``_SUCCESS`` marker.  Whatever a stopped
job left behind is therefore named nowhere, and readers see either all of a change or nothing.

Earlier releases stay readable until ``discard_unused`` removes the folders that no kept release
names.  It removes only folders written by the same process; those of earlier processes are
returned, for the operator to remove.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from marketmart.sources.raw import _hadoop_path

_written_here: set[str] = set()


class TableSet:
    """Reading and changing the tables under ``root``; one job at a time may write."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _entries(self, folder: str) -> list[str]:
        fs, path = _hadoop_path(self.spark, folder)
        return [s.getPath().getName() for s in fs.listStatus(path)] if fs.exists(path) else []

    def releases(self, committed: bool = True) -> list[int]:
        """Numbers of the releases, the newest last."""
        found = [int(m[1]) for name in self._entries(self.root) if (m := re.fullmatch(r"release=(\d+)", name))]
        if committed:
            found = [n for n in found if "_SUCCESS" in self._entries(f"{self.root}/release={n}")]
        return sorted(found)

    def folders(self, release: int | None = None) -> dict[str, list[str]]:
        """The folders of every table, in the newest release if none is given."""
        release = release or max(self.releases(), default=0)
        if not release:
            return {}
        rows = self.spark.read.schema("name string, folders array<string>").json(f"{self.root}/release={release}")
        return {r["name"]: r["folders"] for r in rows.collect()}

    def read(self, name: str, schema: T.StructType, release: int | None = None) -> DataFrame:
        """All rows of a table; one without folders is empty."""
        return self.read_folders(self.folders(release).get(name, []), schema)

    def read_folders(self, folders: Sequence[str], schema: T.StructType) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{self.root}/data/{f}" for f in folders])

    def write(self, rows: DataFrame) -> str:
        """Store rows in a new folder, which belongs to no table until a release names it."""
        folder = uuid.uuid4().hex
        _written_here.add(f"{self.root}/data/{folder}")
        # ids fill most of the tables; zstd stores them in a third less than Spark's default
        rows.write.option("compression", "zstd").parquet(f"{self.root}/data/{folder}")
        return folder

    def publish(self, changes: Mapping[str, Sequence[str]]) -> int:
        """Make a new release in which the given tables have other folders."""
        tables = {**self.folders(), **{name: list(folders) for name, folders in changes.items()}}
        release = max(self.releases(committed=False), default=0) + 1
        (self.spark.createDataFrame(sorted(tables.items()), "name string, folders array<string>").coalesce(1)
         .write.json(f"{self.root}/release={release}"))
        return release

    def discard_unused(self, keep: int = 1) -> list[str]:
        """Remove the data folders that the newest ``keep`` releases don't name.

        Returns the paths of those that an earlier process wrote and that are still there.
        """
        used = {f for n in self.releases()[-keep:] for folders in self.folders(n).values() for f in folders}
        left = []
        for name in sorted(set(self._entries(f"{self.root}/data")) - used):
            path = f"{self.root}/data/{name}"
            if path in _written_here:
                fs, folder = _hadoop_path(self.spark, path)
                fs.delete(folder, True)
                _written_here.discard(path)
            else:
                left.append(path)
        return left
