"""Reading input tables and keeping versioned result tables.

Input tables are Parquet folders or files named ``<folder>/<name>.parquet``.

Result tables are immutable Parquet versions.  A change writes a new version
folder and only then adds a small manifest naming it, so a failed job leaves the last
good version in place and readers never see a half-written table.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import run_dir

_MANIFEST = "number bigint, paths map<string, string>"


def read_table(spark: SparkSession, folder: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, optionally pruned to ``columns``."""
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    return df.select(*columns) if columns else df


def staged(df: DataFrame, label: str, *parts: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    Cuts the lineage with files every executor can see, so a lost executor
    costs a reread and never a second run of what came before.  Rows are kept
    apart by the columns ``parts``: who asks for one of their values reads only that part.
    """
    path = run_dir(df.sparkSession, label)
    df.write.partitionBy(*parts).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class TableStore:
    """Versioned Parquet tables under one root folder.

    ``write`` materialises a DataFrame as ``<root>/<table>/v<k>-...`` and then
    records it as current.  Because every version is a new folder, a job may
    read the current version while it writes the next one.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _manifests(self) -> str:
        return f"{self.root}/_manifests"

    def _newest(self) -> tuple[int, dict[str, str]]:
        """Number and table paths of the newest manifest."""
        try:
            rows = self.spark.read.schema(_MANIFEST).json(self._manifests())
        except AnalysisException:
            return 0, {}
        newest = rows.orderBy(F.desc("number")).first()
        return (newest["number"], newest["paths"]) if newest else (0, {})

    def current_path(self, table: str) -> str | None:
        return self._newest()[1].get(table)

    def exists(self, table: str) -> bool:
        return self.current_path(table) is not None

    def read(self, table: str) -> DataFrame:
        path = self.current_path(table)
        if path is None:
            raise KeyError(f"table {table!r} has no version under {self.root}")
        return self.spark.read.parquet(path)

    def next_version(self, table: str) -> int:
        path = self.current_path(table)
        return 0 if path is None else int(path.rsplit("/v", 1)[1].split("-")[0]) + 1

    def stage(self, df: DataFrame, table: str, version: int | None = None, form: str = "parquet") -> str:
        """Write a version without publishing it; returns its folder."""
        version = self.next_version(table) if version is None else version
        path = f"{self.root}/{table}/v{version}-{uuid.uuid4().hex[:8]}"  # never a folder of an earlier run
        df.write.format(form).save(path)
        return path

    def point(self, paths: dict[str, str], ended: str | None = None) -> None:
        """Make each ``{table: path}`` current, all at once.

        A manifest lists every table and is one new file, so readers see either
        all changes or none; older manifests are never touched.  The log named
        ``ended`` starts anew: its rows are in one of the new tables.
        """
        number, current = self._newest()
        kept = {t: p for t, p in current.items() if ended is None or not t.startswith(f"{ended}/")}
        manifest = self.spark.createDataFrame([(number + 1, kept | paths)], _MANIFEST)
        manifest.coalesce(1).write.mode("append").json(self._manifests())

    def next_log_entry(self, log: str) -> str:
        """Name under which :meth:`point` adds rows to an append-only log."""
        return f"{log}/{self._newest()[0] + 1}"

    def read_log(self, log: str) -> DataFrame | None:
        """All rows added to a log since it last ended; None if there are none."""
        paths = [path for table, path in self._newest()[1].items() if table.startswith(f"{log}/")]
        return self.spark.read.parquet(*paths) if paths else None

    def publish(self, table: str, path: str) -> DataFrame:
        """Make a staged version current and return it."""
        return self.publish_all({table: path})[table]

    def publish_all(self, paths: dict[str, str]) -> dict[str, DataFrame]:
        """Make several staged versions current together and return them."""
        self.point(paths)
        return {table: self.spark.read.parquet(path) for table, path in paths.items()}

    def write_all(self, frames: dict[str, DataFrame]) -> dict[str, DataFrame]:
        """Write several tables and publish them together once all are written."""
        return self.publish_all({table: self.stage(df, table) for table, df in frames.items()})

    def write(self, df: DataFrame, table: str) -> DataFrame:
        """Write and publish a new version; returns the table read back."""
        return self.publish(table, self.stage(df, table))


def job_store(spark: SparkSession, label: str, root: str | None = None) -> TableStore:
    """Where a job publishes its tables: under ``root``, or a new folder of its own.

    Jobs given the same root continue from each other's tables.
    """
    return TableStore(spark, root or run_dir(spark, label))


def latest_table(spark: SparkSession, folder: str, name: str, columns: list[str], root: str | None = None) -> DataFrame:
    """The newest version of a table under ``root``, or else the one in ``folder``."""
    path = TableStore(spark, root).current_path(name) if root else None
    return spark.read.parquet(path).select(*columns) if path else read_table(spark, folder, name, columns)


def replace_table(store: TableStore, df: DataFrame, name: str) -> DataFrame:
    """Replace a table's contents: a new version becomes current, the old one stays readable.

    Running it twice with the same rows gives the same table.
    """
    return store.write(df, name)
