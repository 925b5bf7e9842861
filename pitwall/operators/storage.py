"""Stored Parquet tables: snapshot overwrite and the partition-rewrite step.

Plain Parquet has no transactions, so a keyed change to a stored table is done
as: stage the incoming rows (their folders name the partitions they touch),
read only those partitions, apply a pure ``DataFrame -> DataFrame`` change to
them and write the result with Spark's dynamic partition overwrite, which
writes to a job staging folder and swaps the new partitions in at commit.
Partitions the change does not touch are not rewritten.  Whole-table rewrites
(deletes that may empty partitions) stage the new content and then overwrite.
This assumes a single writer per table and is atomic per partition, not
across partitions.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


# Commit task output with one rename instead of two.
COMMITTER_OPTION = "mapreduce.fileoutputcommitter.algorithm.version"
# How Spark names the folder of rows whose partition column is NULL.
_NO_VALUE = "__HIVE_DEFAULT_PARTITION__"


class MergeStats:
    """Row counts of a partition rewrite, taken from what is stored."""

    def __init__(self, observed: dict):
        self.rows_in = observed.pop("__rows", 0)
        self.observed = observed
        self.partitions: list = []
        self.rows_before = 0
        self.rows_after = 0

    @property
    def net_change(self) -> int:
        return self.rows_after - self.rows_before


def _jfs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _jfs(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty if it does not exist)."""
    fs, p = _jfs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def list_files(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """Path, size and change time of every file at or below ``path``."""
    fs, p = _jfs(spark, path)
    found, files = [], fs.listFiles(p, True)
    while files.hasNext():
        f = files.next()
        found.append((f.getPath().toString(), f.getLen(), f.getModificationTime()))
    return sorted(found)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, p = _jfs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, p = _jfs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


class TableStore:
    """A folder of stored tables, one sub-folder per ``layer/name``.

    Folders this instance creates are remembered, so that clean-up of staging
    copies only ever touches what it wrote itself.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._created: set[str] = set()
        self._finish_interrupted()

    # -- replacing stored rows -----------------------------------------------
    # Spark deletes old partitions before it puts new ones in their place. So that a
    # stop in between loses nothing, new content is first written in full elsewhere and
    # marked ready; whoever opens the store next finishes a replacement that is ready
    # but not done.
    def _replace(self, df: DataFrame, layer: str, name: str, partition_by: list[str],
                 whole: bool, also_empty: Iterable = ()) -> int:
        """Replace a table, or the partitions that ``df`` has rows in; returns the rows written.

        Partitions listed in ``also_empty`` that ``df`` has no rows in end up empty.
        """
        pending = f"{self.root}/_pending/{layer}.{name}.{uuid.uuid4().hex}"
        self._created.add(pending)
        writer = df.hint("rebalance", *partition_by) if partition_by else df
        writer.write.option(COMMITTER_OPTION, "2").partitionBy(*partition_by).parquet(f"{pending}/rows")
        plan = {"layer": layer, "name": name, "partition_by": partition_by, "whole": whole,
                "schema": df.schema.jsonValue()}
        if also_empty:
            named = [f"{partition_by[0]}={_NO_VALUE if v is None else v}" for v in also_empty]
            plan["emptied"] = sorted(set(named) - set(list_dirs(self.spark, f"{pending}/rows")))
        write_text(self.spark, f"{pending}/plan", json.dumps(plan))
        write_text(self.spark, f"{pending}/ready/_SUCCESS", "")
        self._swap_in(pending)
        rows = self.spark.read.schema(df.schema).parquet(f"{pending}/rows").count()
        self._delete(pending)
        return rows

    def _swap_in(self, pending: str) -> None:
        plan = json.loads(read_text(self.spark, f"{pending}/plan"))
        rows = self.spark.read.schema(StructType.fromJson(plan["schema"])).parquet(f"{pending}/rows")
        # The staged rows lie together by partition already.
        w = rows.write.mode("overwrite").option(COMMITTER_OPTION, "2")
        if not plan["whole"]:
            w = w.option("partitionOverwriteMode", "dynamic")
        target = self.path(plan["layer"], plan["name"])
        w.partitionBy(*plan["partition_by"]).parquet(target)
        for folder in plan.get("emptied", []):
            if path_exists(self.spark, f"{target}/{folder}"):
                nothing = rows.drop(*plan["partition_by"]).limit(0)
                nothing.write.mode("overwrite").parquet(f"{target}/{folder}")
        write_text(self.spark, f"{pending}/done/_SUCCESS", "")

    def _finish_interrupted(self) -> None:
        for name in list_dirs(self.spark, f"{self.root}/_pending"):
            pending = f"{self.root}/_pending/{name}"
            steps = list_dirs(self.spark, pending)
            if "ready" in steps and "done" not in steps:
                self._swap_in(pending)

    # -- locations ---------------------------------------------------------
    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def exists(self, layer: str, name: str) -> bool:
        return path_exists(self.spark, f"{self.path(layer, name)}/_SUCCESS")

    def read(self, layer: str, name: str, schema=None) -> DataFrame:
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(layer, name))

    def partitions(self, layer: str, name: str) -> list[str]:
        """Partition folder names (``col=value``) of a table."""
        return [d for d in list_dirs(self.spark, self.path(layer, name)) if "=" in d]

    # -- whole-table writes -------------------------------------------------
    def overwrite(self, df: DataFrame, layer: str, name: str,
                  partition_by: Iterable[str] = (), gathered: bool = False) -> None:
        """Replace a table with ``df``, which may read the same table.

        ``gathered`` says that each partition's rows lie together already, so that a
        first write moves none of them.
        """
        partition_by = list(partition_by)
        path = self.path(layer, name)
        if self.exists(layer, name):
            self._replace(df, layer, name, partition_by, whole=True)
            return
        if not path_exists(self.spark, path):
            self._created.add(path)
        writer = df
        if partition_by and not gathered:
            writer = df.hint("rebalance", *partition_by)
        w = writer.write.mode("overwrite").option(COMMITTER_OPTION, "2")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(path)

    def append(self, df: DataFrame, layer: str, name: str,
               partition_by: Iterable[str] = ()) -> None:
        path = self.path(layer, name)
        if not path_exists(self.spark, path):
            self._created.add(path)
        w = df.write.mode("append")
        partition_by = list(partition_by)
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(path)

    def copy(self, src_layer: str, src_name: str, dst_layer: str, dst_name: str,
             partition_by: Iterable[str] = ()) -> None:
        """Write a full copy of a table (a working clone others can change)."""
        self.overwrite(self.read(src_layer, src_name), dst_layer, dst_name, partition_by)

    # -- partition rewrite ---------------------------------------------------
    def merge_partitions(
        self,
        layer: str,
        name: str,
        partition_col: str,
        incoming: DataFrame,
        change: Callable[[DataFrame | None, DataFrame], DataFrame],
        observe: dict | None = None,
        schema=None,
    ) -> MergeStats:
        """Apply a keyed change to the partitions that ``incoming`` falls in.

        ``incoming`` is first written to a staging folder laid out by
        ``partition_col``; the folder names list the touched partitions without
        another job.  ``change(stored, staged)`` receives the stored rows of
        those partitions (``None`` if the table does not exist yet) and the
        staged incoming rows, and returns the complete new content of those
        partitions (every touched partition keeps at least its incoming rows).
        Untouched partitions keep their files.

        ``observe`` maps names to aggregate columns evaluated over the staged
        rows; their values are returned.
        ``schema`` is the stored table's schema (inferred from files if omitted).
        """
        staging = self._staging(layer, name)
        self._write_partitioned(incoming, f"{staging}/in", partition_col, "overwrite")
        staged = self.spark.read.schema(incoming.schema).parquet(f"{staging}/in")
        metrics = {"__rows": F.count(F.lit(1)), **(observe or {})}
        found = staged.agg(*[c.alias(k) for k, c in metrics.items()]).collect()[0]
        stats = MergeStats(found.asDict())
        stats.partitions = self._partition_values(f"{staging}/in", partition_col)
        if not self.exists(layer, name):
            self.overwrite(change(None, staged), layer, name, [partition_col])
            stats.rows_after = self.read(layer, name, schema or incoming.schema).count()
        elif stats.partitions:
            stored = self.read(layer, name, schema).filter(
                F.col(partition_col).isin(stats.partitions))
            stats.rows_before = stored.count()
            stats.rows_after = self._replace(change(stored, staged), layer, name,
                                             [partition_col], whole=False)
        self._delete(staging)
        return stats

    def rewrite(self, layer: str, name: str, change: Callable[[DataFrame], DataFrame],
                partition_by: Iterable[str] = (), schema=None) -> int:
        """Rewrite a whole table as ``change(current rows)``, also emptying partitions.

        Returns the new row count.
        """
        return self._replace(change(self.read(layer, name, schema)), layer, name,
                             list(partition_by), whole=True)

    def replace_partitions(self, df: DataFrame, layer: str, name: str,
                           partition_col: str) -> int:
        """Replace the partitions ``df`` has rows in."""
        if self.exists(layer, name):
            return self._replace(df, layer, name, [partition_col], whole=False)
        # First write: a plain overwrite, which also leaves the _SUCCESS marker.
        self.overwrite(df, layer, name, [partition_col])
        return self.read(layer, name, df.schema).count()

    def set_partitions(self, df: DataFrame, layer: str, name: str, partition_col: str,
                       values: Iterable) -> None:
        """Make ``df`` the content of the listed partitions, also of those it has no rows in."""
        if not self.exists(layer, name):
            self.overwrite(df, layer, name, [partition_col])
            return
        self._replace(df, layer, name, [partition_col], whole=False, also_empty=list(values))

    def _write_partitioned(self, df: DataFrame, path: str, partition_col: str, mode: str,
                           dynamic: bool = False, rebalance: bool = True) -> None:
        if rebalance:
            df = df.hint("rebalance", partition_col)
        w = df.write.mode(mode).option(COMMITTER_OPTION, "2")
        if dynamic:
            w = w.option("partitionOverwriteMode", "dynamic")
        w.partitionBy(partition_col).parquet(path)

    def _staging(self, layer: str, name: str) -> str:
        staging = f"{self.root}/_staging/{layer}/{name}/{uuid.uuid4().hex}"
        self._created.add(staging)
        return staging

    def _partition_values(self, path: str, partition_col: str) -> list:
        prefix = f"{partition_col}="
        values = []
        for d in list_dirs(self.spark, path):
            if d.startswith(prefix):
                text = d[len(prefix):]
                if text == _NO_VALUE:
                    continue
                values.append(int(text) if text.lstrip("-").isdigit() else text)
        return sorted(values)

    def _delete(self, path: str) -> None:
        owner = next((c for c in self._created if path == c or path.startswith(c + "/")), None)
        if owner is None:
            raise PermissionError(f"refusing to delete {path}: not created by this store")
        fs, p = _jfs(self.spark, path)
        if fs.exists(p):
            fs.delete(p, True)
