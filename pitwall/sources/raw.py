"""Readers of raw deliveries.

Two layouts are supported, both read with the declared schema of each dataset
(never inferred) and both returning the raw camelCase columns plus
``file_date``:

* :class:`FolderDeliveries` — the feed's own layout, one dated folder per
  delivery holding CSV files, JSON-lines files, multi-line JSON arrays and
  folders of headerless CSV or JSON parts.
* :class:`TableDeliveries` — one columnar table per dataset that already
  carries ``file_date``; a delivery is the rows with that date, and the date
  filter is pushed into the Parquet scan.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.operators.storage import list_dirs
from pitwall.sources.datasets import BY_NAME, DATASETS, DatasetSpec

_DATE_DIR = re.compile(r"^\d{4}-\d{2}-\d{2}$")


def with_file_date(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField("file_date", T.StringType())])


def read_feed_file(spark: SparkSession, spec: DatasetSpec, path: str) -> DataFrame:
    """Read one dataset file or folder of parts in the feed format, typed."""
    reader = spark.read.schema(spec.schema)
    for k, v in spec.options.items():
        reader = reader.option(k, v)
    if spec.file_format == "csv":
        return reader.csv(path)
    return reader.json(path)


def read_csv_untyped(spark: SparkSession, path: str) -> DataFrame:
    """CSV with no schema and no header: string columns ``_c0, _c1, ...``."""
    return spark.read.csv(path)


def read_json_inferred(spark: SparkSession, path: str) -> DataFrame:
    """JSON lines with the schema taken from the data (exploration only)."""
    return spark.read.json(path)


class FolderDeliveries:
    """Deliveries stored as ``<root>/<yyyy-MM-dd>/<dataset file or folder>``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def file_dates(self) -> list[str]:
        return [d for d in list_dirs(self.spark, self.root) if _DATE_DIR.match(d)]

    def read(self, dataset: str, file_date: str | None = None) -> DataFrame:
        spec = BY_NAME[dataset]
        if file_date is not None:
            df = read_feed_file(self.spark, spec, f"{self.root}/{file_date}/{spec.path}")
            return df.withColumn("file_date", F.lit(file_date))
        # All deliveries at once: the date is the name of the delivery folder.
        df = read_feed_file(self.spark, spec, f"{self.root}/*/{spec.path}")
        date = F.regexp_extract(F.col("_metadata.file_path"), r"/(\d{4}-\d{2}-\d{2})/", 1)
        return df.select("*", date.alias("file_date"))


class TableDeliveries:
    """Deliveries stored as one Parquet table per dataset with a ``file_date`` column."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir.rstrip("/")

    def table_path(self, dataset: str) -> str:
        return f"{self.tables_dir}/{dataset}.parquet"

    def file_dates(self) -> list[str]:
        """Every delivery date found in any dataset (one small job)."""
        dates = reduce(DataFrame.union, [self.read(spec.name).select("file_date") for spec in DATASETS])
        return sorted({r[0] for r in dates.distinct().collect() if r[0] is not None})

    def read(self, dataset: str, file_date: str | None = None) -> DataFrame:
        spec = BY_NAME[dataset]
        df = self.spark.read.schema(with_file_date(spec.schema)).parquet(self.table_path(dataset))
        if file_date is not None:
            df = df.filter(F.col("file_date") == F.lit(file_date))
        return df


def _drop(spark: SparkSession, name: str) -> None:
    """Drop a catalog table or view entry (external files are left in place)."""
    if spark.catalog.tableExists(name):
        kind = spark.catalog.getTable(name).tableType
        spark.sql(f"DROP {'VIEW' if kind == 'VIEW' else 'TABLE'} {name}")


def register_raw_tables(spark: SparkSession, database: str, deliveries, location: str) -> list[str]:
    """Create a raw database with one external table per dataset.

    The tables only point at the delivery files; dropping the database leaves
    the files in place.  Each table has the dataset's declared schema plus
    ``file_date``.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    names = []
    for spec in DATASETS:
        name = f"{database}.{spec.name}"
        _drop(spark, name)
        _drop(spark, f"{name}_files")
        if isinstance(deliveries, TableDeliveries):
            ddl = with_file_date(spec.schema).toDDL()
            spark.sql(f"CREATE TABLE {name} ({ddl}) USING parquet "
                      f"LOCATION '{deliveries.table_path(spec.name)}'")
        else:
            # Feed folders are not laid out as key=value partitions, so the
            # delivery date is taken from the file path in a view.
            ddl = spec.schema.toDDL()
            opts = ", ".join(f"{k} '{v}'" for k, v in spec.options.items())
            opts = (opts + ", " if opts else "") + f"path '{deliveries.root}/*/{spec.path}'"
            spark.sql(f"CREATE TABLE {name}_files ({ddl}) USING {spec.file_format} "
                      f"OPTIONS ({opts})")
            cols = ", ".join(f"`{f.name}`" for f in spec.schema.fields)
            spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT {cols}, "
                      f"regexp_extract(_metadata.file_path, '/(\\\\d{{4}}-\\\\d{{2}}-\\\\d{{2}})/', 1) "
                      f"AS file_date FROM {name}_files")
        names.append(name)
    return names
