"""Reading the input tables and replacing output tables.

Inputs live as Parquet under one root folder, one ``<name>.parquet`` per
table. Outputs are Parquet folders under a target root, a new one for every
build, and views that show the newest.
"""

from __future__ import annotations

import threading
import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from searchlens.sources.schemas import INPUT_SCHEMAS

_PUBLISHING = threading.Lock()


def scan_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read input table ``name`` under ``root`` with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Inputs:
    """Lazily scanned input tables of one input root."""

    spark: SparkSession
    root: str

    def table(self, name: str) -> DataFrame:
        return scan_table(self.spark, self.root, name)

    @property
    def search_events(self) -> DataFrame:
        return self.table("search_events")

    @property
    def districts(self) -> DataFrame:
        return self.table("districts")

    @property
    def submarket_time_zones(self) -> DataFrame:
        return self.table("submarket_time_zones")

    @property
    def visitors(self) -> DataFrame:
        return self.table("visitors")

    @property
    def attributions(self) -> DataFrame:
        return self.table("attributions")

    @property
    def deliveries(self) -> DataFrame:
        return self.table("deliveries")

    @property
    def vertical_stores(self) -> DataFrame:
        return self.table("vertical_stores")

    @property
    def term_intents(self) -> DataFrame:
        return self.table("term_intents")

    @property
    def usage_archive(self) -> DataFrame:
        return self.table("usage_archive")

    @property
    def dashboard_archive(self) -> DataFrame:
        return self.table("dashboard_archive")


def table_path(target_root: str, name: str) -> str:
    return f"{target_root.rstrip('/')}/{name}"


def new_version(target_root: str, name: str) -> str:
    """A folder for a new version of output table ``name``; later versions sort after earlier ones."""
    return f"{table_path(target_root, name)}/{time.time_ns()}-{uuid.uuid4().hex[:8]}"


def replace_table(df: DataFrame, target_root: str, name: str, partition_by: tuple[str, ...] = (), made_from: str = "") -> str:
    """Build a new version of output table ``name`` and return its folder.

    Each version has a folder of its own, so neither a stopped attempt nor a
    build at the same time touches the rows that others read. Once written, it
    becomes what the view ``name`` shows. Older versions stay until their owner
    removes them. ``made_from`` says what the rows were built from, for
    ``published_version``.
    """
    path = new_version(target_root, name)
    # One shuffle so each partition folder gets its files from one task.
    writer = df.repartition(*partition_by).write.partitionBy(*partition_by) if partition_by else df.write
    writer.parquet(path)
    publish(df.sparkSession, name, path, made_from)
    return path


def _published_schema(spark: SparkSession) -> str:
    return spark.conf.get("searchlens.schema", None) or spark.catalog.currentDatabase()


def publish(spark: SparkSession, name: str, path: str, made_from: str = "") -> None:
    """Show the rows in ``path`` as view ``name`` of the schema that ``searchlens.schema`` names (default: the current one)."""
    schema = _published_schema(spark)
    with _PUBLISHING:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{schema}`")
        spark.sql(f"CREATE OR REPLACE VIEW `{schema}`.`{name}` TBLPROPERTIES ('path' = '{path}', 'made_from' = '{made_from}') "
                  f"AS SELECT * FROM parquet.`{path}`")


def published_version(spark: SparkSession, name: str, made_from: str) -> str | None:
    """Folder of the rows that view ``name`` shows, if they were built from ``made_from``."""
    full = f"`{_published_schema(spark)}`.`{name}`"
    if not spark.catalog.tableExists(full):
        return None
    properties = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {full}").collect()}
    return properties.get("path") if properties.get("made_from") == made_from else None


def replace_partitions(df: DataFrame, path: str, partition_by: tuple[str, ...]) -> None:
    """Replace only the partitions in folder ``path`` that ``df`` has rows for; the rest stay untouched."""
    (df.repartition(*partition_by).write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path))


def latest_version(spark: SparkSession, target_root: str, name: str) -> str | None:
    """Folder of the newest finished version of output table ``name``."""
    jvm = spark.sparkContext._jvm
    found = jvm.org.apache.hadoop.fs.Path(table_path(target_root, name) + "/*/_SUCCESS")
    files = found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(found)
    return max((f.getPath().getParent().toString() for f in files or ()), default=None)


def read_version(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """The rows that a build wrote to ``path``, columns in ``schema`` order if given."""
    if schema is None:
        return spark.read.parquet(path)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def read_materialized(spark: SparkSession, target_root: str, name: str, schema=None) -> DataFrame:
    """The newest version of an output table."""
    return read_version(spark, latest_version(spark, target_root, name), schema)
