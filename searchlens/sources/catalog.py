"""Input and output tables that are known by name in schemas of the session's catalog."""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from searchlens.sources.schemas import INPUT_SCHEMAS
from searchlens.sources.tables import Inputs

_PUBLISHING = threading.Lock()


def table_name(schema: str, name: str) -> str:
    return f"`{schema}`.`{name}`"


class CatalogInputs(Inputs):
    """Input tables of the schema ``root``; further columns are ignored."""

    def table(self, name: str) -> DataFrame:
        found = self.spark.table(table_name(self.root, name))
        return found.select(*(F.col(field.name).cast(field.dataType) for field in INPUT_SCHEMAS[name]))


def publish_table(spark: SparkSession, schema: str, name: str, path: str, columns: StructType | None = None) -> None:
    """Let table ``name`` of ``schema`` show the Parquet rows in ``path``, and nothing else.

    A table published before is pointed to the new rows in one step, so readers see either its old or its new rows.
    The old ones keep their folder. Any other table or view of that name is dropped first.
    """
    full = table_name(schema, name)
    columns = columns or spark.read.parquet(path).schema
    with _PUBLISHING:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{schema}`")
        if spark.catalog.tableExists(full):
            kind = spark.catalog.getTable(full).tableType
            provider = None if kind == "VIEW" else spark.sql(f"DESCRIBE TABLE EXTENDED {full}").where("col_name = 'Provider'").first()
            if kind == "EXTERNAL" and provider and provider["data_type"].lower() == "parquet" and spark.table(full).schema == columns:
                spark.sql(f"ALTER TABLE {full} SET LOCATION '{path}'")
                spark.catalog.refreshTable(full)
                return
            spark.sql(f"DROP {'VIEW' if kind == 'VIEW' else 'TABLE'} {full}")
        spark.catalog.createTable(full, path=path, source="parquet", schema=columns)


def attach_inputs(spark: SparkSession, input_dir: str, schema: str) -> None:
    """Make the input tables in folder ``input_dir`` known by name in ``schema``, without copying them."""
    for name, columns in INPUT_SCHEMAS.items():
        publish_table(spark, schema, name, f"{input_dir.rstrip('/')}/{name}.parquet", columns)
