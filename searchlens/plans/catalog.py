"""The daily refresh from named tables to named tables.

Each build first writes its rows to a new folder. Only then does the table of
its name show them, so a build that fails leaves the earlier table in place.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchlens.config import BUCKET_TABLE, DASHBOARD_TABLE, DEFAULT, USAGE_TABLE, SearchConfig
from searchlens.plans.refresh import Refresh
from searchlens.sources.catalog import CatalogInputs, publish_table, table_name
from searchlens.sources.tables import new_version


@dataclass
class CatalogRefresh(Refresh):
    """A refresh whose tables appear in ``target_schema``."""

    target_schema: str = "default"

    def written(self, name: str) -> DataFrame:
        return self.spark.table(table_name(self.target_schema, name))

    def _write(self, df: DataFrame, name: str, partition_by: tuple[str, ...] = ()) -> tuple:
        self.on_write(name)
        path = new_version(self.target_root, name)
        # Rows of one partition value lie in few files, whose statistics let readers skip the others.
        (df.repartitionByRange(*partition_by).sortWithinPartitions(*partition_by) if partition_by else df).write.parquet(path)
        publish_table(self.spark, self.target_schema, name, path)
        return (name, "written", self.written(name).count())


def catalog_refresh(spark: SparkSession, source_schema: str, target_schema: str, target_root: str, cfg: SearchConfig = DEFAULT) -> DataFrame:
    """Refresh the three dashboard tables of ``target_schema`` from the input tables of ``source_schema``.

    ``target_root`` is the folder for their files. Returns ``table_name,
    row_count, search_sessions`` of each table as found by name. Without any
    row in the intent table, only the usage table is published and the run
    ends with ``IntentsNotReady``.
    """
    refresh = CatalogRefresh(CatalogInputs(spark, source_schema), target_root, cfg, target_schema=target_schema)
    refresh.run()
    found = [refresh.written(name).agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count"), F.sum("search_sessions").alias("search_sessions"))
             for name in (BUCKET_TABLE, USAGE_TABLE, DASHBOARD_TABLE)]
    return found[0].union(found[1]).union(found[2])
