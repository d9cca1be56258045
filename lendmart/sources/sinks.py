"""Sinks: the layered warehouse (one catalog namespace per layer) and CSV exports."""

from __future__ import annotations

import re
import threading
import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lendmart.session import warehouse_root

LAYERS = ("raw", "staging", "dwh", "mart")

# Catalog changes are serialized: tables of one build may be written from several threads.
_CATALOG_LOCK = threading.Lock()


@dataclass
class Warehouse:
    """Tables stored as Parquet under ``root/<layer>/<table>`` and registered in the
    session catalog as ``<layer>.<table>``, where the catalog's name has ``_`` for every
    character that it doesn't allow.

    ``replace`` writes a new version folder and then points the catalog at it. Readers of
    the version before keep their files, a write that stops leaves it current, and a rerun
    never appends. Old versions stay until someone removes them.
    """

    spark: SparkSession
    root: str

    @classmethod
    def for_session(cls, spark: SparkSession) -> "Warehouse":
        return cls(spark, warehouse_root(spark))

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def replace(self, df: DataFrame, layer: str, name: str,
                partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as ``layer.name``, replacing any earlier contents, and return
        the stored table."""
        if layer not in LAYERS:
            raise ValueError(f"unknown layer {layer!r}; expected one of {LAYERS}")
        path = f"{self.path(layer, name)}/v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        writer = df.write.format("parquet")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(path)
        self._register(layer, name, path)
        return self.spark.read.parquet(path)

    def current_version(self, layer: str, name: str) -> str | None:
        """The folder of the table's last complete write, None if there is none."""
        hadoop = self.spark.sparkContext._jvm.org.apache.hadoop.fs
        done = hadoop.Path(f"{self.path(layer, name)}/v*/_SUCCESS")
        found = done.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).globStatus(done)
        return max((str(f.getPath().getParent()) for f in found or ()), default=None)

    def _register(self, layer: str, name: str, path: str) -> None:
        escaped = path.replace("'", "\\'")
        with _CATALOG_LOCK:
            ident = f"{layer}.`{re.sub('[^A-Za-z0-9_]', '_', name)}`"
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer}")
            self.spark.sql(f"DROP TABLE IF EXISTS {ident}")
            self.spark.sql(f"CREATE TABLE {ident} USING parquet LOCATION '{escaped}'")

    def table(self, layer: str, name: str) -> DataFrame:
        path = self.current_version(layer, name)
        if path is None:
            raise FileNotFoundError(f"no table {layer}.{name} under {self.root}")
        return self.spark.read.parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write a folder of CSV part files, replacing earlier ones: one header row per file,
    no index column, an empty field for NULL, and fields holding commas or quotes quoted
    with doubled quotes."""
    (df.write.mode("overwrite")
       .option("header", True)
       .option("nullValue", "")
       .option("emptyValue", '""')
       .option("quote", '"')
       .option("escape", '"')
       .csv(path))
