"""A run table that is updated by writing complete new versions.

Parquet files cannot be rewritten in place, and a job cannot overwrite the folder it is reading. The run
table is therefore a folder of ``version=<n>`` sub-folders, each a complete copy of the table; an update
writes version n + 1 from version n, and readers read the greatest version. Nothing is deleted, so an
interrupted update leaves the previous version readable, and older versions remain for audit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkfeat.operators.registry import run_metrics_upsert
from sparkfeat.schemas import TRAINING_RUNS
from sparkfeat.sources.files import path_exists


class RunTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _versions(self) -> list[int]:
        if not path_exists(self.spark, self.path):
            return []
        jvm = self.spark.sparkContext._jvm
        root = jvm.org.apache.hadoop.fs.Path(self.path)
        fs = root.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        names = [s.getPath().getName() for s in fs.listStatus(root) if s.isDirectory()]
        done = [n for n in names if n.startswith("version=") and fs.exists(jvm.org.apache.hadoop.fs.Path(f"{self.path}/{n}/_SUCCESS"))]
        return sorted(int(n.split("=", 1)[1]) for n in done)

    def version(self) -> int:
        versions = self._versions()
        return versions[-1] if versions else 0

    def read(self) -> DataFrame:
        current = self.version()
        if current == 0:
            return self.spark.createDataFrame([], TRAINING_RUNS)
        return self.spark.read.schema(TRAINING_RUNS).parquet(f"{self.path}/version={current}")

    def write_next(self, rows: DataFrame) -> int:
        nxt = self.version() + 1
        rows.select(*TRAINING_RUNS.fieldNames()).write.mode("errorifexists").parquet(f"{self.path}/version={nxt}")
        return nxt

    def upsert_metrics(self, evaluated: DataFrame) -> int:
        """Merge evaluated metrics into the newest version and write the result as the next version."""
        return self.write_next(run_metrics_upsert(self.read(), evaluated))
