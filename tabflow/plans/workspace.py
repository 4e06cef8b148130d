"""Where a job run keeps its outputs: prepared tables, models, run records,
the versions table, the drift event log, reports and streaming progress.

A workspace is a folder in shared storage. The registry view combines a given
versions table (read-only) with the rows this workspace appended.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tabflow.session import new_run_folder, path_join
from tabflow.sources.tables import MODEL_VERSIONS_SCHEMA


@dataclass(frozen=True)
class Workspace:
    root: str

    @classmethod
    def fresh(cls, spark: SparkSession, label: str) -> "Workspace":
        """A new, empty workspace under the session's checkpoint folder."""
        return cls(new_run_folder(spark, label))

    @property
    def prepared(self) -> str:
        return path_join(self.root, "prepared")

    def model(self, name: str) -> str:
        return path_join(self.root, "models", name)

    @property
    def runs(self) -> str:
        return path_join(self.root, "runs")

    @property
    def registry(self) -> str:
        return path_join(self.root, "registry")

    @property
    def events(self) -> str:
        return path_join(self.root, "events")

    @property
    def reports(self) -> str:
        return path_join(self.root, "reports")

    def stream(self, name: str) -> str:
        return path_join(self.root, "streams", name)


def read_if_exists(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing was written there yet."""
    try:
        reader = spark.read.schema(schema) if schema is not None else spark.read
        return reader.parquet(path)
    except AnalysisException:
        return None


def registry_view(spark: SparkSession, ws: Workspace, base: DataFrame | None = None) -> DataFrame:
    """Versions known to this workspace: ``base`` plus every row appended here."""
    appended = read_if_exists(spark, ws.registry, MODEL_VERSIONS_SCHEMA)
    frames = [f for f in (base, appended) if f is not None]
    if not frames:
        return spark.createDataFrame([], MODEL_VERSIONS_SCHEMA)
    out = frames[0].select(*MODEL_VERSIONS_SCHEMA.names)
    for f in frames[1:]:
        out = out.unionByName(f.select(*MODEL_VERSIONS_SCHEMA.names))
    return out
