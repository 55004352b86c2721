"""Tables that are replaced as a whole, version by version.

Each update writes the new table into a folder of its own and then commits it
with a small marker.  Readers take the last committed version, so they never
see half an update, and tables read earlier stay as they were.  An update
that fails, or loses its race against another one, leaves the table unchanged.

    <path>/data/<version>-<unique name>   the rows of one version
    <path>/commits/<version>              names that folder
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


class VersionedTable:
    """A table at ``path``, in a folder that all executors share."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def version(self) -> int:
        """The last committed version, 0 for a table without any."""
        commits = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/commits/*/_SUCCESS")
        found = commits.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(commits)
        return max((int(f.getPath().getParent().getName()) for f in found), default=0)

    def read(self, version: int | None = None) -> DataFrame:
        """The rows of a version, by default the last one."""
        version = version or self.version()
        if not version:
            raise ValueError(f"no version of {self.path} has been committed")
        folder = self.spark.read.text(f"{self.path}/commits/{version}").first()["value"]
        return self.spark.read.parquet(f"{self.path}/data/{folder}")

    def commit(self, rows: DataFrame, after: int | None = None) -> DataFrame:
        """Make ``rows`` the version that follows ``after`` (default: the last one) and return it as stored.

        Fails when another update has committed that version meanwhile.
        """
        version = (self.version() if after is None else after) + 1
        folder = f"{version}-{uuid.uuid4().hex[:12]}"
        rows.write.parquet(f"{self.path}/data/{folder}")
        marker = self.spark.createDataFrame([(folder,)], "value string").coalesce(1)
        marker.write.mode("errorifexists").text(f"{self.path}/commits/{version}")
        return self.read(version)

    def update(self, change: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Commit ``change`` of the last version's rows and return the new version."""
        version = self.version()
        return self.commit(change(self.read(version)), version)
