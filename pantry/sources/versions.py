"""Tables that are replaced as a whole, by writing a new version beside the old one, and
tables that grow by one folder for each batch of a stream.

A version counts once Spark has marked its write as complete, so readers see the old
rows or the new ones, also after a failed run.  Older versions stay where they are;
remove them by the retention rules of your storage.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import _parse_datatype_string

from pantry.sources.store import path_exists, write_by_day


def complete_versions(spark: SparkSession, path: str) -> list[str]:
    """Folders of the complete versions of the table at ``path``, oldest first."""
    if not path_exists(spark, path):
        return []
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    versions = sorted(f"{path}/{status.getPath().getName()}" for status in files.listStatus(folder))
    return [v for v in versions if path_exists(spark, f"{v}/_SUCCESS")]


def replace_table(df: DataFrame, path: str) -> None:
    """Make the rows of ``df`` the content of the table at ``path``."""
    versions = complete_versions(df.sparkSession, path)
    number = int(versions[-1].rsplit("/", 1)[1].split("-")[0]) + 1 if versions else 1
    df.write.parquet(f"{path}/{number:08d}-{uuid.uuid4().hex}")


def read_latest(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete version of the table at ``path``."""
    versions = complete_versions(spark, path)
    if not versions:
        raise FileNotFoundError(f"no complete version of a table at {path}")
    return spark.read.parquet(versions[-1])


class BatchTable:
    """A table that grows by one folder for each batch, partitioned by ``event_day``.

    A folder counts once its write is complete and is never changed afterwards: a batch
    that runs again keeps what it has, or writes beside the unfinished folder.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark, self.path, self.schema = spark, path, schema

    def _folders(self) -> list[tuple[int, str]]:
        """Number and folder of every complete batch."""
        return [(int(folder.rsplit("batch=", 1)[1].split("-")[0]), folder)
                for folder in complete_versions(self.spark, self.path)]

    def read(self, wanted: Callable[[int], bool] = lambda batch: True) -> DataFrame:
        """The rows of all batches, or of those whose number is ``wanted``."""
        folders = [folder for batch, folder in self._folders() if wanted(batch)]
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        columns = _parse_datatype_string(self.schema).names
        return (self.spark.read.schema(self.schema).option("basePath", self.path).parquet(*folders)
                .select(*columns))

    def add(self, batch: int, rows: Callable[[], DataFrame]) -> DataFrame:
        """Write ``rows()`` as the rows of ``batch``, unless it has them; return them as stored."""
        if batch not in dict(self._folders()):
            write_by_day(rows(), f"{self.path}/batch={batch:08d}-{uuid.uuid4().hex}", "append")
        return self.read(lambda number: number == batch)
