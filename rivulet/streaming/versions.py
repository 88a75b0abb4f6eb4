"""Tables that micro-batches write anew: what one leaves to the next, and what readers see."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


class Versions:
    """A table with one version per micro-batch, in ``root/batch_id=<n>``.

    A version counts once it is complete. It then never changes: when a micro-batch runs again after
    a failure, a complete version stays and only an unfinished one is written over. With ``keep``,
    older versions that this object wrote are removed again, so a long stream needs no more room
    than ``keep`` versions and up to as many for each restart.
    """

    def __init__(self, spark: SparkSession, root: str, keep: int | None = None, fmt: str = "parquet") -> None:
        self.spark, self.root, self.keep, self.fmt = spark, root.rstrip("/"), keep, fmt
        self.written: list[str] = []

    def path(self, batch_id: int) -> str:
        return f"{self.root}/batch_id={batch_id}"

    def _storage(self, path: str):
        place = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return place.getFileSystem(self.spark._jsc.hadoopConfiguration()), place

    def complete(self, batch_id: int) -> bool:
        files, place = self._storage(f"{self.path(batch_id)}/_SUCCESS")
        return files.exists(place)

    def read(self, batch_id: int, schema: T.StructType | None = None) -> DataFrame:
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.format(self.fmt).load(self.path(batch_id))

    def save(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write the version of a micro-batch, unless it is complete already, and read it back."""
        if not self.complete(batch_id):
            df.write.mode("overwrite").format(self.fmt).save(self.path(batch_id))
            self.written.append(self.path(batch_id))
        while self.keep and len(self.written) > self.keep:
            files, place = self._storage(self.written.pop(0))
            files.delete(place, True)
        return self.read(batch_id, df.schema)

    def newest(self) -> int | None:
        """The last micro-batch with a complete version."""
        files, place = self._storage(f"{self.root}/batch_id=*/_SUCCESS")
        found = files.globStatus(place) or []
        return max((int(f.getPath().getParent().getName().split("=")[1]) for f in found), default=None)


def current(spark: SparkSession, folder: str) -> DataFrame:
    """The newest complete version of a table that a stream replaces, as one consistent answer."""
    versions = Versions(spark, folder)
    newest = versions.newest()
    if newest is None:
        raise FileNotFoundError(f"no complete version in {folder}")
    return versions.read(newest)
