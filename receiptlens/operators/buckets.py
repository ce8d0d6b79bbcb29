"""A current-state table in buckets, of which a batch rewrites only those that it touches.

Rows lie in buckets by a hash of their key, under ``version=N/_bucket=B`` of the table's
folder. A manifest for each version names the newest files of every bucket, so an update
writes the buckets that its changes fall into and points to the old files for all others.
Readers see a version once its manifest is there. A repeated update reads the version before
its own again and writes the same files, so a batch may be replayed at any time.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BUCKETS = 32


class BucketedTable:
    """A table under ``root`` whose rows are found by ``key``; the same arguments open it again.

    ``buckets`` should leave each with a few hundred megabytes; it is fixed once there is data.
    """

    def __init__(self, spark: SparkSession, root: str, key: Sequence[str], schema: T.StructType, buckets: int = BUCKETS) -> None:
        self.spark, self.root, self.key, self.schema, self.buckets = spark, root.rstrip("/"), list(key), schema, buckets
        self._written: set[str] = set()  # bucket folders that this object wrote

    def _path(self, *parts: object):
        return self.spark._jvm.org.apache.hadoop.fs.Path("/".join([self.root, *map(str, parts)]))

    def _files(self):
        return self._path().getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self.key), F.lit(self.buckets)).cast("int")

    def _manifest(self, before: int | None = None) -> dict[str, int]:
        """The version of each filled bucket in the newest version, or in the newest one below ``before``."""
        files, folder = self._files(), self._path("manifests")
        if not files.exists(folder):
            return {}
        versions = [int(f.getPath().getName()) for f in files.listStatus(folder)]
        newest = max((v for v in versions if before is None or v < before), default=None)
        if newest is None:
            return {}
        stream = files.open(self._path("manifests", newest))
        try:
            return json.loads(bytes(stream.readAllBytes()).decode())
        finally:
            stream.close()

    def read(self, only: Sequence[int] | None = None, before: int | None = None) -> DataFrame:
        """The newest rows, or those of some buckets, or of the newest version below ``before``."""
        paths = [f"{self.root}/version={v}/_bucket={b}" for b, v in self._manifest(before).items() if only is None or int(b) in only]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def touched(self, changes: DataFrame) -> list[int]:
        """The buckets that ``changes`` fall into."""
        return [row[0] for row in changes.select(self._bucket()).distinct().collect()]

    def update(self, version: int, changes: DataFrame, merge: Callable[[DataFrame, DataFrame], DataFrame]) -> list[int]:
        """Write ``merge(rows, changes)`` in place of the rows of all buckets that ``changes`` touch; return these.

        ``changes`` holds the key's columns and is read more than once, so it should be a written table.
        """
        only, known = self.touched(changes), self._manifest(version)
        merged = merge(self.read(only, version), changes).select(*self.schema.names, self._bucket().alias("_bucket"))
        merged.hint("rebalance", "_bucket").write.mode("overwrite").partitionBy("_bucket").parquet(f"{self.root}/version={version}")
        files = self._files()
        names = [f.getPath().getName() for f in files.listStatus(self._path(f"version={version}"))]
        filled = {name.removeprefix("_bucket="): version for name in names if name.startswith("_bucket=")}
        manifest = {b: v for b, v in known.items() if int(b) not in only} | filled
        target = files.create(self._path("manifests", version), True)
        target.write(bytearray(json.dumps(manifest).encode()))
        target.close()
        self._written |= {f"version={version}/_bucket={b}" for b in filled}
        needed = {f"version={v}/_bucket={b}" for m in (known, manifest) for b, v in m.items()}
        for old in self._written - needed:
            files.delete(self._path(old), True)
        self._written &= needed
        return only
