"""A keyed table that is updated in place while others read it.

The rows are dealt into buckets by their key. An update is first appended as a small delta folder; once there are
several, or when asked to, they are merged into the buckets that they touch, and the other buckets stay as
they are. A version file names the folders that make up the table. It appears by a single rename, so readers see the
table before or after an update, and an update that is stopped half-way has changed nothing. So
reading costs the same after a thousand updates as after ten.

There may be many readers but only one writer at a time. Folders of earlier versions are kept for running readers.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

NEW = {"buckets": {}, "deltas": [], "applied": -1}


class VersionedTable:
    """The table under ``root``, with one row per ``key``.

    ``combine`` reduces several rows of a key to one; the order in which rows arrive must not matter to it,
    nor whether a row arrives twice. ``schema`` is that of the stored rows.
    """

    def __init__(
        self, spark: SparkSession, root: str, key: str, schema: str, combine: Callable[[DataFrame], DataFrame], buckets: int = 64, max_deltas: int = 10
    ):
        self.spark, self.root, self.key, self.schema, self.combine = spark, root.rstrip("/"), key, schema, combine
        self.buckets, self.max_deltas = buckets, max_deltas

    def _path(self, name: str):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
        return path, path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def version(self) -> tuple[int, dict]:
        """The number and the content of the newest version file; 0 for a table that has none yet."""
        folder, files = self._path("versions")
        names = [f.getPath().getName() for f in files.listStatus(folder)] if files.exists(folder) else []
        number = max((int(n) for n in names if n.isdigit()), default=0)
        if not number:
            return 0, NEW
        stream = files.open(self._path(f"versions/{number}")[0])
        try:
            return number, json.loads(self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def _switch(self, number: int, content: dict) -> None:
        waiting, files = self._path(f"versions/waiting-{uuid.uuid4().hex}")
        target = self._path(f"versions/{number}")[0]
        stream = files.create(waiting, False)
        stream.write(bytearray(json.dumps(content).encode()))
        stream.close()
        if files.exists(target) or not files.rename(waiting, target):
            raise RuntimeError(f"version {number} of {self.root} was written by someone else")

    def _rows(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*(f"{self.root}/{f}" for f in folders))

    def read(self) -> DataFrame:
        """The newest version's rows, one for each key."""
        _, now = self.version()
        rows = self._rows([*now["buckets"].values(), *now["deltas"]])
        return self.combine(rows) if now["deltas"] else rows

    def update(self, rows: DataFrame, batch_id: int | None = None, merge: bool = False) -> None:
        """Combine ``rows`` into the table; a batch whose id is not above the last one was applied before and is skipped."""
        number, now = self.version()
        if batch_id is not None and batch_id <= now["applied"]:
            return
        applied = now["applied"] if batch_id is None else batch_id
        if merge and not now["buckets"] and not now["deltas"]:  # the first load
            self._switch(number + 1, {"buckets": self._dealt(self.combine(rows)), "deltas": [], "applied": applied})
            return
        delta = f"data/{uuid.uuid4().hex}"
        self.combine(rows).write.parquet(f"{self.root}/{delta}")
        after = {**now, "deltas": [*now["deltas"], delta], "applied": applied}
        if merge or len(after["deltas"]) > self.max_deltas:
            after |= self._merged(after)
        self._switch(number + 1, after)

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).alias("bucket")

    def _dealt(self, rows: DataFrame) -> dict[str, str]:
        """Write ``rows`` as new bucket folders, and name them."""
        data = f"data/{uuid.uuid4().hex}"
        rows.select("*", self._bucket()).repartition("bucket").write.partitionBy("bucket").parquet(f"{self.root}/{data}")
        folder, files = self._path(data)
        names = [f.getPath().getName() for f in files.listStatus(folder) if f.isDirectory()]
        return {name.removeprefix("bucket="): f"{data}/{name}" for name in names if name.startswith("bucket=")}

    def _merged(self, now: dict) -> dict:
        """The buckets after all deltas are merged into those that they touch. Rows that bring nothing new touch none."""
        bucket = self._bucket()
        deltas = self.combine(self._rows(now["deltas"]))
        reached = [str(r["bucket"]) for r in deltas.select(bucket).distinct().collect()]  # never more than there are buckets
        old = self._rows([now["buckets"][b] for b in reached if b in now["buckets"]])
        both = self.combine(old.unionByName(deltas))
        content = F.xxhash64(*both.columns).alias("content")
        changed = both.select(self.key, content).join(old.select(self.key, content), [self.key, "content"], "left_anti").select(bucket).distinct()
        touched = [r["bucket"] for r in changed.collect()]
        written = self._dealt(both.where(bucket.isin(touched))) if touched else {}
        return {"buckets": now["buckets"] | written, "deltas": []}
