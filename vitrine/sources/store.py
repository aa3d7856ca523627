"""Table storage on a shared file system with commit markers.

Parquet has no transactions, so each write goes to a fresh directory and
becomes visible only when a small marker file is written under the table's
``_commits`` folder afterwards. Readers see committed data only: a job stopped
mid-write leaves an uncommitted directory that no reader lists, and the
previous complete version stays current.

* Snapshot tables (Silver, Gold) keep every committed version; readers take
  the latest.
* Append tables (Bronze, the audit log, quarantine) are the union of all
  committed units.

File operations go through the Hadoop FileSystem API, so the root may be any
path the cluster can write (HDFS, object stores, a shared mount).
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._path = jvm.org.apache.hadoop.fs.Path
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._path(self.root).getFileSystem(conf)

    # paths and markers
    def table_dir(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}"

    def _commit_dir(self, layer: str, table: str) -> str:
        return f"{self.table_dir(layer, table)}/_commits"

    def commits(self, layer: str, table: str) -> list[dict]:
        """Committed units or versions of a table, oldest first."""
        d = self._path(self._commit_dir(layer, table))
        if not self._fs.exists(d):
            return []
        out = []
        for st in self._fs.listStatus(d):
            name = st.getPath().getName()
            if not name.endswith(".json"):
                continue
            stream = self._fs.open(st.getPath())
            try:
                reader = self.spark.sparkContext._jvm.java.io.BufferedReader(
                    self.spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
                )
                text = reader.readLine()
            finally:
                stream.close()
            out.append(json.loads(text))
        return sorted(out, key=lambda m: m["seq"])

    def _write_marker(self, layer: str, table: str, meta: dict) -> None:
        path = self._path(f"{self._commit_dir(layer, table)}/{meta['seq']:010d}.json")
        out = self._fs.create(path, False)
        try:
            out.write(bytearray(json.dumps(meta).encode("utf-8")))
        finally:
            out.close()

    def _next_seq(self, layer: str, table: str) -> int:
        c = self.commits(layer, table)
        return (c[-1]["seq"] + 1) if c else 1

    # writes
    def write(
        self, df: DataFrame, layer: str, table: str, meta: dict | None = None, partition_by=None,
        sort_within=None, before_commit=None,
    ) -> dict:
        """Write ``df`` to a new directory of the table and commit it.

        ``before_commit(path)`` runs between the data write and the marker;
        raising there leaves the write invisible.
        """
        seq = self._next_seq(layer, table)
        path = f"{self.table_dir(layer, table)}/part-{seq:010d}-{uuid.uuid4().hex[:8]}"
        writer = df
        if sort_within:
            writer = writer.sortWithinPartitions(*sort_within)
        w = writer.write.mode("errorifexists").option("compression", "zstd")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(path)
        if before_commit is not None:
            before_commit(path)
        marker = dict(meta or {}, seq=seq, path=path)
        self._write_marker(layer, table, marker)
        return marker

    # reads
    def exists(self, layer: str, table: str) -> bool:
        return bool(self.commits(layer, table))

    def read_latest(self, layer: str, table: str) -> DataFrame | None:
        """The last committed version of a snapshot table, or None."""
        c = self.commits(layer, table)
        if not c:
            return None
        return self.spark.read.parquet(c[-1]["path"])

    def read_newest(self, layer: str, table: str, by: tuple[str, ...]) -> DataFrame | None:
        """Union of the newest committed unit for each combination of the markers ``by``, or None.

        A repeated batch thus replaces what it wrote before.
        """
        newest = {tuple(m.get(k) for k in by): m["path"] for m in self.commits(layer, table)}
        return self.spark.read.parquet(*newest.values()) if newest else None

    def read_all(self, layer: str, table: str, schema=None) -> DataFrame | None:
        """Union of every committed unit of an append table, or None."""
        c = self.commits(layer, table)
        if not c:
            return None
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(*[m["path"] for m in c])
