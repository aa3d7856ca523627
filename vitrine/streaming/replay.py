"""Arrival-ordered replay of a feed as a file stream, and an idempotent keyed sink.

``stage_arrivals`` writes a feed once, one Parquet partition per arrival step
(all rows sharing ``received_at``), and stamps each file's modification time
with its arrival time. A file stream source then hands out files oldest first,
so micro-batches follow arrival order however many steps each one holds.

``KeyedSink`` is the target of ``foreachBatch``: each micro-batch is appended
once under its batch id (a replayed batch after a restart is skipped), and
readers take the newest row per key, which turns the appends into upserts
without rewriting stored rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.sources.store import TableStore

STEP = "arrival_step"
_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


def stage_arrivals(df: DataFrame, landing_dir: str) -> T.StructType:
    """Write ``df`` partitioned by arrival step and order the files by arrival; returns the stream schema."""
    spark = df.sparkSession
    staged = df.withColumn(STEP, F.date_format("received_at", "yyyyMMddHHmmss").cast("long"))
    staged.repartition(STEP).write.partitionBy(STEP).parquet(landing_dir)
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(landing_dir)
    fs = root.getFileSystem(conf)
    files = fs.listFiles(root, True)
    while files.hasNext():
        st = files.next()
        path = st.getPath()
        parent = path.getParent().getName()
        if not path.getName().endswith(".parquet") or not parent.startswith(STEP + "="):
            continue
        step = dt.datetime.strptime(parent.split("=", 1)[1], "%Y%m%d%H%M%S")
        millis = int(step.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
        fs.setTimes(path, millis, -1)
    return staged.schema


def read_arrivals(spark: SparkSession, landing_dir: str, schema: T.StructType, files_per_batch: int) -> DataFrame:
    """The staged feed as a stream, oldest arrival first, ``files_per_batch`` steps per micro-batch."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", False)
        .parquet(landing_dir)
    )


def run_available(stream: DataFrame, sink, checkpoint_dir: str, output_mode: str = "update") -> None:
    """Process everything available now through ``sink(batch_df, batch_id)``, then stop.

    State has a row per key for good, more than executors can hold as objects, so it lives in RocksDB on their disks
    unless the session names another state store.
    """
    conf = stream.sparkSession.conf
    chosen = _STATE_STORE in conf.getAll
    if not chosen:
        conf.set(_STATE_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        # A query keeps the settings that it starts with.
        q = (
            stream.writeStream.outputMode(output_mode)
            .foreachBatch(sink)
            .option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True)
            .start()
        )
    finally:
        if not chosen:
            conf.unset(_STATE_STORE)
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


class KeyedSink:
    """Append-once micro-batch sink with newest-row-per-key reads."""

    def __init__(self, store: TableStore, table: str, keys: list[str]):
        self.store, self.table, self.keys = store, table, keys

    def committed_batches(self) -> set[int]:
        return {m["batch"] for m in self.store.commits("stream", self.table)}

    def __call__(self, df: DataFrame, batch_id: int) -> None:
        if batch_id in self.committed_batches():
            # Its rows are stored already, but the stream's own state still has to take in the repeated batch.
            df.write.format("noop").mode("overwrite").save()
            return
        self.store.write(df.withColumn("_batch", F.lit(batch_id).cast("long")), "stream", self.table,
                         {"batch": batch_id})

    def read(self) -> DataFrame | None:
        df = self.store.read_all("stream", self.table)
        if df is None:
            return None
        w = Window.partitionBy(*self.keys).orderBy(F.col("_batch").desc())
        return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn", "_batch")
