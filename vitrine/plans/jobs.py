"""Layer jobs on stored tables: incremental Bronze ingest, Silver rebuild and Gold load.

Each job runs Spark jobs in a fixed order, writes through :class:`TableStore`
(so a table becomes visible only once complete) and appends its audit rows
to the load log when it ends or fails. A failure stops the job, is logged
with Spark's error condition and SQLSTATE, and is re-raised; tables not yet
replaced keep their last complete version.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from vitrine.operators.relational import first_arrivals
from vitrine.plans import gold as G
from vitrine.plans.audit import AuditBatch, error_fields, now, record_sources
from vitrine.plans.bronze import run_batch_id, with_run
from vitrine.plans.silver import (
    LINEAGE,
    SILVER_SPECS,
    clean_geolocation,
    cleaned_rows,
    validate,
)
from vitrine.sources.feeds import FEEDS, MALFORMED, key_columns, key_is_null, read_deliveries
from vitrine.sources.store import TableStore

# Bounds of the purchase-year ranges the two large facts are stored by; a bound opens its range.
RANGE_BOUNDS = (20170101, 20180101, 20190101)
PARTITIONED_FACTS = ("fact_orders", "fact_order_items")


def scratch_root(spark: SparkSession, name: str) -> str:
    """A new folder under the session's checkpoint directory (shared storage on a cluster)."""
    base = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for warehouse storage")
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


class IngestStopped(RuntimeError):
    """Raised by an interruption hook to stop an ingest inside a run."""


def run_dates(raw: dict[str, DataFrame]) -> list[dt.date]:
    """The distinct arrival days over all feeds, in order (one small row per day)."""
    days = None
    for df in raw.values():
        d = df.select(F.to_date("received_at").alias("d")).distinct()
        days = d if days is None else days.union(d)
    return sorted(r["d"] for r in days.distinct().collect() if r["d"] is not None)


def _chunks(days: list[dt.date], n: int) -> list[list[dt.date]]:
    n = max(1, min(n, len(days))) if days else 1
    size = -(-len(days) // n) if days else 0
    return [days[i : i + size] for i in range(0, len(days), size)] if days else []


def ingest(
    spark: SparkSession,
    raw: dict[str, DataFrame],
    store: TableStore,
    days: list[dt.date] | None = None,
    job_id: str = "ingest",
    batch_prefix: str = "bronze",
    clock: dt.datetime | None = None,
    chunks: int = 1,
    resume: bool = False,
    interrupt=None,
    batch_id: str | None = None,
    log: AuditBatch | None = None,
) -> list[dict]:
    """Ingest the given arrival days (default: all) into append-only Bronze tables.

    The days are processed in ``chunks`` consecutive groups; each group of
    each feed is one committed append holding the rows an in-order, one-day-
    at-a-time ingest would store: rows whose key is neither stored by another
    day nor seen on an earlier day of the group. Each commit also lists the
    delivery files it read. With ``resume`` the job reads only files that no
    commit lists, so a restart neither loses nor doubles rows, and a file that
    comes late on a day already stored still enters. Days that were withdrawn
    stay out. Rows carry ``batch_id``, or by default a batch of their own for
    each day. Malformed lines, where ``raw`` marks any, go to a quarantine.
    With ``log`` the entries are left to the caller's batch.
    ``interrupt(feed, days, path)`` may raise between the data write and its
    commit. Returns the audit entries.
    """
    days = days if days is not None else run_dates(raw)
    audit = log.part("Bronze", "ingest") if log else AuditBatch("Bronze", "ingest")
    try:
        for group in _chunks(days, chunks):
            for name in FEEDS:
                if name in raw:
                    _ingest_feed(spark, raw[name], name, store, group, job_id, batch_prefix, clock, audit, interrupt,
                                 batch_id, resume)
    finally:
        audit.flush(store)
    return audit.entries


def finished_files(store: TableStore, name: str) -> DataFrame | None:
    """The delivery files (``source_file``, ``received_at``) of a feed that Bronze has taken in, or None."""
    paths = [m["files"] for m in store.commits("bronze", name) if m.get("files")]
    return store.spark.read.parquet(*paths).select("source_file", "received_at") if paths else None


def withdrawn_days(store: TableStore, name: str) -> list[dt.date]:
    return [dt.date.fromisoformat(m["withdrawn"]) for m in store.commits("bronze", name) if m.get("withdrawn")]


def read_history(store: TableStore, name: str) -> DataFrame | None:
    """Every raw row ever stored for a feed, with ``withdrawn`` true for those of recalled days, or None."""
    df = store.read_all("bronze", name)
    return None if df is None else df.withColumn("withdrawn", F.col("run_date").isin(withdrawn_days(store, name)))


def read_feed_bronze(store: TableStore, name: str) -> DataFrame | None:
    """The Bronze rows of a feed that count, or None."""
    df = read_history(store, name)
    return None if df is None else df.where("NOT withdrawn").drop("withdrawn")


def read_malformed(store: TableStore) -> DataFrame | None:
    """Malformed delivery lines that ingests set aside: feed, whole line, file, arrival time and batch; or None."""
    paths = [m["malformed"] for name in FEEDS for m in store.commits("bronze", name) if m.get("malformed")]
    return store.spark.read.parquet(*paths) if paths else None


def _not_stored_elsewhere(rows: DataFrame, stored: DataFrame | None, feed) -> DataFrame:
    """Rows whose key no other arrival day has brought into Bronze; NULL keys match nothing and aren't shuffled."""
    if stored is None:
        return rows
    keys = key_columns(feed)
    names = [f"_k{i}" for i in range(len(keys))]
    known = stored.where(~key_is_null(feed)).select(*keys, "run_date").groupBy(*names).agg(
        F.min("run_date").alias("_first"), F.max("run_date").alias("_last"))
    keyed = rows.where(~key_is_null(feed)).select("*", *keys).join(known, names, "left")
    new = keyed.where("_first IS NULL OR (_first = run_date AND _last = run_date)")
    return new.select(*rows.columns).unionByName(rows.where(key_is_null(feed)))


def _ingest_feed(spark, raw_df, name, store, days, job_id, batch_prefix, clock, audit, interrupt, batch_id, resume):
    feed = FEEDS[name]
    start = now()
    lo, hi = days[0], days[-1]
    rows = with_run(raw_df).where(F.col("run_date").isin(days) if len(days) < 3 else F.col("run_date").between(lo, hi))
    if withdrawn := withdrawn_days(store, name):
        rows = rows.where(~F.col("run_date").isin(withdrawn))
    malformed = F.col(MALFORMED).isNotNull() if MALFORMED in rows.columns else F.lit(False)
    files = rows.groupBy("run_date", "source_file", "received_at").agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(malformed, 1)).alias("malformed"))
    done = finished_files(store, name) if resume else None
    if done is not None:
        files = files.join(done, ["source_file", "received_at"], "left_anti")
    files_path = f"{store.table_dir('bronze', name)}/files-{uuid.uuid4().hex}"
    files.write.parquet(files_path)
    files = spark.read.schema(files.schema).parquet(files_path)
    read_counts = {
        r["run_date"]: r for r in files.groupBy("run_date").agg(F.sum("n").alias("n"), F.sum("malformed").alias("malformed")).collect()
    }
    if not read_counts:
        return
    if done is not None:
        rows = rows.join(files.select("source_file", "received_at"), ["source_file", "received_at"], "left_semi")
    batch = F.lit(batch_id) if batch_id else run_batch_id(batch_prefix)
    marker = {"kind": "bronze", "job": job_id, "feed": name, "first_run": lo.isoformat(), "last_run": hi.isoformat(),
              "files": files_path}
    try:
        if any(r["malformed"] for r in read_counts.values()):
            marker["malformed"] = f"{store.table_dir('bronze', name)}/malformed-{uuid.uuid4().hex}"
            rows.where(malformed).select(
                F.lit(name).alias("feed"), F.col(MALFORMED).alias("line"), "source_file", "received_at", batch.alias("batch_id"),
            ).write.parquet(marker["malformed"])
        rows = rows.where(~malformed).drop(MALFORMED)
        keys = key_columns(feed)
        new = first_arrivals(_not_stored_elsewhere(rows, read_feed_bronze(store, name), feed), keys,
                             [f"_k{i}" for i in range(len(keys))], key_is_null(feed))
        load_ts = F.lit(clock).cast("timestamp_ntz") if clock else F.col("received_at")
        new = new.withColumn("batch_id", batch).withColumn("load_timestamp", load_ts)
        seen = Observation()
        hook = (lambda path: interrupt(name, (lo, hi), path)) if interrupt else None
        marker = store.write(new.observe(seen, F.count(F.lit(1)).alias("rows")), "bronze", name, marker, before_commit=hook)
    except Exception as exc:
        audit.add(table_name=name, batch_id=batch_id or f"{batch_prefix}-{lo:%Y%m%d}", run_date=lo, load_start_time=start,
                  load_end_time=now(), status="FAILED", **error_fields(exc))
        raise
    stored = spark.read.parquet(marker["path"]).groupBy("run_date").agg(F.count(F.lit(1)).alias("n")).collect()
    appended = {r["run_date"]: r["n"] for r in stored}
    whole = seen.get["rows"] == sum(appended.values())
    end = now()
    for day in sorted(read_counts):
        counts = read_counts[day]
        audit.add(
            table_name=name, batch_id=batch_id or f"{batch_prefix}-{day:%Y%m%d}", run_date=day,
            source_row_count=int(counts["n"]), rows_inserted=int(appended.get(day, 0)), quarantined_rows=int(counts["malformed"]),
            load_start_time=start, load_end_time=end, status="SUCCESS" if whole and not counts["malformed"] else "WARNING",
        )


def ingest_deliveries(
    spark: SparkSession, folder: str, store: TableStore, days: list[dt.date] | None = None,
    feeds: Iterable[str] = tuple(FEEDS), **options,
) -> list[dict]:
    """Ingest the CSV delivery files under ``folder`` (see :func:`vitrine.sources.feeds.read_deliveries`).

    The files of ``days`` are parsed once into staging tables, from which :func:`ingest` reads; it takes the other options.
    ``feeds`` names those that have a folder.
    """
    staged = {}
    for name in feeds:
        rows = read_deliveries(spark, folder, FEEDS[name])
        if days is not None:
            rows = rows.where(F.to_date("received_at").isin(days))
        store.write(rows, "staging", name)
        staged[name] = store.read_latest("staging", name)
    return ingest(spark, staged, store, days, **options)


def withdraw_day(spark: SparkSession, raw: dict[str, DataFrame], store: TableStore, day: dt.date) -> None:
    """Recall every file received on ``day``: Bronze then counts as if they had never arrived.

    Their rows stay in the history, marked as withdrawn. Keys that they had
    brought in are looked up among the later files that Bronze has read, so a
    copy or newer state that was turned away takes their place. Repeating
    this for the same day changes nothing.
    """
    for name, feed in FEEDS.items():
        active = read_feed_bronze(store, name) if name in raw else None
        if active is None or day in withdrawn_days(store, name):
            continue
        keys = key_columns(feed)
        names = [f"_k{i}" for i in range(len(keys))]
        gone = active.where((F.col("run_date") == day) & ~key_is_null(feed)).select(*keys).distinct()
        later = with_run(raw[name]).where((F.col("run_date") > day) & ~key_is_null(feed))
        if MALFORMED in later.columns:
            later = later.where(F.col(MALFORMED).isNull()).drop(MALFORMED)
        if earlier := withdrawn_days(store, name):
            later = later.where(~F.col("run_date").isin(earlier))
        later = later.join(finished_files(store, name).distinct(), ["source_file", "received_at"], "left_semi").select(*later.columns)
        turned_away = later.select("*", *keys).join(gone, names, "left_semi").select(*later.columns)
        new = first_arrivals(turned_away, keys, names, key_is_null(feed))
        new = new.withColumn("batch_id", F.lit(f"withdraw-{day:%Y%m%d}")).withColumn("load_timestamp", F.col("received_at"))
        store.write(new, "bronze", name, {"kind": "withdrawal", "feed": name, "withdrawn": day.isoformat()})


def read_bronze(store: TableStore) -> dict[str, DataFrame]:
    tables = {name: read_feed_bronze(store, name) for name in FEEDS}
    return {name: df for name, df in tables.items() if df is not None}


def _latest_batch(df: DataFrame, time_col: str) -> str | None:
    r = df.agg(F.max_by("batch_id", F.struct(time_col, "batch_id")).alias("b")).collect()[0]["b"]
    return r


def _check_table(spark: SparkSession, path: str, keys: tuple[str, ...], required: tuple[str, ...]) -> None:
    """Validate a written table before it is committed: keys unique and present, required columns filled."""
    df = spark.read.parquet(path)
    nulls = df.agg(*[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in keys + required]).collect()[0]
    bad = [c for c in keys + required if nulls[c]]
    if bad:
        raise ValueError(f"NULL values in {bad} of {path}")
    # Equal keys have equal hashes, which are far smaller to shuffle; only if one repeats are the keys themselves compared.
    repeated = df.groupBy(F.xxhash64(*keys)).count().where("count > 1")
    if not repeated.isEmpty() and (dup := df.groupBy(*keys).count().where("count > 1").limit(1).collect()):
        raise ValueError(f"duplicate key {list(dup[0])[:-1]} in {path}")


def silver_rebuild(
    spark: SparkSession, store: TableStore, batch_id: str, clock: dt.datetime, fail_table: str | None = None,
    log: AuditBatch | None = None,
) -> list[dict]:
    """Rebuild every Silver table from all of Bronze, parents first, each replaced only once valid.

    With ``log`` the entries are left to the caller's batch.
    """
    bronze = read_bronze(store)
    audit = log.part("Silver", "silver_rebuild") if log else AuditBatch("Silver", "silver_rebuild")
    parents: dict[str, DataFrame] = {}
    try:
        for spec in SILVER_SPECS:
            start = now()
            b = bronze[spec.feed]
            checked = None
            try:
                source_rows = b.count()
                source_batch = _latest_batch(b, "load_timestamp")
                if spec.table == "geolocation":
                    kept, quarantined = clean_geolocation(b), None
                else:
                    st = validate(cleaned_rows(b, spec), spec, parents)
                    # Kept and set-aside rows are written from one pass over Bronze.
                    checked = st.checked.persist(StorageLevel.MEMORY_AND_DISK)
                    kept, quarantined = st.kept, st.quarantined
                stamped = kept.select("*", F.lit(batch_id).alias("batch_id"),
                                      F.lit(clock).cast("timestamp_ntz").alias("load_date_timestamp"))

                def before_commit(path, spec=spec):
                    if spec.table == fail_table:
                        raise RuntimeError(f"write of {spec.table} aborted")
                    if spec.table != "geolocation":
                        _check_table(spark, path, spec.keys, spec.required)

                q_rows = 0
                if quarantined is not None:
                    data = [c for c in quarantined.columns if c not in LINEAGE and c != "_reason"]
                    q = quarantined.select(
                        F.lit(spec.table).alias("table_name"), F.col("_reason").alias("reason"),
                        F.lit(batch_id).alias("batch_id"), F.to_json(F.struct(*data)).alias("row"),
                        "_received_at", "_source_file",
                    )
                    qm = store.write(q, "silver", "quarantine", {"batch": batch_id, "table": spec.table})
                    q_rows = spark.read.parquet(qm["path"]).count()
                marker = store.write(stamped, "silver", spec.table, {"batch": batch_id}, before_commit=before_commit)
                written = spark.read.parquet(marker["path"])
                parents[spec.table] = written
                inserted = written.count()
                record_sources(store, "Silver", spec.table, batch_id, "Bronze",
                               b.select(F.lit(spec.feed).alias("source_table"), F.col("batch_id").alias("source_batch_id")))
                status = "SUCCESS" if spec.table == "geolocation" or inserted == source_rows else "WARNING"
                audit.add(
                    table_name=spec.table, batch_id=batch_id, source_batch_id=source_batch, source_row_count=source_rows,
                    rows_inserted=inserted, target_row_count=inserted, quarantined_rows=q_rows,
                    load_start_time=start, load_end_time=now(), status=status,
                )
            except Exception as exc:
                audit.add(table_name=spec.table, batch_id=batch_id, load_start_time=start, load_end_time=now(),
                          status="FAILED", **error_fields(exc))
                raise
            finally:
                if checked is not None:
                    checked.unpersist()
    finally:
        audit.flush(store)
    return audit.entries


def read_quarantine(store: TableStore, layer: str) -> DataFrame | None:
    """Rows that the loads of ``layer`` set aside, once for each batch however often it was repeated."""
    return store.read_newest(layer, "quarantine", ("batch", "table"))


def range_start(key: F.Column) -> F.Column:
    """Start bound of the purchase-year range holding a date key (0 for the open first range)."""
    e = F.when(key < RANGE_BOUNDS[0], F.lit(0))
    for lo, hi in zip(RANGE_BOUNDS, RANGE_BOUNDS[1:]):
        e = e.when(key < hi, F.lit(lo))
    return e.otherwise(F.lit(RANGE_BOUNDS[-1])).cast("int")


def by_range(table: DataFrame) -> tuple[DataFrame, dict]:
    """A large fact dealt over tasks by purchase date, and how to write it: ranges as folders, files in date order."""
    table = table.withColumn("purchase_range", range_start(F.col("purchase_date_key")))
    order = ["purchase_range", "purchase_date_key"]
    return table.repartitionByRange(*order), {"partition_by": ["purchase_range"], "sort_within": order}


def read_fact_between(store: TableStore, name: str, first: dt.date, last: dt.date) -> DataFrame:
    """Rows of a stored large fact bought from ``first`` to ``last``, reading only the ranges that can hold them."""
    low, high = (int(d.strftime("%Y%m%d")) for d in (first, last))
    ranges = [a for a, b in zip((0, *RANGE_BOUNDS), (*RANGE_BOUNDS, 1 << 31)) if a <= high and low < b]
    rows = store.read_latest("gold", name).where(F.col("purchase_range").isin(ranges))
    return rows.where(F.col("purchase_date_key").between(low, high)).drop("purchase_range")


def read_silver(store: TableStore) -> dict[str, DataFrame]:
    return {s.table: store.read_latest("silver", s.table) for s in SILVER_SPECS}


def read_gold(store: TableStore) -> dict[str, DataFrame]:
    out = {}
    for t in G.GOLD_ORDER:
        df = store.read_latest("gold", t)
        if df is not None:
            out[t] = df.drop("purchase_range") if "purchase_range" in df.columns else df
    return out


MAIN_SOURCE = {
    "dim_product": "products", "dim_seller": "sellers", "dim_customer": "customers", "fact_orders": "orders",
    "fact_order_items": "order_items", "fact_payments": "payments", "fact_reviews": "reviews",
    "fact_marketing_funnel": "leads",
}


def gold_load(
    spark: SparkSession,
    store: TableStore,
    batch_id: str,
    clock: dt.datetime,
    start: dt.date = G.CALENDAR_START,
    end: dt.date = G.CALENDAR_END,
    fail_table: str | None = None,
    log: AuditBatch | None = None,
) -> list[dict]:
    """Load the star schema from the stored Silver tables into stored Gold, dimensions first.

    Silver rows that no fact takes go to the Gold quarantine. With ``log`` the entries are left to the caller's batch.
    """
    silver = read_silver(store)
    existing = read_gold(store)
    silver_batches = {}
    for t in MAIN_SOURCE.values():
        c = store.commits("silver", t)
        silver_batches[t] = c[-1].get("batch") if c else None
    audit = log.part("Gold", "gold_load") if log else AuditBatch("Gold", "gold_load")
    state = {"start": now()}
    waiting = [*G.GOLD_ORDER, "quarantine"]

    def on_table(name: str, res: G.LoadResult) -> DataFrame:
        t0 = state["start"]
        table = res.table
        tagged = None
        if res.tagged is not None:
            tagged = res.tagged.persist(StorageLevel.MEMORY_AND_DISK)
            rows = tagged.groupBy("_action").agg(F.count(F.lit(1)).alias("n")).collect()
            acts = {r["_action"]: r["n"] for r in rows}
            ins, upd = int(acts.get("insert", 0)), int(acts.get("update", 0))
            if name.startswith("fact_"):
                table = tagged.drop("_action")
        else:
            ins, upd = res.counts()
        how = {}
        if name in PARTITIONED_FACTS:
            table, how = by_range(table)

        def before_commit(path):
            if name == fail_table:
                raise RuntimeError(f"write of {name} aborted")

        try:
            marker = store.write(table, "gold", name, {"batch": batch_id}, before_commit=before_commit, **how)
        finally:
            if tagged is not None:
                tagged.unpersist()
        written = spark.read.parquet(marker["path"])
        size = written.count()
        audit.add(
            table_name=name, batch_id=batch_id, source_batch_id=silver_batches.get(MAIN_SOURCE.get(name)),
            rows_inserted=ins, rows_updated=upd,
            target_row_count=None if name in ("dim_seller", "dim_customer") else size,
            load_start_time=t0, load_end_time=now(), status="SUCCESS",
        )
        source = MAIN_SOURCE.get(name)
        if source:
            record_sources(store, "Gold", name, batch_id, "Silver", spark.range(1).select(
                F.lit(source).alias("source_table"), F.lit(silver_batches[source]).alias("source_batch_id")))
        state["start"] = now()
        waiting.remove(name)
        return written.drop("purchase_range") if "purchase_range" in written.columns else written

    try:
        gold = G.load_gold(silver, clock, existing=existing, start=start, end=end, on_table=on_table, batch_id=batch_id)
        left = G.left_out(silver, gold["fact_orders"], start, end).withColumn("batch_id", F.lit(batch_id))
        store.write(left, "gold", "quarantine", {"batch": batch_id})
    except Exception as exc:
        audit.add(table_name=waiting[0], batch_id=batch_id, load_start_time=state["start"], load_end_time=now(),
                  status="FAILED", **error_fields(exc))
        raise
    finally:
        audit.flush(store)
    return audit.entries


@dataclass
class DailyRun:
    entries: list[dict]
    reports: dict[str, DataFrame]


def daily_run(
    spark: SparkSession, raw: dict[str, DataFrame], store: TableStore, run_date: dt.date, batch_id: str,
    clock: dt.datetime,
) -> DailyRun:
    """Ingest the files received on ``run_date``, rebuild Silver, load Gold and refresh the four reports.

    Bronze is first brought up to the day before ``run_date``, reading only
    days that no job has stored yet; the layers then run strictly in order
    and stop at the first failure. All their log rows share one batch, and
    repeating a run leaves every table as it was.
    """
    from vitrine.plans import reports as R

    days = run_dates(raw)
    earlier = [d for d in days if d < run_date]
    if earlier:
        ingest(spark, raw, store, earlier, job_id="catch-up", resume=True)
    log = AuditBatch("Daily", "daily_run")
    try:
        ingest(spark, raw, store, [d for d in days if d == run_date], job_id=batch_id, clock=clock, resume=True,
               batch_id=batch_id, log=log)
        silver_rebuild(spark, store, batch_id, clock, log=log)
        gold_load(spark, store, batch_id, clock, log=log)
    finally:
        log.flush(store)
    gold = read_gold(store)
    reports = {
        "yoy_category_growth": R.yoy_category_growth(gold),
        "monthly_revenue_trend_by_name": R.monthly_revenue_trend(gold, "name"),
        "rfm_segments": R.rfm_segments(gold),
        "review_score_by_delay": R.review_score_by_delay(gold),
    }
    for name, df in reports.items():
        store.write(df, "reports", name, {"batch": batch_id})
    return DailyRun(log.entries, {n: store.read_latest("reports", n) for n in reports})
