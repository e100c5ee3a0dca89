"""Structured Streaming jobs over the scrape feed and candidate profiles.

The feed arrives as Parquet files in a folder; each job reads it with
``readStream`` (files in arrival order, at most ``files_per_batch`` per
micro-batch) and keeps its progress in a checkpoint folder, so a stopped job
restarts where it left off. Jobs run with ``availableNow`` by default:
process everything present, then stop (a scheduled incremental run); pass
``trigger`` to keep one running.

Outputs are written so that a replayed micro-batch cannot double rows:

* ``stream_current_postings``, ``stream_role_skill_demand`` and
  ``stream_daily_listings`` merge each micro-batch into a ``CurrentStore``
  (an idempotent merge by job_id);
* ``stream_prepare_postings`` appends through the file sink, whose commit log
  is exactly-once, after a stateful de-duplication of exact repeats;
* ``stream_role_alerts`` and ``stream_candidate_readiness`` write one folder
  per micro-batch id, overwritten on replay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skillscope.functions.text import normalize_field, strip
from skillscope.functions.vocab import bounded_broadcast
from skillscope.operators import gap, market
from skillscope.operators.prepare import TextRules, prepare_rows
from skillscope.operators.roles import clean_roles
from skillscope.session import ensure_checkpoint_dir
from skillscope.sources.current_store import CurrentStore
from skillscope.sources.tables import CANDIDATES_SCHEMA, POSTING_COLUMNS, POSTINGS_SCHEMA

FEED_SCHEMA = POSTINGS_SCHEMA
CANDIDATE_SCHEMA = CANDIDATES_SCHEMA


def read_feed(spark: SparkSession, source_dir: str, files_per_batch: int = 1,
              schema: T.StructType = FEED_SCHEMA) -> DataFrame:
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .parquet(source_dir))


def _run(writer, trigger: dict | None):
    query = writer.trigger(**(trigger or {"availableNow": True})).start()
    if not trigger or trigger.get("availableNow"):
        query.awaitTermination()
    return query


def _batch_path(base: str, batch_id: int) -> str:
    return f"{base.rstrip('/')}/batch={batch_id:012d}"


# ---------------------------------------------------------------- current postings

def stream_current_postings(spark: SparkSession, source_dir: str, store_dir: str,
                            checkpoint_dir: str, trigger: dict | None = None,
                            files_per_batch: int = 1):
    """Keep ``store_dir`` equal to the current postings of all feed rows seen."""
    store = CurrentStore(spark, store_dir)
    writer = (read_feed(spark, source_dir, files_per_batch).writeStream
              .foreachBatch(lambda df, batch_id: store.merge(df))
              .option("checkpointLocation", checkpoint_dir))
    return _run(writer, trigger)


def current_from_store(spark: SparkSession, store_dir: str) -> DataFrame:
    return CurrentStore(spark, store_dir).current()


# ---------------------------------------------------------------- prepared rows

def row_digest(cols: list[str]) -> F.Column:
    """SHA-256 of a row's exact values (microsecond timestamps, null fields omitted)."""
    return F.sha2(F.to_json(F.struct(*cols), {
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}), 256)


def stream_prepare_postings(spark: SparkSession, source_dir: str, out_dir: str,
                            checkpoint_dir: str, rules: TextRules, trigger: dict | None = None,
                            files_per_batch: int = 1):
    """Append cleaned rows to ``out_dir``, dropping exact repeats across the whole feed.

    The de-duplication state holds one 32-byte digest per distinct raw row
    (kept in the RocksDB state store), not the rows themselves.
    """
    feed = read_feed(spark, source_dir, files_per_batch)
    unique = (feed.withColumn("_row", row_digest(POSTING_COLUMNS))
              .dropDuplicates(["_row"]).drop("_row"))
    writer = (prepare_rows(unique, rules).writeStream.format("parquet")
              .option("path", out_dir).option("checkpointLocation", checkpoint_dir)
              .outputMode("append"))
    return _run(writer, trigger)


# ---------------------------------------------------------------- skill demand

def stream_role_skill_demand(spark: SparkSession, source_dir: str, store_dir: str, out_dir: str,
                             checkpoint_dir: str, target_roles: DataFrame, catalog: DataFrame,
                             top_n: int = 10, trigger: dict | None = None,
                             files_per_batch: int = 1):
    """After each micro-batch, write the target roles' demand over the updated store.

    Re-scrapes replace a posting's earlier version because demand is always
    recomputed from the store's latest row per job_id.
    """
    store = CurrentStore(spark, store_dir)
    roles = clean_roles(target_roles)

    def apply(df: DataFrame, batch_id: int):
        store.merge(df, whole=True)
        demand = market.skill_demand(store.current(), roles, catalog, top_n)
        demand.write.mode("overwrite").parquet(_batch_path(out_dir, batch_id))

    writer = (read_feed(spark, source_dir, files_per_batch).writeStream.foreachBatch(apply)
              .option("checkpointLocation", checkpoint_dir))
    return _run(writer, trigger)


def latest_batch_output(spark: SparkSession, out_dir: str) -> DataFrame:
    """The folder written by the highest committed micro-batch."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(out_dir)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    done = sorted(s.getPath().getName() for s in fs.listStatus(p)
                  if s.getPath().getName().startswith("batch=")
                  and fs.exists(jvm.org.apache.hadoop.fs.Path(s.getPath(), "_SUCCESS")))
    return spark.read.parquet(f"{out_dir.rstrip('/')}/{done[-1]}")


# ---------------------------------------------------------------- daily listings

def daily_listings(store_raw: DataFrame, late_days: int = 10) -> DataFrame:
    """Postings per listing day and domain from the store; late = first scrape >= N days after listing."""
    late = F.col("first_scraped_at") >= F.col("listed_at") + F.make_dt_interval(F.lit(late_days))
    return (store_raw.select(F.to_date("listed_at").alias("day"),
                             normalize_field("job_domain").alias("job_domain"), late.alias("_late"))
            .groupBy("day", "job_domain")
            .agg(F.count(F.lit(1)).alias("n_postings"),
                 F.count(F.when(F.col("_late"), F.lit(1))).alias("n_late")))


def stream_daily_listings(spark: SparkSession, source_dir: str, store_dir: str, out_dir: str,
                          checkpoint_dir: str, trigger: dict | None = None,
                          files_per_batch: int = 1):
    """After each micro-batch, rewrite the day-by-domain counts (late rows update old days)."""
    store = CurrentStore(spark, store_dir)

    def apply(df: DataFrame, batch_id: int):
        store.merge(df)
        daily_listings(store.raw(["listed_at", "job_domain", "first_scraped_at"])).write.mode("overwrite").parquet(_batch_path(out_dir, batch_id))

    writer = (read_feed(spark, source_dir, files_per_batch).writeStream.foreachBatch(apply)
              .option("checkpointLocation", checkpoint_dir))
    return _run(writer, trigger)


# ---------------------------------------------------------------- role alerts

def batch_alerts(rows: DataFrame, roles: DataFrame) -> DataFrame:
    """(role, job_id, first_scraped_at, listed_at) for the earliest matching rows of a batch."""
    keyed = rows.select("job_id", "scraped_at", "listed_at",
                        F.lower(strip("title")).alias("title_key")).where(F.col("title_key").isNotNull())
    # The role list is size-checked by the caller (bounded_broadcast) before the stream starts.
    matched = keyed.join(F.broadcast(roles.select("role", "role_key")),
                         F.col("title_key").contains(F.col("role_key")))
    first = matched.groupBy("role", "job_id").agg(
        F.min(F.struct("scraped_at", "listed_at")).alias("_f"))
    return first.select("role", "job_id", F.col("_f.scraped_at").alias("first_scraped_at"),
                        F.col("_f.listed_at").alias("listed_at"))


def stream_role_alerts(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                       target_roles: DataFrame, trigger: dict | None = None,
                       files_per_batch: int = 1):
    """Write each (role, job_id) alert once, in the first micro-batch in which it matches.

    When an older scrape of it arrives later, a row marked ``correction`` follows with the earlier
    time; it is no new alert. ``first_alerts`` reads both.
    """
    roles = clean_roles(target_roles)
    bounded_broadcast(roles)

    def apply(df: DataFrame, batch_id: int):
        fresh = batch_alerts(df, roles).withColumn("correction", F.lit(False))
        earlier = previous_alerts(spark, out_dir, batch_id)
        if earlier is not None:
            known = earlier.groupBy("role", "job_id").agg(F.min(F.struct("first_scraped_at", "listed_at")).alias("_known"))
            fresh = (fresh.drop("correction").join(known, ["role", "job_id"], "left")
                     .where(F.col("_known").isNull() | (F.struct("first_scraped_at", "listed_at") < F.col("_known")))
                     .withColumn("correction", F.col("_known").isNotNull()).drop("_known"))
        fresh.write.mode("overwrite").parquet(_batch_path(out_dir, batch_id))

    writer = (read_feed(spark, source_dir, files_per_batch).writeStream.foreachBatch(apply)
              .option("checkpointLocation", checkpoint_dir))
    return _run(writer, trigger)


def first_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per alert so far, with its earliest scrape."""
    first = all_batches(spark, out_dir).groupBy("role", "job_id").agg(F.min(F.struct("first_scraped_at", "listed_at")).alias("_first"))
    return first.select("role", "job_id", "_first.first_scraped_at", "_first.listed_at")


def previous_alerts(spark: SparkSession, out_dir: str, before: int) -> DataFrame | None:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(out_dir)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return None
    paths = [s.getPath().toString() for s in fs.listStatus(p)
             if s.getPath().getName().startswith("batch=")
             and int(s.getPath().getName().split("=")[1]) < before
             and fs.exists(jvm.org.apache.hadoop.fs.Path(s.getPath(), "_SUCCESS"))]
    if not paths:
        return None
    return spark.read.parquet(*paths)


def all_batches(spark: SparkSession, out_dir: str) -> DataFrame:
    """Union of every committed micro-batch folder (the alerts or scores so far)."""
    return spark.read.parquet(out_dir).drop("batch")


# ---------------------------------------------------------------- candidate readiness

def stream_candidate_readiness(spark: SparkSession, source_dir: str, out_dir: str,
                               checkpoint_dir: str, current: DataFrame, catalog: DataFrame,
                               aliases: DataFrame, top_n: int = 10, trigger: dict | None = None,
                               files_per_batch: int = 1):
    """Score candidates as their profiles arrive against a snapshot of the postings.

    The snapshot is the per-title skill counts of the current postings,
    computed and checkpointed once; each micro-batch derives demand for its
    own candidates' roles from it.
    """
    ensure_checkpoint_dir(spark)
    counts = market.title_skill_counts(current, catalog).checkpoint()

    def apply(df: DataFrame, batch_id: int):
        inputs = gap.GapInputs(df, current, catalog, aliases, top_n, title_counts=counts)
        s = inputs.scores()
        s.select("candidate_id", "score", "level", "kind", "match_score") \
            .write.mode("overwrite").parquet(_batch_path(out_dir, batch_id))

    writer = (read_feed(spark, source_dir, files_per_batch, schema=CANDIDATE_SCHEMA).writeStream.foreachBatch(apply)
              .option("checkpointLocation", checkpoint_dir))
    return _run(writer, trigger)


__all__ = ["stream_current_postings", "stream_prepare_postings", "stream_role_skill_demand",
           "stream_daily_listings", "stream_role_alerts", "stream_candidate_readiness",
           "current_from_store", "latest_batch_output", "all_batches", "first_alerts", "daily_listings"]
