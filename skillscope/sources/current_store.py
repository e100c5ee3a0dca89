"""A stored table of the latest scrape per job_id, merged batch by batch.

The store keeps raw feed rows (all 17 columns, so ties between scrapes can be
broken exactly as ``current_postings`` does) plus ``first_scraped_at``, the
earliest scrape seen for the job_id. A merge of a batch is

    latest_scrape(stored rows UNION batch rows), first_scraped_at = min(...)

which is commutative, associative and idempotent: batches may arrive in any
order and any batch may be applied twice without changing the result.

So a merge only has to add the batch as a new version folder ``v<number>``, and readers
reduce the rows of all versions. A version that holds everything before it, marked by
``_WHOLE``, ends that search; one is written whenever ``MOST_CHANGES`` others have followed the
last, or on request. A version is committed by the ``_SUCCESS`` marker Spark writes last, so a
merge interrupted by a lost executor or driver leaves the previous versions in force and can
simply be rerun. A replayed micro-batch is merged again, which changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skillscope.operators.postings import TIE_BREAK, normalize_current
from skillscope.session import written
from skillscope.sources.tables import POSTING_COLUMNS, POSTINGS_DDL, schema_of
from skillscope.sources.versions import mark, marked, next_version, version_path, versions

STORE_SCHEMA = schema_of(POSTINGS_DDL + ", first_scraped_at timestamp_ntz")
WHOLE = "_WHOLE"
MOST_CHANGES = 16


def latest_rows(rows: DataFrame) -> DataFrame:
    """Reduce raw rows (with first_scraped_at) to one per job_id."""
    w_best = Window.partitionBy("job_id").orderBy(
        F.col("scraped_at").desc(), *[F.col(c).asc_nulls_first() for c in TIE_BREAK])
    first = F.min("first_scraped_at").over(Window.partitionBy("job_id"))
    ranked = rows.withColumn("_first", first).withColumn("_rn", F.row_number().over(w_best))
    return (ranked.where(F.col("_rn") == 1)
            .select(*POSTING_COLUMNS, F.col("_first").alias("first_scraped_at")))


def latest_values(rows: DataFrame, columns: list[str]) -> DataFrame:
    """These columns of ``latest_rows``, without reading the others.

    Scrapes of one job_id at the same time nearly always agree in what is asked for. Only
    where they do not, whole rows decide which scrape counts.
    """
    values = F.struct(*[c for c in columns if c not in ("job_id", "first_scraped_at")])
    by_time = Window.partitionBy("job_id").orderBy(F.col("scraped_at").desc())
    latest = (rows.select("job_id", "scraped_at", values.alias("values")).withColumn("_rank", F.rank().over(by_time)).where("_rank = 1")
              .groupBy("job_id").agg(F.min("values").alias("least"), F.max("values").alias("most")))
    first = rows.groupBy("job_id").agg(F.min("first_scraped_at").alias("first_scraped_at"))
    seen = written(latest.join(first, "job_id").select("job_id", "first_scraped_at", "least", F.col("least").eqNullSafe(F.col("most")).alias("agree")), "latest")
    agreed = seen.where("agree").select("job_id", "first_scraped_at", "least.*").select(*columns)
    undecided = seen.where("not agree").select("job_id")
    if undecided.isEmpty():
        return agreed
    return agreed.unionByName(latest_rows(rows.join(undecided, "job_id", "left_semi")).select(*columns))


class CurrentStore:
    """Versioned Parquet folder holding the latest scrape of every job_id."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def version(self) -> int | None:
        v = versions(self.spark, self.path)
        return v[-1] if v else None

    def _in_force(self) -> tuple[list[str], bool]:
        """The folders that make up the stored table, and whether it is one reduced version."""
        folders = []
        for v in reversed(versions(self.spark, self.path)):
            folders.append(version_path(self.path, v))
            if marked(self.spark, folders[-1], WHOLE):
                return folders, len(folders) == 1
        return folders, False

    def _rows(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], STORE_SCHEMA)
        return self.spark.read.schema(STORE_SCHEMA).parquet(*folders)

    def raw(self, columns: list[str] | None = None) -> DataFrame:
        """Stored raw rows, one per job_id, with all columns or those given (empty table before the first merge)."""
        folders, reduced = self._in_force()
        rows = self._rows(folders)
        if reduced or not folders:
            return rows.select(*columns or rows.columns)
        return latest_values(rows, columns) if columns else latest_rows(rows)

    def current(self) -> DataFrame:
        """The stored table in the current-postings schema."""
        return normalize_current(self.raw())

    def merge(self, batch: DataFrame, whole: bool = False) -> int:
        """Merge raw feed rows into the store; returns the written version number.

        The new version always follows all others, whichever stream or job
        the batch comes from. A batch merged a second time changes nothing.
        With ``whole``, the new version holds the whole table, for those who read all of it several times.
        """
        rows = batch.select(*POSTING_COLUMNS, F.col("scraped_at").alias("first_scraped_at"))
        folders, _ = self._in_force()
        whole = whole or len(folders) > MOST_CHANGES
        if whole:
            rows = latest_rows(self._rows(folders).unionByName(rows))
        target = next_version(self.spark, self.path)
        rows.write.parquet(version_path(self.path, target))
        if whole:
            mark(self.spark, version_path(self.path, target), WHOLE)
        return target
