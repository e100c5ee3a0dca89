"""Loading the input tables and the small vocabularies.

Inputs are Parquet tables named after their content (``job_postings``,
``candidates``, ``target_roles``, ``skill_catalog``, ``skill_aliases``,
``stop_words``, ``term_rewrites``, ``short_skills``) in one folder. The large
tables stay distributed; only the fixed vocabularies are brought to the driver,
behind a row-count bound, to build literal expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

POSTING_COLUMNS = [
    "job_id", "title", "description", "pay_period", "work_type", "job_location",
    "applies", "remote_allowed", "views", "level", "sponsored", "compensation",
    "job_domain", "company_id", "ben_pack_id", "listed_at", "scraped_at",
]

POSTINGS_DDL = (
    "job_id bigint, title string, description string, pay_period string, work_type string, "
    "job_location string, applies double, remote_allowed double, views double, level string, "
    "sponsored double, compensation string, job_domain string, company_id bigint, "
    "ben_pack_id bigint, listed_at timestamp_ntz, scraped_at timestamp_ntz"
)

CANDIDATES_DDL = "candidate_id bigint, role string, skills_raw string"

_TYPES = {"bigint": T.LongType(), "string": T.StringType(), "double": T.DoubleType(),
          "timestamp_ntz": T.TimestampNTZType(), "int": T.IntegerType()}


def schema_of(ddl: str) -> T.StructType:
    """StructType of a flat 'name type, ...' list (no session needed)."""
    fields = []
    for part in ddl.split(","):
        name, type_name = part.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


POSTINGS_SCHEMA = schema_of(POSTINGS_DDL)
CANDIDATES_SCHEMA = schema_of(CANDIDATES_DDL)

# Largest vocabulary the driver accepts when it builds literal expressions.
VOCABULARY_LIMIT = 100_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def collect_vocabulary(df: DataFrame, order_by: list[str] | None = None,
                       limit: int = VOCABULARY_LIMIT) -> list:
    """Bring a small configuration table to the driver, refusing anything large."""
    ordered = df.orderBy(*order_by) if order_by else df
    rows = ordered.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"vocabulary has more than {limit} rows; expected a small table")
    return rows


def bounded_count(df: DataFrame, limit: int) -> int:
    """Row count of ``df`` capped at ``limit + 1`` (enough to prove a bound)."""
    return df.limit(limit + 1).count()


class Tables:
    """Named access to one folder of input tables."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)
