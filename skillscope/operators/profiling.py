"""Profiles of the postings tables: sizes, types, nulls, numeric summaries, repeats.

Each report is one aggregate pass over the table (all columns at once),
followed by work on a result whose size is the number of columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skillscope.functions.ranking import global_row_number
from skillscope.operators.market import exact_percentiles
from skillscope.sources.tables import POSTING_COLUMNS

NUMERIC_TYPES = (T.LongType, T.IntegerType, T.ShortType, T.ByteType, T.DoubleType, T.FloatType,
                 T.DecimalType)


def type_name(dt: T.DataType) -> str:
    """SQL type name; timestamps are reported as 'timestamp' with or without zone."""
    name = dt.simpleString()
    return "timestamp" if name in ("timestamp", "timestamp_ntz") else name


def profile_columns(df: DataFrame, stage: str) -> DataFrame:
    """Per column: position, name, type, non-null count, table rows and width."""
    fields = df.schema.fields
    agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count(F.col(f"`{f.name}`")).alias(f"_nn{i}") for i, f in enumerate(fields)])
    stacked = agg.select("_rows", F.explode(F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
                 F.lit(type_name(f.dataType)).alias("data_type"),
                 F.col(f"_nn{i}").alias("non_null"))
        for i, f in enumerate(fields)])).alias("c"))
    return stacked.select(
        F.lit(stage).alias("stage"), F.col("c.position").cast("int").alias("position"),
        F.col("c.column_name").alias("column_name"), F.col("c.data_type").alias("data_type"),
        F.col("c.non_null").cast("long").alias("non_null"), F.col("_rows").alias("n_rows"),
        F.lit(len(fields)).cast("int").alias("n_columns"))


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]


def profile_numeric(df: DataFrame, qs: tuple[float, ...] = (0.25, 0.5, 0.75)) -> DataFrame:
    """count, mean, sample deviation, min, exact quartiles and max per numeric column.

    The table is unpivoted to (column, value) so one grouped pass serves every
    column; quartiles use the distributed exact percentiles of market.exact_percentiles.
    """
    cols = numeric_columns(df)
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v"))
        for c in cols])).alias("p")).select("p.column_name", "p.v")
    moments = long.groupBy("column_name").agg(
        F.count("v").alias("n"), F.avg("v").alias("mean"), F.stddev_samp("v").alias("std"),
        F.min("v").alias("min"), F.max("v").alias("max"))
    quart = exact_percentiles(long, ["column_name"], "v", list(qs)).drop("n")
    order = F.array_position(F.array(*[F.lit(c) for c in cols]), F.col("column_name"))
    names = long.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    out = names.join(moments, "column_name", "left").join(quart, "column_name", "left")
    return out.orderBy(order).select(
        "column_name", F.coalesce("n", F.lit(0)).cast("long").alias("n"), "mean",
        F.when(F.col("n") >= 2, F.col("std")).alias("std"), "min",
        F.col("_q0").alias("p25"), F.col("_q1").alias("p50"), F.col("_q2").alias("p75"), "max")


def missing_value_report(df: DataFrame) -> DataFrame:
    """Columns holding nulls: count, percentage (2 places, halves to even), rank."""
    cols = df.columns
    agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"_m{i}") for i, c in enumerate(cols)])
    stacked = agg.select("_rows", F.explode(F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("column_name"),
                 F.col(f"_m{i}").alias("missing")) for i, c in enumerate(cols)])).alias("c"))
    pct = F.bround(F.col("c.missing") / F.col("_rows") * 100 * 100, 0) / 100
    rows = stacked.where(F.col("c.missing") > 0).select(
        F.col("c.position").alias("_pos"), F.col("c.column_name").alias("column_name"),
        F.col("c.missing").cast("long").alias("missing"), pct.cast("double").alias("percent"))
    # At most one row per column: a window over this tiny table is fine.
    w = Window.orderBy(F.col("percent").desc(), F.col("_pos").asc())
    return rows.select(F.row_number().over(w).cast("int").alias("rank"), "column_name", "missing",
                       "percent")


def duplicate_row_count(df: DataFrame) -> DataFrame:
    """Rows repeating another row in every column (k equal rows count k - 1)."""
    groups = df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias("_k"))
    agg = groups.agg(F.sum("_k").alias("n_rows"), F.sum(F.col("_k") - 1).alias("duplicate_rows"))
    return agg.select(F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
                      F.coalesce("duplicate_rows", F.lit(0)).cast("long").alias("duplicate_rows"),
                      (F.coalesce("n_rows", F.lit(0)) - F.coalesce("duplicate_rows", F.lit(0)))
                      .cast("long").alias("distinct_rows"))


def dataset_overview(current: DataFrame, catalog: DataFrame) -> DataFrame:
    """Postings, distinct titles and catalog size as one row."""
    a = current.agg(F.count(F.lit(1)).alias("postings"), F.countDistinct("title").alias("distinct_titles"))
    n_skills = catalog.select("skill").distinct().count()
    return a.select(F.col("postings").cast("long"), F.col("distinct_titles").cast("long"),
                    F.lit(n_skills).cast("long").alias("catalog_skills"))


def distinct_titles(current: DataFrame) -> DataFrame:
    """Distinct titles in code point order with their posting counts."""
    counts = current.groupBy("title").agg(F.count(F.lit(1)).alias("n_postings"))
    return global_row_number(counts, ["title"], "position").select("position", "title", "n_postings")


def raw_and_clean_profiles(raw: DataFrame, clean: DataFrame) -> DataFrame:
    return profile_columns(raw.select(*POSTING_COLUMNS), "raw").unionByName(profile_columns(clean, "clean"))
