"""Preparation and profiling jobs over one input folder, each a function of (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skillscope.operators import prepare, profiling
from skillscope.operators.postings import current_postings
from skillscope.session import work_path
from skillscope.sources.csv_files import read_csv_folder, write_csv_folder
from skillscope.sources.tables import Tables
from skillscope.sources.versions import next_version, version_path

PREPARED_DDL = (
    "job_id bigint, title string, description string, pay_period string, work_type string, "
    "job_location string, applies double, remote_allowed double, views double, level string, "
    "sponsored double, compensation double, job_domain string, company_id bigint, "
    "ben_pack_id bigint, listed_at timestamp_ntz, scraped_at timestamp_ntz, "
    "cleaned_description string, extracted_skills array<string>"
)


def text_rules(t: Tables) -> prepare.TextRules:
    return prepare.TextRules.from_tables(t.stop_words, t.term_rewrites, t.short_skills)


def prepared(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return prepare.prepare_postings(t.job_postings, text_rules(t))


def write_prepared(feed: DataFrame, rules: prepare.TextRules, out_dir: str) -> DataFrame:
    """Write the cleaned table and its row counts, in place of earlier ones; return it.

    ``out_dir/postings`` holds the cleaned rows and ``out_dir/counts`` one row with the raw, repeated and kept row
    counts, each in its newest version folder (see ``sources.versions``). A failed write leaves the earlier ones in force.
    """
    spark = feed.sparkSession
    out_dir = out_dir.rstrip("/")
    version = next_version(spark, f"{out_dir}/postings")
    table = version_path(f"{out_dir}/postings", version)
    prepare.prepare_postings(feed, rules).write.parquet(table)
    written = spark.read.parquet(table)
    raw_rows, kept_rows = feed.count(), written.count()
    counts = spark.createDataFrame([(raw_rows, raw_rows - kept_rows, kept_rows)],
                                   "raw_rows bigint, repeated_rows bigint, kept_rows bigint")
    counts.write.parquet(version_path(f"{out_dir}/counts", version))
    return written


def prepare_postings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the cleaned postings to ``out_dir`` (a new work folder by default), replacing earlier ones."""
    t = Tables(spark, data_dir)
    return write_prepared(t.job_postings, text_rules(t), out_dir or work_path(spark, "prepared"))


def export_postings_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the cleaned postings as headed CSV, replacing an earlier export, and return them read back."""
    out = out_dir or work_path(spark, "postings-csv")
    write_csv_folder(prepared(spark, data_dir), out)
    return read_csv_folder(spark, out, PREPARED_DDL, missing_tokens=[])


def rewrite_term_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return prepare.rewrite_term_variants(t.job_postings, prepare.TextRules.from_tables(
        term_rewrites=t.term_rewrites))


def clean_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return prepare.clean_descriptions(t.job_postings, prepare.TextRules.from_tables(
        t.stop_words, t.term_rewrites))


def tag_skills_substring(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return prepare.tag_skills_substring(t.job_postings, text_rules(t))


def corpus_skill_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.corpus_skill_frequency(prepared(spark, data_dir))


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return profiling.raw_and_clean_profiles(t.job_postings, prepared(spark, data_dir))


def profile_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.profile_numeric(Tables(spark, data_dir).job_postings)


def missing_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.missing_value_report(Tables(spark, data_dir).job_postings)


def duplicate_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.duplicate_row_count(Tables(spark, data_dir).job_postings)


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return profiling.dataset_overview(current_postings(t.job_postings, ["job_id", "title"]), t.skill_catalog)


def distinct_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.distinct_titles(current_postings(Tables(spark, data_dir).job_postings, ["job_id", "title"]))
