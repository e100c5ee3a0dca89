"""Headed CSV files of postings: ingest and export.

Ingest reads every column as text with quote-aware multi-line parsing, turns
the usual missing-value tokens into null, and casts by the declared schema
(never inferred): a value that does not parse becomes null and its row is
kept. Multi-line CSV files cannot be split, so parallelism comes from the
number of files; read a folder of many files.

Export writes a folder of part files with a header, keeping leading and
trailing spaces and encoding array columns as JSON.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skillscope.functions.money import pay_lenient
from skillscope.sources.tables import POSTINGS_DDL
from skillscope.sources.versions import newest, next_version, version_path

# Field texts read as missing values (besides the empty field).
MISSING_TOKENS = [
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]

NUMBER = r"^\s*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|[iI]nf(inity)?)\s*$"

CSV_READ_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}

CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": "",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    # Files with line breaks inside fields are read whole by one task each, so they stay small.
    "maxRecordsPerFile": "50000",
}


def typed_from_text(df: DataFrame, schema: T.StructType,
                    missing_tokens: list[str] | None = None) -> DataFrame:
    """Null the missing tokens and cast each text column to its declared type."""
    tokens = MISSING_TOKENS if missing_tokens is None else missing_tokens
    exprs = []
    for f in schema.fields:
        c = F.col(f"`{f.name}`")
        missing = c.isNull() | (c == "")
        if tokens:
            missing = missing | c.isin(tokens)
        value = F.when(~missing, c)
        if isinstance(f.dataType, T.StringType):
            exprs.append(value.alias(f.name))
        elif isinstance(f.dataType, T.ArrayType):
            exprs.append(F.from_json(value, f.dataType).alias(f.name))
        elif isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            exprs.append(F.when(value.rlike(NUMBER), value.try_cast(f.dataType)).alias(f.name))
        elif isinstance(f.dataType, (T.LongType, T.IntegerType)):
            # Tools that keep a column with gaps as decimals write ids as 2048113.0.
            exprs.append(F.regexp_replace(value, r"^(\s*[+-]?\d+)\.0*\s*$", "$1").try_cast(f.dataType).alias(f.name))
        else:
            exprs.append(value.try_cast(f.dataType).alias(f.name))
    return df.select(*exprs)


def read_csv_folder(spark: SparkSession, path: str, schema: T.StructType | str = POSTINGS_DDL,
                    missing_tokens: list[str] | None = None) -> DataFrame:
    """Read a folder of headed CSV files into a table with the declared schema.

    Columns are found by their header name: they may come in any order, those not
    declared are ignored, and those missing are null. All files of a folder must share one header.

    ``missing_tokens`` defaults to ``MISSING_TOKENS``; pass [] to null only
    empty fields (a read-back of our own export). Of a folder with versions, the newest is read.
    """
    path = newest(spark, path) or path
    if isinstance(schema, str):
        schema = T.StructType.fromDDL(schema)
    reader = spark.read.options(**CSV_READ_OPTIONS)
    header = reader.csv(path).columns
    text = T.StructType([T.StructField(name, T.StringType(), True) for name in header])
    # enforceSchema=false compares every file's header with the expected one.
    raw = reader.option("enforceSchema", "false").schema(text).csv(path)
    absent = {f.name: F.lit(None).cast("string") for f in schema.fields if f.name not in header}
    raw = raw.withColumns(absent) if absent else raw
    return typed_from_text(raw, schema, missing_tokens)


def merge_exports(spark: SparkSession, folders: dict[str, str], numeric_pay: set[str] = frozenset()) -> DataFrame:
    """All rows of several posting exports as one typed table, with the name of their source.

    ``folders`` gives the CSV folder of each source. Columns are found by header name and are null where a
    source lacks them. Pay becomes a number: sources in ``numeric_pay`` write one already, which stays
    as it is; text of the others is read by the lenient parser.
    """
    def export(source: str, path: str) -> DataFrame:
        schema = T.StructType([T.StructField(f.name, T.DoubleType()) if f.name == "compensation" and source in numeric_pay else f
                               for f in T.StructType.fromDDL(POSTINGS_DDL).fields])
        rows = read_csv_folder(spark, path, schema)
        return rows.withColumn("compensation", pay_lenient("compensation")).select(F.lit(source).alias("source"), *rows.columns)

    return reduce(DataFrame.unionByName, [export(source, path) for source, path in folders.items()])


def write_csv_folder(df: DataFrame, path: str) -> str:
    """Write headed CSV files that replace what ``path`` held; arrays become JSON text.

    The files go to a new version subfolder, which is returned. ``read_csv_folder`` reads the newest
    complete one, so a failed export leaves the earlier one in force.
    """
    spark = df.sparkSession
    target = version_path(path, next_version(spark, path))
    exprs = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)):
            exprs.append(F.to_json(c).alias(f.name))
        else:
            exprs.append(c)
    df.select(*exprs).write.options(**CSV_WRITE_OPTIONS).csv(target)
    return target
