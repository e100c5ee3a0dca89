"""Cases in which rows or values could go missing without an error."""

from pyspark.sql import functions as F

from skillscope.functions.money import pay_lenient
from skillscope.functions.vocab import catalog_skills
from skillscope.operators.profiling import distinct_titles
from skillscope.operators.skills import substring_tags
from skillscope.sources.csv_files import read_csv_folder
from skillscope.sources.current_store import CurrentStore
from skillscope.sources.tables import Tables
from skillscope.streaming.feed_jobs import stream_current_postings


def test_distinct_titles_numbers_every_title_once(spark):
    n = 1_000_000
    titles = distinct_titles(spark.range(n).select(F.concat(F.lit("title "), F.xxhash64("id")).alias("title")))
    count, distinct, low, high, postings = titles.agg(
        F.count("*"), F.countDistinct("position"), F.min("position"), F.max("position"), F.sum("n_postings")).first()
    assert (count, distinct, low, high, postings) == (n, n, 1, n, n)


def test_streams_add_to_an_existing_store(spark, sf001, tmp_path):
    postings = Tables(spark, sf001).job_postings.limit(300).persist()
    first, second = postings.where("job_id % 2 = 0"), postings.where("job_id % 2 = 1")
    store = CurrentStore(spark, str(tmp_path / "store"))
    store.merge(first)
    second.write.parquet(str(tmp_path / "feed"))
    for checkpoint in ("one", "two"):  # the second start reads the whole feed again
        stream_current_postings(spark, str(tmp_path / "feed"), store.path, str(tmp_path / checkpoint))
        ids = [r["job_id"] for r in store.current().select("job_id").collect()]
        assert len(ids) == len(set(ids)) and set(ids) == {r["job_id"] for r in postings.select("job_id").distinct().collect()}


def test_a_merge_writes_only_its_batch(spark, sf001, tmp_path):
    postings = Tables(spark, sf001).job_postings.limit(300).persist()
    # Second scrapes of the same time differ in what the listings need.
    tied = postings.limit(5).select("*").withColumn("job_domain", F.lit(None).cast("string"))
    batches = [postings, tied, *[postings.where(f"job_id % 20 = {i}") for i in range(18)]]
    store, whole = CurrentStore(spark, str(tmp_path / "store")), CurrentStore(spark, str(tmp_path / "whole"))
    written = [spark.read.parquet(f"{store.path}/v{store.merge(batch):012d}").count() for batch in batches]
    assert written[1] == 5 and max(written[2:17]) < 100
    whole.merge(postings.unionByName(tied), whole=True)
    for columns in (None, ["job_id", "job_domain", "first_scraped_at"]):
        rows = sorted(map(str, store.raw(columns).collect()))
        assert rows == sorted(map(str, whole.raw(columns).collect())) and len(rows) == postings.select("job_id").distinct().count()


def test_an_edited_vocabulary_counts_at_once(spark, tmp_path):
    path = str(tmp_path / "catalog")
    columns = "ordinal int, skill string"
    spark.createDataFrame([(1, "SQL")], columns).write.parquet(path)
    assert catalog_skills(spark.read.parquet(path)) == [("SQL", 1)]
    spark.createDataFrame([(2, "Python")], columns).write.mode("append").parquet(path)
    assert catalog_skills(spark.read.parquet(path)) == [("SQL", 1), ("Python", 2)]


def test_csv_columns_are_found_by_name(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text("extra,description,job_id,views,title\nx,Some text,2048113.0,5d,Analyst\ny,,7,1.5e2,Clerk\n")
    rows = read_csv_folder(spark, str(tmp_path / "in")).orderBy("job_id").collect()
    assert [(r.job_id, r.title, r.description, r.views, r.level) for r in rows] == [
        (7, "Clerk", None, 150.0, None), (2048113, "Analyst", "Some text", None, None)]


def test_numeric_pay_passes_the_lenient_parser(spark):
    row = spark.range(1).select(pay_lenient(F.lit(25_000_000.0)).alias("number"), pay_lenient(F.lit("1e5")).alias("text")).first()
    assert tuple(row) == (25_000_000.0, 15.0)


def test_terms_with_one_label_tag_once(spark):
    tags = substring_tags(F.lit("k8s and kubernetes"), [("k8s", "Kubernetes"), ("sql", "SQL"), ("kubernetes", "Kubernetes")])
    assert spark.range(1).select(tags).first()[0] == ["Kubernetes"]
