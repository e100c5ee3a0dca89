"""What each skill adds to pay when level, industry and the other named skills are equal."""

from __future__ import annotations

from pyspark.ml.feature import CountVectorizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skillscope.operators.market import annual_pay
from skillscope.operators.skills import tag_postings
from skillscope.session import written

# Spark solves models of up to so many features in one pass over the rows, larger ones step by step.
ONE_PASS_FEATURES = 4096
MOST_FEATURES = 1 << 24


def skill_pay_premium(current: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per skill: postings naming it with positive yearly pay, and the factor by which it changes that pay.

    A ridge regression of the logarithm of yearly pay on the named skills, the level and the industry of a posting, each with a penalty of
    one times its squared weight; the base has none. Placeholders count as levels and industries of their own.
    """
    columns = ["job_id", "level", "job_domain", "pay"]
    annual = annual_pay(F.col("pay"), F.col("pay_period"))
    paid = current.withColumn("pay", annual).where((F.col("pay") > 0) & (F.col("pay") < float("inf")))
    marks = F.concat(F.transform("skills", lambda s: F.concat(F.lit("skill:"), s)), F.array(
        F.concat(F.lit("level:"), "level"), F.concat(F.lit("domain:"), "job_domain")))
    rows = written(tag_postings(paid, catalog, keep=columns).select(marks.alias("marks"), F.log("pay").alias("log_pay")), "paid-skills")
    schema = T.StructType([T.StructField("skill", T.StringType()), T.StructField("pay_factor", T.DoubleType())])
    size = rows.agg(F.count(F.lit(1)).alias("n"), F.stddev_pop("log_pay").alias("whole"), F.stddev_samp("log_pay").alias("sample")).first()
    factors = []
    if size.n:
        vectors = CountVectorizer(inputCol="marks", outputCol="features", binary=True, minDF=1.0, vocabSize=MOST_FEATURES).fit(rows)
        # Spark divides the penalty by the deviation of the label, as its solver measures it. With a deviation of one, it is what we ask for.
        one_pass = len(vectors.vocabulary) <= ONE_PASS_FEATURES
        scale = (size.whole if one_pass else size.sample) or 1.0
        fit = LinearRegression(labelCol="scaled", regParam=1.0 / size.n, elasticNetParam=0.0, standardization=False, maxIter=1000, tol=1e-12,
                               solver="normal" if one_pass else "l-bfgs")
        model = fit.fit(vectors.transform(rows).select("features", (F.col("log_pay") / scale).alias("scaled")))
        factors = [(mark.removeprefix("skill:"), float(weight) * scale) for mark, weight in zip(vectors.vocabulary, model.coefficients.toArray())
                   if mark.startswith("skill:")]
    named = rows.select(F.explode("marks").alias("mark")).where(F.startswith("mark", F.lit("skill:"))).groupBy(
        F.substr("mark", F.lit(len("skill:") + 1)).alias("skill")).agg(F.count(F.lit(1)).alias("n_postings"))
    weights = current.sparkSession.createDataFrame(factors, schema)
    return named.join(weights, "skill").select("skill", "n_postings", F.exp("pay_factor").alias("pay_factor"))
