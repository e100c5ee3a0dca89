"""Graph analyses of the skill co-occurrence network.

Nodes are the skills named by at least one current posting, so the graph is
bounded by the catalog, whatever the number of postings. The graph is still
processed as Spark DataFrames: connected components by iterated min-label
propagation, and the stationary random-walk score (PageRank) by repeated
squaring of the dense transition matrix. Iterations cut their lineage with
``checkpoint()`` in the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skillscope.functions.ranking import global_row_number
from skillscope.functions.vocab import bounded_broadcast, catalog_first_rows
from skillscope.operators.analysis import cooccurrence_from_counts, skill_counts
from skillscope.session import ensure_checkpoint_dir


def skill_graph(current: DataFrame, catalog: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(nodes, co-occurrence) of the skill graph, from one tagging pass.

    The single and pair counts are bounded by the catalog squared and are
    written once to the checkpoint folder; nodes are (skill, ordinal) for
    every skill named by at least one current posting.
    """
    ensure_checkpoint_dir(current.sparkSession)
    counts = skill_counts(current, catalog).checkpoint()
    ordinals = bounded_broadcast(catalog_first_rows(catalog).select("skill", "ordinal"))
    nodes = (counts.where(F.col("skill_b").isNull())
             .select(F.col("skill_a").alias("skill")).join(ordinals, "skill"))
    return nodes, cooccurrence_from_counts(counts)


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each node (node, label) with the smallest label in its component.

    ``nodes`` has (node, label) with distinct, orderable labels; ``edges`` has
    (src, dst) and is read in both directions.
    """
    spark = nodes.sparkSession
    ensure_checkpoint_dir(spark)
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"),
                                                              F.col("src").alias("dst")))
    labels = nodes.select("node", "label").checkpoint()
    while True:
        offered = (both.join(labels.withColumnRenamed("node", "src"), "src")
                   .groupBy(F.col("dst").alias("node")).agg(F.min("label").alias("_offer")))
        updated = (labels.join(offered, "node", "left")
                   .select("node", F.least("label", F.coalesce("_offer", "label")).alias("label"),
                           (F.col("_offer") < F.col("label")).alias("_changed"))
                   .checkpoint())
        labels = updated.select("node", "label")
        if updated.where(F.col("_changed")).limit(1).count() == 0:
            return labels


def skill_clusters(current: DataFrame, catalog: DataFrame, threshold: float = 0.2) -> DataFrame:
    """Each named skill with its cluster (lowest-ordinal skill of its component) and size."""
    nodes, co = skill_graph(current, catalog)
    edges = (co.where(F.col("jaccard") >= threshold)
             .select(F.col("skill_a").alias("src"), F.col("skill_b").alias("dst")))
    comp = connected_components(nodes.select(F.col("skill").alias("node"),
                                             F.col("ordinal").alias("label")), edges)
    names = nodes.select(F.col("ordinal").alias("label"), F.col("skill").alias("cluster"))
    sized = comp.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (comp.join(names, "label").join(sized, "label")
            .select(F.col("node").alias("skill"), "cluster",
                    F.col("cluster_size").cast("int").alias("cluster_size")))


def skill_rank(current: DataFrame, catalog: DataFrame, damping: float = 0.85,
               squarings: int = 8) -> DataFrame:
    """Stationary random-walk score of each named skill and its rank.

    With G the teleporting transition matrix (rows sum to 1, dangling rows
    uniform), every row of G^(2^squarings) equals the stationary vector up to
    damping^(2^squarings); 8 squarings leave an error far below 1e-12.
    """
    spark = current.sparkSession
    ensure_checkpoint_dir(spark)
    named, co = skill_graph(current, catalog)
    nodes = global_row_number(named, ["ordinal"], "idx") \
        .withColumn("idx", F.col("idx") - 1).checkpoint()
    n = nodes.count()
    if n == 0:
        return nodes.select("skill", F.lit(0.0).alias("score"), F.lit(0).alias("rank"))
    idx_a = nodes.select(F.col("skill").alias("skill_a"), F.col("idx").alias("a"))
    idx_b = nodes.select(F.col("skill").alias("skill_b"), F.col("idx").alias("b"))
    w = co.join(idx_a, "skill_a").join(idx_b, "skill_b").select("a", "b", F.col("n_both").cast("double").alias("w"))
    w = w.unionByName(w.select(F.col("b").alias("a"), F.col("a").alias("b"), "w"))
    out_w = w.groupBy("a").agg(F.sum("w").alias("w_out"))
    # Dense matrix: one row per node expanded over all node indexes (no join).
    grid = nodes.select(F.col("idx").alias("a"), F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("b"))
    g = (grid.join(out_w, "a", "left").join(w, ["a", "b"], "left")
         .select("a", "b", (F.lit((1 - damping) / n) + F.lit(damping) * F.when(
             F.col("w_out") > 0, F.coalesce(F.col("w"), F.lit(0.0)) / F.col("w_out"))
             .otherwise(F.lit(1.0 / n))).alias("v"))
         .checkpoint())
    for _ in range(squarings):
        left = g.select("a", F.col("b").alias("m"), F.col("v").alias("v1"))
        right = g.select(F.col("a").alias("m"), "b", F.col("v").alias("v2"))
        g = (left.join(right, "m").groupBy("a", "b")
             .agg(F.sum(F.col("v1") * F.col("v2")).alias("v")).checkpoint())
    scores = g.groupBy(F.col("b").alias("idx")).agg((F.sum("v") / F.lit(n)).alias("score"))
    ranked = scores.join(nodes, "idx").withColumn("_neg", -F.col("score"))
    return global_row_number(ranked, ["_neg", "ordinal"], "rank").select("skill", "score", "rank")
