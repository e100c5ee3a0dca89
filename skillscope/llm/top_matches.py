"""Exact search for the rows with the highest inner product, as a join of Voronoi cells.

A few pivots divide the space into cells. Queries of one cell are searched together,
first among the rows of their own cells. That gives each query a score that its last match
must reach at least. A row at distance d from its pivot p scores at most q.p + |q| d, so each
group of queries has, for every cell, a distance below which no row can matter. Only the rows
beyond it are sent to the group, and one more search among them completes the result.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skillscope.llm.vectors import usable, whole_numbers
from skillscope.session import written

MATCHES = 10
SCALE = 1024
PIVOTS = 64
GROUP_QUERIES = 50_000  # in one task's memory: 26 MB with 64 components
CHUNK_ROWS = 8192       # least number of rows that a group's queries are copied for
TILE = 256              # queries compared with a batch at once
LOWEST = -(1 << 62)


class Search:
    """The best matches so far of a group of queries. Rows come in the order of their ids."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, bars: np.ndarray, k: int):
        self.ids, self.vectors, self.k = ids, vectors, k
        self.bars = bars - 1  # matches score more
        self.size = np.sqrt((vectors.astype(float) ** 2).sum(axis=1).max())
        self.query, self.score, self.row = (np.zeros(0, np.int64) for _ in range(3))

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        # Floating-point products of whole numbers are exact while all sums stay in the mantissa.
        largest = self.size * np.sqrt((vectors.astype(float) ** 2).sum(axis=1).max())
        kind = np.float32 if largest < 1 << 23 else np.float64 if largest < 1 << 52 else np.int64
        rows = vectors.T.astype(kind)
        own_row = np.flatnonzero(np.isin(ids, self.ids))
        own_query = np.searchsorted(self.ids, ids[own_row])
        found = [(self.query, self.score, self.row)]
        for start in range(0, len(self.ids), TILE):
            scores = self.vectors[start:start + TILE].astype(kind) @ rows
            here = (own_query >= start) & (own_query < start + TILE)
            scores[own_query[here] - start, own_row[here]] = LOWEST
            bars = self.bars[start:start + TILE]
            if len(ids) > self.k and (bars <= LOWEST).any():
                bars = np.maximum(bars, np.partition(scores, -self.k, axis=1)[:, -self.k].astype(np.int64) - 1)
            query, row = np.nonzero(scores > np.maximum(bars, LOWEST).astype(kind)[:, None])
            found.append((query + start, scores[query, row].astype(np.int64), ids[row]))
        query, score, row = map(np.concatenate, zip(*found))
        order = np.lexsort((row, -score, query))
        query, score, row = query[order], score[order], row[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        last = place == self.k - 1
        self.bars[query[last]] = np.maximum(self.bars[query[last]], score[last])
        self.query, self.score, self.row = query[place < self.k], score[place < self.k], row[place < self.k]

    def result(self) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(self.ids[self.query]), pa.array(self.row), pa.array(self.score)], ["query_id", "vec_id", "score"])


def top_matches(queries: DataFrame, rows: DataFrame, k: int = MATCHES, scale: int = SCALE, pivots: int = PIVOTS,
                group_queries: int = GROUP_QUERIES, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """(query_id, rank, vec_id, score): the k rows with the highest inner product with each query, ties to the smaller vec_id.

    Both tables have vec_id and embedding; a component x counts as floor(scale * x), and one that a shorter
    vector lacks as 0. A query is not matched with rows of its own vec_id. With fewer than k
    other rows, all are returned. Vectors that are null or hold a null or non-finite component, and rows
    without a vec_id, take no part. Of several queries with one vec_id the smallest vector
    asks; repeated rows each take a rank. Other columns are ignored.
    """
    spark = rows.sparkSession
    kind = rows.schema["embedding"].dataType.simpleString()
    rows, queries = (df.select("vec_id", "embedding").where(usable(F.col("embedding")) & F.col("vec_id").isNotNull()) for df in (rows, queries))
    queries = queries.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    n_rows, width = rows.agg(F.count("*"), F.coalesce(F.max(F.size("embedding")), F.lit(0))).first()
    width = max(width, queries.agg(F.coalesce(F.max(F.size("embedding")), F.lit(1))).first()[0])
    picked = rows.orderBy(F.xxhash64("vec_id"), "vec_id", "embedding").limit(pivots).select("embedding").toArrow()
    points = np.unique(whole_numbers(picked.column(0).combine_chunks(), scale, width), axis=0).astype(float)
    if not len(points):
        return rows.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0).cast("long").alias("score"))

    def place(batches):
        for batch in batches:
            vectors = whole_numbers(batch.column("embedding"), scale, width).astype(float)
            apart = np.stack([np.sqrt(((vectors - p) ** 2).sum(axis=1)) for p in points], axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(apart.argmin(axis=1).astype(np.int32)), pa.array(apart.min(axis=1))], ["vec_id", "embedding", "cell", "away"])

    placed = f"vec_id long, embedding {kind}, cell int, away double"
    rows, queries = written(rows.mapInArrow(place, placed), "placed-rows"), written(queries.mapInArrow(place, placed), "placed-queries")
    # Small cells share a group of queries, large ones have several.
    asked = dict(queries.groupBy("cell").count().collect())
    starts, parts, group, size = [0] * len(points), [1] * len(points), 0, 0
    for cell, n in sorted(asked.items()):
        if size + n > group_queries:
            group, size = group + (size > 0), 0
        starts[cell], parts[cell] = group, -(-n // group_queries)
        group, size = group + parts[cell] - 1, size + n if parts[cell] == 1 else group_queries
    lookup = lambda values: F.element_at(F.array(*map(F.lit, values)), F.col("cell") + 1)
    queries = queries.withColumn("group", lookup(starts) + F.pmod(F.xxhash64("vec_id"), lookup(parts)).cast("int"))
    own = spark.createDataFrame([(cell, g) for cell in asked for g in range(starts[cell], starts[cell] + parts[cell])], "cell int, group int")
    # So few chunks that copies of queries do not outnumber the rows.
    chunks = max(1, min(-(-n_rows // chunk_rows), n_rows // max(1, sum(asked.values()))))

    def search(batches):
        current, asking, running = None, [], None
        for batch in batches:
            spot, is_row = batch.column("spot").to_numpy(), batch.column("is_row").to_numpy(zero_copy_only=False)
            ids, bars = batch.column("vec_id").to_numpy(), batch.column("bar").to_numpy()
            vectors = whole_numbers(batch.column("embedding"), scale, width)
            edges = np.flatnonzero((np.diff(spot) != 0) | (np.diff(is_row.astype(int)) != 0)) + 1
            for a, b in zip([0, *edges.tolist()], [*edges.tolist(), len(spot)]):
                if a == b:
                    continue
                if spot[a] != current:
                    if running:
                        yield running.result()
                    current, asking, running = spot[a], [], None
                if not is_row[a]:
                    asking.append((ids[a:b], vectors[a:b], bars[a:b]))
                elif asking:
                    running = running or Search(*map(np.concatenate, zip(*asking)), k)
                    running.add(ids[a:b], vectors[a:b])
        if running:
            yield running.result()

    def searched(queries: DataFrame, sent: DataFrame) -> DataFrame:
        """The best matches of each query in each chunk of the rows sent to its group."""
        copies = queries.withColumn("chunk", F.explode(F.sequence(F.lit(0), F.lit(chunks - 1)))).withColumn("is_row", F.lit(False))
        dealt = sent.withColumn("chunk", F.pmod(F.xxhash64("vec_id"), F.lit(chunks)).cast("int")).withColumn("is_row", F.lit(True)).withColumn("bar", F.lit(LOWEST))
        both = [df.select((F.col("group").cast("long") * chunks + F.col("chunk")).alias("spot"), "is_row", "vec_id", "bar", "embedding") for df in (copies, dealt)]
        return reduce(DataFrame.unionByName, both).repartition("spot").sortWithinPartitions("spot", "is_row", "vec_id").mapInArrow(
            search, "query_id long, vec_id long, score long")

    def best(found: DataFrame) -> DataFrame:
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    near = written(best(searched(queries.withColumn("bar", F.lit(LOWEST)), rows.join(F.broadcast(own), "cell"))), "near-matches")
    reached = near.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("bar"))
    queries = written(queries.join(reached, "vec_id", "left").withColumn("bar", F.coalesce("bar", F.lit(LOWEST))), "bars")

    def reach(batches):
        for batch in batches:
            vectors, bars = whole_numbers(batch.column("embedding"), scale, width).astype(float), batch.column("bar").to_numpy()
            size, missing = np.sqrt((vectors ** 2).sum(axis=1))[:, None], bars[:, None] - vectors @ points.T
            missing -= 1e-9 * (1 + np.abs(missing))  # more than the rounding
            away = np.where(missing <= 0, 0, missing / np.maximum(size, 1e-9)) * (1 - 1e-9)
            groups = batch.column("group").to_numpy()
            for g in np.unique(groups).tolist():
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(points), g, np.int32)), pa.array(np.arange(len(points), dtype=np.int32)), pa.array(away[groups == g].min(axis=0))], ["group", "cell", "least"])

    # One row for each group and cell, about one for every 800 queries.
    least = queries.mapInArrow(reach, "group int, cell int, least double").groupBy("group", "cell").agg(F.min("least").alias("least")).join(
        F.broadcast(own), ["cell", "group"], "left_anti")
    far = searched(queries, rows.join(F.broadcast(least), "cell").where("away >= least"))
    return best(near.select("query_id", "vec_id", "score").unionByName(far)).select("query_id", "rank", "vec_id", "score")
