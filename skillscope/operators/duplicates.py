"""Exact and near-duplicate postings (reposts of the same description).

Exact copies are grouped by a SHA-256 digest of the description plus its
length, so the shuffle carries 40 bytes per posting instead of the text.

Near copies use MinHash with banding (locality-sensitive hashing) on sets of
5-word shingles: descriptions are first collapsed to one row per distinct
text, so a large family of exact copies costs one signature. Shingles are cut in
Arrow batches and hashed in the JVM; the 48 MinHash functions run as one numpy matrix
operation per text in an Arrow-batched pandas UDF. Candidate pairs
from shared bands are verified with the exact Jaccard of their shingle sets,
and only verified pairs are expanded back to job_id pairs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from skillscope.functions.text import PLACEHOLDER, WHITESPACE_CLASS
from skillscope.operators.graph import connected_components
from skillscope.operators.roles import role_postings
from skillscope.session import ensure_checkpoint_dir, written

SHINGLE_WORDS = 5
BANDS = 12
ROWS_PER_BAND = 4


def description_digest(desc: Column) -> Column:
    return F.concat_ws(":", F.sha2(desc, 256), F.length(desc).cast("string"))


def duplicate_descriptions(current: DataFrame) -> DataFrame:
    """Groups of two or more postings with exactly the same description."""
    desc = F.col("description")
    usable = current.where((desc != "") & (desc != PLACEHOLDER))
    return (usable.groupBy(description_digest(desc).alias("_digest"))
            .agg(F.min("job_id").alias("group_job_id"),
                 F.countDistinct("job_id").alias("n_postings"),
                 F.countDistinct("company_id").alias("n_companies"))
            .where(F.col("n_postings") >= 2)
            .select("group_job_id", "n_postings", "n_companies"))


def has_shingles(desc: Column) -> Column:
    """True for texts with enough words for a shingle. Only their first words are read."""
    word, space = f"[^{WHITESPACE_CLASS}]", f"[{WHITESPACE_CLASS}]"
    return desc.rlike(f"^{space}*+(?:{word}++{space}++){{{SHINGLE_WORDS - 1}}}{word}")


def shingle_sets(texts: DataFrame) -> DataFrame:
    """(digest, sh): the distinct 64-bit hashes of the shingles of each text, from (digest, d).

    Words are those of the lower-cased text, split on runs of Unicode whitespace.
    """
    k, space = SHINGLE_WORDS, f"[{WHITESPACE_CLASS}]"

    def cut(batches):
        for batch in batches:
            # Shingles take several times the room of their text, so few texts are sent back at a time.
            for start in range(0, batch.num_rows, 200):
                rows = batch.slice(start, 200)
                split = pc.ascii_split_whitespace(pc.replace_substring_regex(rows.column(1), space, " "))
                words = split.flatten()
                some = pc.not_equal(words, "")  # spaces at the ends of a text leave empty words
                words = words.filter(some)
                first = np.concatenate([[0], np.cumsum(some.to_numpy(zero_copy_only=False))])[split.offsets.to_numpy()]
                n = max(len(words) - k + 1, 0)
                shingles = pc.binary_join_element_wise(*[words.slice(i, n) for i in range(k)], " ")
                # A shingle ends in the text it starts in.
                sizes = np.diff(first)
                whole = np.arange(n) + k <= np.repeat(first[1:], sizes)[:n]
                bounds = np.concatenate([[0], np.cumsum(np.maximum(sizes - k + 1, 0))]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(bounds), shingles.filter(pa.array(whole)))
                yield pa.RecordBatch.from_arrays([rows.column(0), lists], ["digest", "shingles"])

    shingles = texts.select("digest", F.lower("d").alias("d")).mapInArrow(cut, "digest string, shingles array<string>")
    return shingles.select("digest", F.array_distinct(F.transform("shingles", lambda s: F.xxhash64(s))).alias("sh"))


def minhash_band_udf(bands: int = BANDS, rows: int = ROWS_PER_BAND, seed: int = 20240611):
    """A pandas UDF mapping shingle-hash sets to one MinHash key per band.

    Each of bands*rows hash functions is x -> mix(a*x + b) over wrapping 64-bit
    integers; a band's key folds its ``rows`` minima into one integer. The
    function is built here (not at module level) so that it is shipped to the
    executors by value and needs no installed package there.
    """
    rng = np.random.default_rng(seed)
    a = rng.integers(1, 2**63 - 1, size=bands * rows, dtype=np.int64).astype(np.uint64) | np.uint64(1)
    b = rng.integers(0, 2**63 - 1, size=bands * rows, dtype=np.int64).astype(np.uint64)
    weights = np.array([(0x9E3779B97F4A7C15 * (i + 1)) % 2**64 for i in range(rows)], dtype=np.uint64)
    offsets = np.arange(bands, dtype=np.uint64)

    def keys_of(shingles) -> list:
        x = np.asarray(shingles, dtype=np.int64).astype(np.uint64)
        with np.errstate(over="ignore"):
            h = x[None, :] * a[:, None]
            h += b[:, None]
            shifted = h >> np.uint64(29)
            h ^= shifted
            h *= np.uint64(0xBF58476D1CE4E5B9)
            h ^= np.right_shift(h, np.uint64(32), out=shifted)
            sig = h.min(axis=1).reshape(bands, rows)
            keys = (sig * weights[None, :]).sum(axis=1) + offsets
        return keys.view(np.int64).tolist()

    @pandas_udf(T.ArrayType(T.LongType()))
    def band_keys(shingles: pd.Series) -> pd.Series:
        return pd.Series([keys_of(s) for s in shingles])

    return band_keys


def similar_texts(docs: DataFrame, threshold: float) -> tuple[DataFrame, DataFrame]:
    """From (job_id, d, digest): the digests of texts of five words or more, and their pairs (da, db, similarity)."""
    # Shingle sets feed the signatures, the verification and the membership
    # join; write them once.
    ensure_checkpoint_dir(docs.sparkSession)
    texts = shingle_sets(docs.where(has_shingles(F.col("d"))).select("digest", "d").distinct()).checkpoint()
    banded = texts.select("digest", F.posexplode(minhash_band_udf()(F.col("sh"))).alias("band", "bucket"))
    left = banded.select(F.col("digest").alias("da"), "band", "bucket")
    right = banded.select(F.col("digest").alias("db"), "band", "bucket")
    candidates = (left.join(right, ["band", "bucket"]).where(F.col("da") < F.col("db"))
                  .select("da", "db").distinct())
    sa = texts.select(F.col("digest").alias("da"), F.col("sh").alias("sa"))
    sb = texts.select(F.col("digest").alias("db"), F.col("sh").alias("sb"))
    inter = F.size(F.array_intersect("sa", "sb"))
    verified = (candidates.join(sa, "da").join(sb, "db")
                .select("da", "db", (inter / (F.size("sa") + F.size("sb") - inter)).alias("similarity"))
                .where(F.col("similarity") >= threshold))
    return texts.select("digest"), verified


def described(current: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """(job_id, d, digest) and the columns to ``keep`` of all postings, written once: finding the current ones sorts whole rows."""
    return written(current.select("job_id", *keep or [], F.col("description").alias("d"), description_digest(F.col("description")).alias("digest")), "described")


def openings(current: DataFrame, threshold: float = 0.8) -> DataFrame:
    """(job_id, title, opening): postings joined by a chain of nearly equal descriptions share an opening.

    A posting whose description has under five words is an opening of its own.
    """
    postings = described(current, ["title"])
    digests, pairs = similar_texts(postings, threshold)
    edges = written(pairs.select(F.col("da").alias("src"), F.col("db").alias("dst")), "similar-texts")
    ends = edges.select(F.col("src").alias("node")).unionByName(edges.select(F.col("dst").alias("node"))).distinct()
    groups = connected_components(ends.withColumn("label", F.col("node")), edges)
    texts = digests.join(groups, digests["digest"] == groups["node"], "left").select("digest", F.coalesce("label", "digest").alias("group"))
    # Short descriptions are keyed by job_id, so that the many empty ones are no hot key.
    keyed = postings.select("job_id", "title", F.when(has_shingles(F.col("d")), F.col("digest")).otherwise(F.col("job_id").cast("string")).alias("digest"))
    return keyed.join(texts, "digest", "left").select("job_id", "title", F.coalesce("group", "digest").alias("opening"))


def role_openings(current: DataFrame, roles: DataFrame) -> DataFrame:
    """Per role: its postings, and the different openings among them; roles without postings have zeros."""
    matched = role_postings(openings(current), roles, ["job_id", "opening"])
    counts = matched.groupBy("role").agg(F.count(F.lit(1)).alias("n_postings"), F.countDistinct("opening").alias("n_openings"))
    return roles.select("role").join(counts, "role", "left").fillna(0, ["n_postings", "n_openings"])


def near_duplicate_postings(current: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Pairs of postings whose description shingle sets have Jaccard >= threshold."""
    docs = described(current).where(F.col("d").isNotNull())
    texts, verified = similar_texts(docs, threshold)
    members = docs.select("digest", "job_id").join(texts, "digest")
    ma = members.select(F.col("digest").alias("da"), F.col("job_id").alias("ja"))
    mb = members.select(F.col("digest").alias("db"), F.col("job_id").alias("jb"))
    across = (verified.join(ma, "da").join(mb, "db")
              .select(F.least("ja", "jb").alias("job_id_a"), F.greatest("ja", "jb").alias("job_id_b"),
                      "similarity"))
    same = (ma.join(mb.withColumnRenamed("db", "da"), "da")
            .where(F.col("ja") < F.col("jb"))
            .select(F.col("ja").alias("job_id_a"), F.col("jb").alias("job_id_b"),
                    F.lit(1.0).alias("similarity")))
    return across.unionByName(same)
