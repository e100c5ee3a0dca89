"""Language identification by the nearest of several centroids per language.

A text becomes a TF-IDF vector of hashed byte trigrams of unit length. Each
language keeps a few centroids, found by k-means on a bounded sample of labelled
texts, so that different kinds of text in one language each have one near them.
The nearest centroid by cosine names the language; texts too far from all of
them are rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DIMENSIONS = 4096
UNDETERMINED = "und"
ROWS_AT_ONCE = 256


@dataclass
class LanguageModel:
    languages: list[str]      # language of each centroid
    centroids: np.ndarray     # one unit vector per row
    idf: np.ndarray


def trigram_counts(text: str | None) -> np.ndarray:
    """Counts of hashed byte trigrams; all but letters count as one space character."""
    raw = np.frombuffer((text or "").lower().encode("utf-8", "replace"), np.uint8)
    letter = (raw >= 128) | ((raw >= 97) & (raw <= 122))
    raw = np.where(letter, raw, 32).astype(np.uint32)
    padded = np.concatenate(([32], raw, [32])).astype(np.uint32)
    code = (padded[:-2] << 16) | (padded[1:-1] << 8) | padded[2:]
    code = code[code != 0x202020]
    return np.bincount((code * np.uint32(2654435761)) >> np.uint32(20), minlength=DIMENSIONS).astype(np.float32)


def has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


def weighted(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Unit-length TF-IDF rows with damped counts; rows without trigrams stay zero."""
    v = np.log1p(counts) * idf
    return v / np.maximum(np.linalg.norm(v, axis=1, keepdims=True), 1e-9)


def cluster(rows: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Up to k unit centroids of unit rows: k-means by cosine, started from mutually distant rows."""
    centres = rows[:1]
    while len(centres) < min(k, len(rows)):
        centres = np.vstack([centres, rows[np.argmin((rows @ centres.T).max(axis=1))]])
    for _ in range(rounds):
        nearest = (rows @ centres.T).argmax(axis=1)
        sums = np.stack([rows[nearest == i].sum(axis=0) for i in range(len(centres)) if (nearest == i).any()])
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    return centres


def fit(labelled: DataFrame, clusters: int = 4, rows_per_language: int = 800) -> LanguageModel:
    """Learn from columns text and lang, using about ``rows_per_language`` different texts of each language.

    Rows without a language or text teach nothing, and copies of a text count once. The
    sample is taken by a hash of the text, so it is the same on every run.
    """
    labelled = labelled.select("text", "lang").where("lang is not null and text is not null")
    texts = labelled.select("lang", F.xxhash64("text").alias("text")).distinct()
    sizes = {r["lang"]: r["count"] for r in texts.groupBy("lang").count().collect()}
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, rows_per_language / n))]) if sizes else None

    @F.pandas_udf("binary")
    def counts(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: trigram_counts(t).tobytes())

    if not sizes:
        return LanguageModel([], np.zeros((0, DIMENSIONS), np.float32), np.ones(DIMENSIONS, np.float32))
    picked = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000).distinct()
    rows = picked.select("lang", counts("text").alias("counts")).toPandas().sort_values(["lang", "counts"])
    matrix = np.stack([np.frombuffer(x, np.float32) for x in rows["counts"]]) if len(rows) else np.zeros((0, DIMENSIONS), np.float32)
    idf = np.log((1 + len(matrix)) / (1 + (matrix > 0).sum(axis=0))).astype(np.float32) + 1
    unit = weighted(matrix, idf)
    languages, centroids = [], []
    for lang in sorted(set(rows["lang"])):
        own = cluster(unit[(rows["lang"] == lang).to_numpy()], clusters)
        languages += [lang] * len(own)
        centroids.append(own)
    return LanguageModel(languages, np.vstack(centroids) if centroids else np.zeros((0, DIMENSIONS), np.float32), idf)


def predict(docs: DataFrame, model: LanguageModel, max_distance: float = 1.0) -> DataFrame:
    """Language of every row's text: (doc_id, lang_pred, score), score the cosine to the nearest centroid.

    ``und`` with score 0 marks texts that are null or have no letter; it also marks
    texts whose cosine distance to every centroid is over ``max_distance`` (at 1.0
    none is). With no language learned, every text is ``und``.
    """
    @F.pandas_udf("lang_pred string, score double")
    def nearest(texts: pd.Series) -> pd.DataFrame:
        langs, scores = [], []
        for start in range(0, len(texts), ROWS_AT_ONCE):
            part = texts.iloc[start:start + ROWS_AT_ONCE]
            if not model.languages:
                langs += [UNDETERMINED] * len(part)
                scores += [0.0] * len(part)
                continue
            cosine = weighted(np.stack([trigram_counts(t) for t in part]), model.idf) @ model.centroids.T
            best, top = cosine.argmax(axis=1), np.clip(cosine.max(axis=1), 0, 1)
            known = [has_letter(t) and 1 - s <= max_distance for t, s in zip(part, top)]
            langs += [model.languages[b] if k else UNDETERMINED for b, k in zip(best, known)]
            scores += [float(s) if k else 0.0 for s, k in zip(top, known)]
        return pd.DataFrame({"lang_pred": langs, "score": scores})

    return docs.select("doc_id", nearest("text").alias("found")).select("doc_id", "found.*")
