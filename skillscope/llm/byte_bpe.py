"""Byte-level BPE encoding and decoding of whole documents.

A text is cut into chunks that Spark encodes in parallel. Each chunk is read
together with the start of the next one. A place where a space follows a
visible character always ends a pre-token, whatever came before, so both
neighbours find the same first such place after the nominal cut, and the text
between two of these places can be encoded on its own. The ids equal those of
encoding the text in one go.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skillscope.llm.tables import pieces

# The vocabulary's published split pattern: one match is one pre-token.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK_CHARS = 100_000
BREAK = re.compile(r"\S(?= )")


def read_ranks(path: str) -> bytes:
    """The rank file (base64 token and rank per line) as bytes, for sending to the workers."""
    with open(path, "rb") as f:
        return f.read()


def parse_ranks(ranks: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines()) if token}


def next_break(text: str, start: int) -> int:
    """First position after ``start`` where a space follows a visible character, else the end."""
    found = BREAK.search(text, start)
    return found.end() if found else len(text)


def overlapping_chunks(text: str, size: int) -> Iterator[str | tuple[int, str, int]]:
    """(number, text, overlap start) of each chunk; the overlap reaches the first break behind it."""
    start = number = 0
    while True:
        end = start + size
        stop = next_break(text, end) if end < len(text) else len(text)
        yield number, text[start:stop + 1], min(end, len(text)) - start
        if stop >= len(text):
            return
        # Cuts that would fall inside one long unbroken run are skipped.
        start += size * ((stop - start - 1) // size)
        number += 1


def own_part(chunk: str, number: int, overlap: int) -> str:
    """What this chunk encodes: from its first break up to the first break of the next chunk."""
    first = next_break(chunk, 0) if number else 0
    return chunk[first:next_break(chunk, overlap) if overlap < len(chunk) else len(chunk)]


def encode(docs: DataFrame, ranks: bytes, chunk_chars: int = CHUNK_CHARS, and_decode: bool = False) -> DataFrame:
    """Token ids of every text: (doc_id, ids), ids as little-endian unsigned 32-bit integers.

    With ``and_decode`` also ``decoded``, the bytes that the ids stand for, from the same pass over the texts.

    One row comes back for each row given, repeated ids included. A null or
    empty text gives no ids. Other columns are ignored. Texts of more than
    ``chunk_chars`` characters are encoded as chunks spread over the cluster,
    each different text once.
    """
    sent = docs.sparkSession.sparkContext.broadcast(ranks)
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))

    def encoder() -> tiktoken.Encoding:
        return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=parse_ranks(sent.value), special_tokens={})

    def encode_rows(batches):
        bpe = encoder()
        for batch in pieces(batches):
            ids = [bpe.encode_to_numpy(t, disallowed_special=()).astype("<u4") for t in batch.column("text").to_pylist()]
            columns = {"doc_id": batch.column("doc_id"), "ids": pa.array([i.tobytes() for i in ids], pa.binary())}
            if and_decode:
                columns["decoded"] = pa.array([bpe.decode_bytes(i.tolist()) for i in ids], pa.binary())
            yield pa.RecordBatch.from_pydict(columns)

    def cut(batches):
        for batch in batches:
            for digest, text in zip(batch.column("digest").to_pylist(), batch.column("text").to_pylist()):
                for number, chunk, overlap in overlapping_chunks(text, chunk_chars):
                    yield pa.RecordBatch.from_pylist([{"digest": digest, "number": number, "chunk": chunk, "overlap": overlap}])

    def encode_chunks(batches):
        bpe = encoder()
        for batch in batches:
            for row in batch.to_pylist():
                part = own_part(row["chunk"], row["number"], row["overlap"])
                ids = bpe.encode_to_numpy(part, disallowed_special=()).astype("<u4").tobytes()
                yield pa.RecordBatch.from_pylist([{"digest": row["digest"], "number": row["number"], "part": ids}])

    @F.pandas_udf("binary")
    def joined(parts):
        return parts.map(b"".join)

    long = F.length("text") > chunk_chars
    long_docs = docs.where(long).withColumn("digest", F.sha2("text", 256))
    chunks = (long_docs.select("digest", "text").dropDuplicates(["digest"])
              .mapInArrow(cut, "digest string, number long, chunk string, overlap long")
              .repartition("digest", "number"))
    whole = (chunks.mapInArrow(encode_chunks, "digest string, number long, part binary")
             .groupBy("digest").agg(F.sort_array(F.collect_list(F.struct("number", "part"))).alias("parts"))
             .select("digest", joined("parts.part").alias("ids")))
    short = docs.where(~long).mapInArrow(encode_rows, "doc_id long, ids binary" + (", decoded binary" if and_decode else ""))
    joined_docs = long_docs.select("doc_id", "digest").join(whole, "digest").select("doc_id", "ids")
    return short.unionByName(decode(joined_docs, ranks) if and_decode else joined_docs)


def decode(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """Bytes of every row's ids: (doc_id, ids, decoded). Null ids decode to no bytes."""
    sent = encoded.sparkSession.sparkContext.broadcast(ranks)

    def decode_rows(batches):
        tokens = {rank: token for token, rank in parse_ranks(sent.value).items()}
        for batch in pieces(batches):
            texts = [b"".join(map(tokens.__getitem__, np.frombuffer(ids or b"", "<u4").tolist())) for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("ids"), pa.array(texts, pa.binary())], ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(decode_rows, "doc_id long, ids binary, decoded binary")
