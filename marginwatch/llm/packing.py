"""Pack tokenised documents into training sequences along a Hilbert curve.

Each document becomes a vector of hashed letter pairs, projected to four
dimensions. Sorted by the position on a space-filling curve through them, like
documents stand together and share sequences. Documents are cut where a sequence
is full, and the last tokens of a partition fill sequences whose lengths are
powers of two, so nothing is padded.
"""

from __future__ import annotations

import base64
import json
import os
import zlib
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from marginwatch.llm.characters import CLASSES, classes
from marginwatch.llm.tables import read_table, steps, tokenizer_dir
from marginwatch.operators.sequence import chunk_count

LENGTH = 2048
END = 1  # closes every document
AXES, BITS = 4, 15
# How the tokenizer splits text before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
TASK_BYTES = 64 << 20  # of the stored documents that one task packs


@lru_cache(maxsize=1)
def encoder(folder: str) -> tiktoken.Encoding:
    """The byte-level tokenizer of 50,257 ids, in its rank form, which gives the
    same ids as its JSON form several times faster. Special tokens, which only the
    JSON form lists, have their own ids wherever a text spells them out."""
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as file:
        special = {token["content"]: token["id"] for token in json.load(file)["added_tokens"] if token["special"]}
    ranks = {token: rank for token, rank in ranks.items() if rank not in special.values()}
    return tiktoken.Encoding("byte_bpe_50k", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)


def hilbert_keys(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Position along the Hilbert curve of points with integer coordinates
    below ``2**bits``, one row each (Skilling's transform)."""
    x = points.astype(np.int64).T.copy()
    n = len(x)
    bit = 1 << (bits - 1)
    while bit > 1:
        low = bit - 1
        for i in range(n):
            flip = (x[i] & bit) > 0
            swap = np.where(flip, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(flip, low, swap)
            x[i] ^= swap
        bit >>= 1
    for i in range(1, n):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    bit = 1 << (bits - 1)
    while bit > 1:
        turn ^= np.where(x[-1] & bit, bit - 1, 0)
        bit >>= 1
    x ^= turn
    key = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for i in range(n):
            key = key << 1 | (x[i] >> b & 1)
    return key


@lru_cache(maxsize=1)
def projection() -> np.ndarray:
    return np.random.default_rng(5).standard_normal((CLASSES * CLASSES, AXES)).astype(np.float32)


def curve_keys(texts: list[str]) -> np.ndarray:
    """Hilbert key of each text, from its letter pairs."""
    c, starts = classes(texts)
    pairs = c[:-1].astype(np.int32) * CLASSES + c[1:] if len(c) > 1 else np.zeros(0, np.int32)
    ends = np.append(starts[1:], len(c)) - 1
    counts = np.stack([np.bincount(pairs[a:b], minlength=CLASSES * CLASSES) for a, b in zip(starts, ends)])
    size = np.sqrt((counts.astype(float) ** 2).sum(1))
    place = counts @ projection() / np.maximum(size, 1)[:, None]
    return hilbert_keys(np.clip((place / 8 + 0.5) * 2**BITS, 0, 2**BITS - 1).astype(np.int64))


def powers_of_two(tokens: int) -> list[int]:
    """Different powers of two that add up to ``tokens``, largest first."""
    return [1 << b for b in range(tokens.bit_length() - 1, -1, -1) if tokens >> b & 1]


def pack_documents(documents: DataFrame, folder: str) -> DataFrame:
    """Pieces of the documents and their places in sequences.

    ``documents`` has doc_id and text (null: empty); rows that share an id are
    packed each by itself. A piece has start and length in its document's ids,
    the CRC-32 of its ids, the document's number of ids, and its sequence_id and
    offset there. Sequences hold up to 2048 ids without padding.
    """
    rows = documents.select("doc_id", "text")

    def place(batches):
        for batch in batches:
            keys = [curve_keys(run) for run in steps(batch.column(1).to_pylist())]
            keys = np.concatenate(keys) if keys else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(keys, pa.int64())], ["doc_id", "text", "key"])

    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]

    def pack(batches):
        encode = partial(encoder(folder).encode, allowed_special="all")
        sequence = TaskContext.get().partitionId() << 32
        out: list[tuple] = []

        def close(pieces: list[tuple]) -> None:
            nonlocal sequence
            offset = 0
            for doc_id, start, ids, tokens in pieces:
                out.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes()), tokens, sequence, offset))
                offset += len(ids)
            sequence += 1

        def fill(waiting: list[tuple], piece: tuple, length: int) -> tuple | None:
            """Add a piece to a sequence; returns what goes beyond its length."""
            doc_id, start, ids, tokens = piece
            room = length - sum(len(p[2]) for p in waiting)
            waiting.append((doc_id, start, ids[:room], tokens))
            if len(ids) >= room:
                close(waiting)
                waiting.clear()
            return (doc_id, start + room, ids[room:], tokens) if len(ids) > room else None

        waiting: list[tuple] = []
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = np.array([*encode(text or ""), END], "<u4")
                piece = (doc_id, 0, ids, len(ids))
                while piece:
                    piece = fill(waiting, piece, LENGTH)
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in zip(*out)], names)
                out.clear()
        rest, waiting = waiting, []
        lengths = iter(powers_of_two(sum(len(p[2]) for p in rest)))
        length = next(lengths, 0)
        for piece in rest:
            while piece:
                piece = fill(waiting, piece, length)
                if not waiting:
                    length = next(lengths, 0)
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in zip(*out)], names)

    placed = rows.mapInArrow(place, rows.select("*").schema.add("key", "long"))
    sorted_rows = placed.repartitionByRange(chunk_count(documents, TASK_BYTES), "key", "doc_id").sortWithinPartitions("key", "doc_id").select("doc_id", "text")
    return sorted_rows.mapInArrow(pack, ", ".join(f"{name} long" for name in names))


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents, packed into sequences of at most 2048 tokens."""
    return pack_documents(read_table(spark, base_dir, "documents", "doc_id", "text"), tokenizer_dir())


def pack_stage(spark: SparkSession, documents: DataFrame, base_dir: str) -> DataFrame:
    """Pack the given documents (see :func:`pack_documents`)."""
    return pack_documents(documents, tokenizer_dir())
