"""Document fingerprints from Lempel-Ziv phrases.

A text is parsed from left to right into phrases, each the shortest string not
seen before in it. Texts that would compress well together share most phrases,
so the smallest hashes of the phrase set are a fingerprint, and the overlap of
two fingerprints estimates how alike the texts are.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginwatch.llm.hashing import mix, segment_hashes
from marginwatch.llm.tables import read_table

HASHES = 128


def add_phrases(text: str, phrases: dict[str, None], rest: str = "") -> str:
    """Parse ``text`` after an unfinished phrase; returns what is unfinished now."""
    phrase = rest
    for char in text:
        phrase += char
        if phrase not in phrases:
            phrases[phrase] = None
            phrase = ""
    return phrase


def smallest_hashes(text: str, phrases: dict[str, None]) -> np.ndarray:
    """The ``HASHES`` smallest hashes of the phrases that ``text`` consists of,
    in their order; an unfinished one at the end counts too."""
    ends = np.cumsum(np.fromiter(map(len, phrases), np.int64, len(phrases)))
    if text and (not len(ends) or ends[-1] < len(text)):
        ends = np.append(ends, len(text))
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    starts = np.concatenate((np.zeros(1, np.int64), ends[:-1]))[: len(ends)]
    hashes = segment_hashes(mix(codes + np.uint64(1)), starts, ends)
    return np.unique((hashes >> np.uint64(32)).astype(np.uint32))[:HASHES]


def fingerprint(text: str | None) -> np.ndarray:
    """Fingerprint of a text; empty for a null or empty one."""
    phrases: dict[str, None] = {}
    add_phrases(text or "", phrases)
    return smallest_hashes(text or "", phrases)


def fingerprint_with_edit(text: str, follower: str) -> tuple[np.ndarray, np.ndarray, str]:
    """Fingerprints of a text and of its edited form, and the edited text.

    In the edited form as many signs from the start of ``follower`` replace the
    last quarter. What both forms share is parsed once.
    """
    quarter = len(text) // 4
    cut = len(text) - quarter
    head: dict[str, None] = {}
    rest = add_phrases(text[:cut], head)
    edited_phrases = dict(head)
    edited = text[:cut] + follower[:quarter]
    add_phrases(text[cut:], head, rest)
    add_phrases(edited[cut:], edited_phrases, rest)
    return smallest_hashes(text, head), smallest_hashes(edited, edited_phrases), edited


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of phrases in common, from two fingerprints (0 to 1).

    Two empty texts are alike; an empty one is unlike any other.
    """
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    union = np.union1d(a, b)[:HASHES]
    return float(np.isin(union, np.intersect1d(a, b, assume_unique=True), assume_unique=True).mean())


def as_text(hashes: np.ndarray) -> str:
    return hashes.astype(">u4").tobytes().hex()


def dealt_in_order(documents: DataFrame, rows_per_part: int = 1000) -> DataFrame:
    """One partition per run of consecutive doc_ids, in order.

    Columns own, doc_id and text. The last row of a partition, with ``own``
    false, is the document that follows: the first one of the next run, and
    after the last run the first document of all.
    """
    count = documents.count()
    parts = max(1, count // rows_per_part)
    cuts = [i / parts for i in range(1, parts)]
    bounds = sorted(set(documents.approxQuantile("doc_id", cuts, 0.2 / parts))) if cuts else []
    placed = documents.select("doc_id", "text", F.col("doc_id").cast("double").alias("at"))
    splits = [-float("inf"), *bounds, float("inf")]
    if len(splits) > 2:
        placed = Bucketizer(splits=splits, inputCol="at", outputCol="part").transform(placed)
        placed = placed.withColumn("part", F.col("part").cast("int"))
    else:
        placed = placed.withColumn("part", F.lit(0))
    firsts = sorted(map(tuple, placed.groupBy("part").agg(F.min("doc_id")).collect()))
    ids = [first for _, first in firsts]
    before = [firsts[i - 1][0] for i in range(len(firsts))]
    own = F.struct(F.lit(True).alias("own"), "part")
    if ids:
        place = F.array_position(F.lit(ids), F.col("doc_id")).cast("int")
        ahead = F.struct(F.lit(False).alias("own"), F.element_at(F.lit(before), place).alias("part"))
        where = F.when(F.col("doc_id").isin(ids), F.array(own, ahead)).otherwise(F.array(own))
    else:
        where = F.array(own)
    dealt = placed.select(F.explode(where).alias("to"), "doc_id", "text").select("to.*", "doc_id", "text")
    dealt = dealt.repartitionById(len(splits) - 1, F.col("part")).select("own", "doc_id", "text")
    return dealt.sortWithinPartitions(F.col("own").desc(), "doc_id")


def document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint of every document, next to that of an edited form of it.

    ``near_edited`` and ``near_next`` say how alike the document is to its edited
    form and to the next document by id. Null texts count as empty.
    """
    documents = read_table(spark, base_dir, "documents", "doc_id", "text")
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]

    def batch_of(rows: list[list]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    def judge(batches):
        rows, waiting, text, last = [], None, "", None
        for batch in batches:
            for own, doc_id, following in zip(*(column.to_pylist() for column in batch.columns)):
                following = following or ""
                if waiting is not None:
                    found, changed, edited = fingerprint_with_edit(text, following)
                    if last:
                        last.append(likeness(last.pop(), found))
                        rows.append(last)
                    digest = hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest()
                    last = [waiting, len(text), digest, as_text(found), as_text(changed), likeness(found, changed), found]
                waiting, text = doc_id, following
                if not own:
                    last.append(likeness(last.pop(), fingerprint(text)))
                    rows.append(last)
            if len(rows) >= 500:
                yield batch_of(rows)
                rows = []
        if rows:
            yield batch_of(rows)

    schema = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return dealt_in_order(documents).mapInArrow(judge, schema)
