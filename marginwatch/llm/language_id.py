"""Language identification by a string kernel.

Two texts are alike in as far as they share character n-grams of one to three
signs (a blended spectrum, presence only). Kernel ridge regression, one
language against the rest, is trained over a set of landmark texts (Nyström).
The kernel is an inner product of presence vectors, so landmarks and
coefficients fold into one weight per n-gram and language, and a batch of
texts is scored by one matrix product.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginwatch.llm.characters import CLASSES, classes, is_letter
from marginwatch.llm.tables import fold_of, labelled_sample, read_table, steps

TRIGRAM_BUCKETS = 8192
FEATURES = CLASSES + CLASSES * CLASSES + TRIGRAM_BUCKETS
WINDOW = 2048  # characters; longer texts are the mean of their windows
UNDETERMINED = "und"


@dataclass
class LanguageModel:
    """Weights per n-gram and language, and each language's prior."""

    languages: list[str]
    weights: np.ndarray
    prior: np.ndarray


def presence(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Presence of each n-gram in each window, the first window of each text,
    and whether each text has a letter."""
    codes, starts = classes(texts)
    letters = np.logical_or.reduceat(is_letter(codes), starts)
    c = np.where(is_letter(codes), codes, 0).astype(np.int64)
    sizes = np.diff(np.append(starts, len(c)))
    windows = -(-sizes // WINDOW)
    first = np.cumsum(windows) - windows
    row = np.repeat(first, sizes) + (np.arange(len(c)) - np.repeat(starts, sizes)) // WINDOW
    found = np.zeros((int(windows.sum()), FEATURES), bool)
    flat, base = found.reshape(-1), row * FEATURES
    flat[base + c] = True
    pairs = c[:-1] * CLASSES + c[1:]
    flat[base[:-1] + CLASSES + pairs] = True
    triples = (pairs[:-1] * CLASSES + c[2:]) * 40503 >> 5 & TRIGRAM_BUCKETS - 1
    flat[base[:-2] + CLASSES + CLASSES * CLASSES + triples] = True
    return found, first, letters


def unit_rows(found: np.ndarray) -> np.ndarray:
    rows = found.astype(np.float32)
    return rows / np.sqrt(found.sum(1, dtype=np.float32))[:, None]


def train(texts: list[str], languages: list[str], landmarks: int = 300, ridge: float = 1e-4) -> LanguageModel:
    """Fit the one-versus-rest regressions on labelled texts."""
    names = sorted(set(languages))
    number = {name: i for i, name in enumerate(names)}
    rows, labels, at = [], [], 0
    for run in steps(texts):
        found, first, _ = presence(run)
        rows.append(np.packbits(found, axis=1))
        each = np.diff(np.append(first, len(found)))
        labels.append(np.repeat([number[x] for x in languages[at : at + len(run)]], each))
        at += len(run)
    packed, label = np.concatenate(rows), np.concatenate(labels)
    unpacked = lambda part: unit_rows(np.unpackbits(part, axis=1, count=FEATURES).astype(bool))
    chosen = np.random.default_rng(1).permutation(len(packed))[:landmarks]
    marks = unpacked(packed[chosen])
    kernel = np.concatenate([unpacked(packed[i : i + 512]) @ marks.T for i in range(0, len(packed), 512)]).astype(float)
    target = np.eye(len(names))[label]
    prior = target.mean(0)
    gram = (marks @ marks.T).astype(float)
    left = kernel.T @ kernel + ridge * len(packed) * gram + 1e-6 * np.eye(len(marks))
    alpha = np.linalg.solve(left, kernel.T @ (target - prior))
    return LanguageModel(names, (marks.T @ alpha).astype(np.float32), prior)


def predict(model: LanguageModel | None, texts: list[str | None]) -> tuple[list[str], list[float]]:
    """Language and score (0 to 1) of each text. Texts without a letter, and
    all texts where nothing could be learned, are ``und`` with score 0."""
    names: list[str] = []
    scores: list[float] = []
    for run in steps(texts):
        if model is None:
            names += [UNDETERMINED] * len(run)
            scores += [0.0] * len(run)
            continue
        found, first, letters = presence(run)
        size = np.sqrt(np.maximum(found.sum(1), 1))[:, None]
        out = found.astype(np.float32) @ model.weights / size
        each = np.diff(np.append(first, len(found)))[:, None]
        out = np.add.reduceat(out, first, axis=0) / each + model.prior
        best = out.argmax(1)
        names += [model.languages[b] if ok else UNDETERMINED for b, ok in zip(best, letters)]
        scores += np.where(letters, np.clip(out.max(1), 0, 1), 0.0).tolist()
    return names, scores


def fit_language_model(labelled: DataFrame, per_language: int = 400) -> LanguageModel | None:
    """Train on at most about ``per_language`` texts of each language.

    ``labelled`` has doc_id, text and lang. Returns None if no row has both a
    text and a language.
    """
    known = labelled.where("lang is not null and text is not null and lang != 'und'")
    rows = sorted(labelled_sample(known, "doc_id", "lang", per_language).select("doc_id", "text", "lang").collect())
    return train([r.text for r in rows], [r.lang for r in rows]) if rows else None


def identify_languages(documents: DataFrame, model: LanguageModel | None, keep: list[str]) -> DataFrame:
    """The ``keep`` columns as struct ``row``, with ``lang_pred`` and ``score``.

    Null and empty texts and texts without any letter get ``und`` and 0.
    Repeated rows are judged alike; columns outside ``keep`` are not read, and
    those inside may have any name.
    """
    rows = documents.select(F.struct(*keep).alias("row"), "text")
    schema = rows.select("row").schema.add("lang_pred", "string").add("score", "double")

    def judge(batches):
        for batch in batches:
            names, scores = predict(model, batch.column(1).to_pylist())
            columns = [batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, names=["row", "lang_pred", "score"])

    return rows.mapInArrow(judge, schema)


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The predicted language of every document.

    Learns from the documents of three folds of four (by a hash of the id),
    so that the rows marked ``held_out`` measure the accuracy.
    """
    documents = read_table(spark, base_dir, "documents", "doc_id", "text", "lang")
    model = fit_language_model(documents.where(fold_of("doc_id", 4) != 2))
    judged = identify_languages(documents, model, ["doc_id"]).select("row.doc_id", "lang_pred", "score")
    return judged.select("doc_id", (fold_of("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score")


def keep_known_languages(spark: SparkSession, documents: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents in no language at all (no text, or no letter in it).

    The language of the others replaces ``lang`` where that is missing. If no
    document names a language, nothing can be learned and ``lang`` stays null.
    """
    model = fit_language_model(documents)
    if model is None:
        return documents.where(F.col("text").rlike(r"\p{L}"))
    judged = identify_languages(documents, model, documents.columns)
    named = judged.where(F.col("lang_pred") != UNDETERMINED).select("row.*", F.col("lang_pred").alias("__named"))
    return named.withColumn("lang", F.coalesce("lang", "__named")).select(*documents.columns)
