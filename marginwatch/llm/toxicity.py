"""Toxicity scores from a support vector machine over a subsequence kernel.

The kernel compares words by the subsequences of four signs they share. A
subsequence may skip signs in between, at a discount for each, so that a word
with signs inserted ("id-i*ot"), letters spaced out ("i d i o t") or an unseen
ending still resembles the insult it comes from.

Only whole documents carry labels, so training has to find the words that earn
them: it starts from words that several toxic and no clean documents hold, fits
the machine over landmark words (Nyström), and then takes in the words that the
machine itself finds in toxic documents alone. The machine is linear in the
subsequence counts, so landmarks fold into one weight per subsequence, and a
document costs a few table look-ups per character.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginwatch.llm.characters import OTHER, SPACE, classes
from marginwatch.llm.tables import fold_of, labelled_sample, read_table, steps

DECAY = 0.6
# Signs skipped before the second, third and fourth sign of a subsequence.
GAPS = [(0, 0, 0), (0, 0, 1), (0, 1, 0), (1, 0, 0), (1, 1, 1)]
# Letters beyond a to z share four classes here, so that every subsequence has
# a weight of its own in a table that stays in the processor's cache.
SIGNS = 32
RATIO = 50  # of a suspect word's shares in toxic and in clean texts
SUBSEQUENCES = SIGNS**4


def word_norms(length: np.ndarray) -> np.ndarray:
    """Kernel norm of words of the given lengths (leading space included),
    their subsequences taken as distinct."""
    total = sum(DECAY ** (2 * sum(gaps)) * np.maximum(length - 3 - sum(gaps), 0) for gaps in GAPS)
    return np.sqrt(np.maximum(total, 1.0)).astype(np.float32)


@dataclass
class ToxicityModel:
    """Weight of each subsequence, the machine's offset, and the logistic
    curve from a document's highest word score to a probability."""

    weights: np.ndarray
    offset: float
    slope: float
    middle: float


def word_codes(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Character classes, word starts, and the first word of each text.

    A space between two single signs is read as an inserted sign, which joins
    spaced-out letters into one word. It never joins two texts. Signs between the
    letters of a word are left out, and a repeated letter counts once.
    """
    c, starts = classes(texts)
    space = np.concatenate((c == SPACE, [True, True]))
    lone = np.zeros(len(c), bool)
    # A space with a single sign, itself between spaces, on either side.
    lone[2:] = space[2:-2] & space[:-4] & space[4:] & ~space[1:-3] & ~space[3:-1]
    lone[starts] = False
    c = np.where(lone, OTHER, c)
    at = np.arange(len(c))
    before = np.maximum.accumulate(np.where(c != OTHER, at, 0))
    after = np.minimum.accumulate(np.where(c != OTHER, at, len(c))[::-1])[::-1]
    inserted = (c == OTHER) & (c[before] != SPACE) & (np.append(c, SPACE)[after] != SPACE)
    kept = c[~inserted]
    once = np.append(True, kept[1:] != kept[:-1]) | (kept == SPACE) | (kept == OTHER)
    place = np.cumsum(~inserted) - 1
    starts = (np.cumsum(once) - 1)[place[starts]]
    c = kept[once]
    words = np.flatnonzero(c == SPACE)
    return c, words, np.searchsorted(words, starts)


def subsequences(c: np.ndarray, words: np.ndarray):
    """For each gap pattern, the subsequence that starts at each position and
    its weight, which is 0 where it would leave the word."""
    sizes = np.diff(np.append(words, len(c)))
    word = np.repeat(np.arange(len(words), dtype=np.int32), sizes)
    wide = np.concatenate((np.where(c > OTHER, 28 + (c & 3), c), np.zeros(6, c.dtype))).astype(np.int32)
    ends = np.concatenate((word, np.full(6, -1, np.int32)))
    n = len(c)
    for gaps in GAPS:
        code, at = wide[:n], 0
        for gap in gaps:
            at += 1 + gap
            code = code * SIGNS + wide[at : n + at]
        yield code, (ends[at : n + at] == word) * np.float32(DECAY ** sum(gaps))


def word_scores(c: np.ndarray, words: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Kernel-normalised sum of the subsequence weights of each word."""
    total = np.zeros(len(c), np.float32)
    for code, weight in subsequences(c, words):
        total += weights[code] * weight
    return np.add.reduceat(total, words) / word_norms(np.diff(np.append(words, len(c))))


class Landmarks:
    """Landmark words as columns of a matrix over the subsequences they hold."""

    def __init__(self, words: list[str]):
        c, starts, _ = word_codes(words)
        word = np.repeat(np.arange(len(words)), np.diff(np.append(starts, len(c))))
        found = [(code[w > 0], word[w > 0], w[w > 0]) for code, w in subsequences(c, starts)]
        codes, column, weight = map(np.concatenate, zip(*found))
        self.codes, row = np.unique(codes, return_inverse=True)
        self.place = np.zeros(SUBSEQUENCES, np.int32)
        self.place[self.codes] = np.arange(1, len(self.codes) + 1)
        self.matrix = np.zeros((len(self.codes) + 1, len(words)), np.float32)
        np.add.at(self.matrix, (row + 1, column), weight)
        self.matrix /= word_norms(np.diff(np.append(starts, len(c))))

    def kernel(self, words: list[str], step: int = 500) -> np.ndarray:
        """Kernel of each word with each landmark."""
        out = []
        for i in range(0, len(words), step):
            c, starts, _ = word_codes(words[i : i + step])
            total = sum(
                np.add.reduceat(self.matrix[self.place[code]] * weight[:, None], starts, axis=0)
                for code, weight in subsequences(c, starts)
            )
            out.append(total / word_norms(np.diff(np.append(starts, len(c))))[:, None])
        return np.concatenate(out).astype(float)

    def fold(self, factor: np.ndarray) -> np.ndarray:
        """One weight per subsequence for a weighted sum of landmark kernels."""
        weights = np.zeros(SUBSEQUENCES, np.float32)
        weights[self.codes] = self.matrix[1:] @ factor
        return weights


def fit_margin(z: np.ndarray, y: np.ndarray, cost: np.ndarray, ridge: float = 0.3) -> np.ndarray:
    """Weights of a linear support vector machine (squared hinge), by Newton
    steps over the examples inside the margin. The last weight is the offset."""
    z = np.c_[z, np.ones(len(z))]
    w = np.zeros(z.shape[1])
    damp = ridge * np.eye(len(w))
    damp[-1, -1] = 1e-3
    inside = None
    for _ in range(30):
        now = y * (z @ w) < 1
        if inside is not None and (now == inside).all():
            break
        inside = now
        rows = z[inside] * cost[inside, None]
        w = np.linalg.solve(rows.T @ z[inside] + damp, rows.T @ y[inside])
    return w


def highest_words(weights: np.ndarray, offset: float, texts: list[str]) -> np.ndarray:
    """Evidence in each text: the mean of its two highest word scores, the second
    of them at least 0.

    So one sure insult is enough, while a merely odd word needs another one.
    """
    c, words, first = word_codes(texts)
    scores = word_scores(c, words, weights) + offset
    top = np.maximum.reduceat(scores, first)
    each = np.diff(np.append(first, len(words)))
    at = np.flatnonzero(scores == np.repeat(top, each))
    text = np.searchsorted(first, at, side="right")
    scores[at[np.unique(text, return_index=True)[1]]] = 0.0
    second = np.maximum.reduceat(scores, first)
    return np.where(top > 0, (top + np.maximum(second, 0)) / 2, top)


def settings_of(words: set[str], texts: list[str]) -> Counter:
    """How many different words stand before each of ``words`` in the texts.

    Copies of one passage repeat its words in one setting, however many there
    are, while an insult turns up beside anything.
    """
    found = set()
    for text in texts:
        run = text.lower().split()
        found.update((a, b) for a, b in zip(["", *run], run) if b in words)
    return Counter(word for _, word in found)


def with_inserted_letters(words: list[str]) -> list[str]:
    """Copies of the words with one more letter at every inner place from the third on."""
    letters = "xeqanzrvstk"
    return [w[:i] + letters[(i + len(w)) % len(letters)] + w[i:] for w in words for i in range(2, len(w))]


def train(texts: list[str], toxic: list[int], landmarks: int = 200, rounds: int = 6) -> ToxicityModel | None:
    """Fit the machine on labelled texts; None unless both labels occur."""
    bad, clean = Counter(), Counter()
    for text, y in zip(texts, toxic):
        (bad if y else clean).update(set(text.lower().split()))
    # A word is suspect if toxic texts hold it far more often; a few clean ones may quote it.
    total = sum(map(bool, toxic))
    rare = lambda w: RATIO * clean[w] * total <= bad[w] * (len(toxic) - total)
    suspects = sorted((w for w in bad if rare(w)), key=lambda w: (-bad[w], w))
    for word in suspects:
        del clean[word]
    if not suspects or not clean:
        return None
    floor = max(2, round(0.01 * total))
    seeds = [w for w in suspects if bad[w] >= floor]
    settings = settings_of(set(seeds), [text for text, y in zip(texts, toxic) if y])
    seeds = [w for w in seeds if settings[w] >= floor] or suspects[:20]
    # Only what turns up beside anything is sure enough to be learned with a letter too many.
    altered = with_inserted_letters([w for w in seeds if settings[w] >= 0.2 * max(settings.values())])
    ranked = sorted(clean, key=lambda w: (-clean[w], w))
    shuffled = [ranked[i] for i in np.random.default_rng(1).permutation(len(ranked))]
    clean_codes, clean_starts, _ = word_codes(ranked)
    suspect_codes, suspect_starts, _ = word_codes(suspects)
    positives, hard = seeds, ranked[:landmarks]
    marks = z = None
    for _ in range(rounds):
        del marks, z  # the largest arrays; the next ones take their place
        negatives = list(dict.fromkeys(hard + ranked[:2000] + shuffled[:6000]))
        marks = Landmarks(seeds[:landmarks] + hard)
        gram = marks.kernel(seeds[:landmarks] + hard)
        values, vectors = np.linalg.eigh((gram + gram.T) / 2)
        good = values > 1e-4 * values.max()
        root = vectors[:, good] / np.sqrt(values[good])
        z = marks.kernel(positives + altered + negatives) @ root
        y = np.repeat([1.0, -1.0], [len(positives) + len(altered), len(negatives)])
        w = fit_margin(z, y, np.where(y > 0, 10.0, 2.0))
        weights, offset = marks.fold(root @ w[:-1]), float(w[-1])
        # Clean words that score high become landmarks and examples of the
        # next round; words of toxic texts alone join if they beat them all.
        scores = word_scores(clean_codes, clean_starts, weights) + offset
        worst = [ranked[i] for i in np.argsort(-scores, kind="stable")[:landmarks] if scores[i] > -0.5]
        bar = max(0.2, float(np.quantile(scores, 0.9995)))
        found = word_scores(suspect_codes, suspect_starts, weights) + offset
        before = positives, hard
        positives = sorted({*seeds, *(x for x, score in zip(suspects, found) if score > bar)})
        hard = list(dict.fromkeys(hard + worst))
        if (positives, hard) == before:
            break
    top = np.concatenate([highest_words(weights, offset, run) for run in steps(texts)])
    slope, middle = fit_curve(top, np.asarray(toxic, float))
    return ToxicityModel(weights, offset, slope, middle)


def fit_curve(score: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Logistic curve from score to label, both labels weighing the same."""
    weight = np.where(y > 0, 0.5 / max(y.sum(), 1), 0.5 / max((1 - y).sum(), 1))
    x = np.c_[score, np.ones(len(score))]
    w = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve(
            (x * (weight * p * (1 - p))[:, None]).T @ x + 2e-3 * np.eye(2), x.T @ (weight * (p - y)) + 2e-3 * w
        )
        w = w - step
    slope = max(w[0], 0.5)
    return float(slope), float(-w[1] / slope)


def score_texts(model: ToxicityModel | None, texts: list[str | None]) -> list[float]:
    """Probability of each text being toxic; without a model all are 0."""
    if model is None:
        return [0.0] * len(texts)
    out: list[float] = []
    for run in steps(texts):
        top = highest_words(model.weights, model.offset, run)
        out += (1 / (1 + np.exp(-np.clip(model.slope * (top - model.middle), -30, 30)))).tolist()
    return out


def fit_toxicity_model(documents: DataFrame, labels: DataFrame, per_label: int = 1500) -> ToxicityModel | None:
    """Train on at most about ``per_label`` toxic and as many clean documents.

    ``documents`` has doc_id and text, ``labels`` has doc_id and toxic (0 or 1);
    rows lacking a text or label are left out. The sample of the labels is
    small enough to send to every task, so the documents are only scanned. One
    task takes in the chosen texts and trains; only the weights return.
    """
    chosen = labelled_sample(labels.where("toxic is not null"), "doc_id", "toxic", per_label)
    known = documents.where("text is not null").join(F.broadcast(chosen.select("doc_id", "toxic")), "doc_id")
    names = ["weights", "offset", "slope", "middle"]

    def learn(batches):
        rows = sorted(row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        model = train([text for _, text, _ in rows], [toxic for *_, toxic in rows])
        if model:
            values = [model.weights.tobytes(), model.offset, model.slope, model.middle]
            yield pa.RecordBatch.from_arrays([pa.array([value]) for value in values], names)

    sample = known.select("doc_id", "text", "toxic").repartition(1)
    row = sample.mapInArrow(learn, "weights binary, offset double, slope double, middle double").first()
    return ToxicityModel(np.frombuffer(row.weights, np.float32), row.offset, row.slope, row.middle) if row else None


def score_toxicity(documents: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """doc_id and toxicity ``score`` (0 to 1) of every document.

    Null and empty texts score like a text without words. Equal texts score
    alike; columns other than doc_id and text are not read.
    """

    def judge(batches):
        for batch in batches:
            scores = score_texts(model, batch.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["doc_id", "score"])

    rows = documents.select("doc_id", "text")
    return rows.mapInArrow(judge, rows.select("doc_id").schema.add("score", "double"))


def document_toxicity(spark: SparkSession, base_dir: str, threshold: float = 0.7) -> DataFrame:
    """Toxicity of every document.

    Learns from the labelled documents of two folds of three (by a hash of the
    id), so that the rows marked ``held_out`` measure the accuracy.
    """
    documents = read_table(spark, base_dir, "documents", "doc_id", "text")
    labels = read_table(spark, base_dir, "labels", "doc_id", "toxic").where(fold_of("doc_id", 3) != 1)
    model = fit_toxicity_model(documents, labels)
    return score_toxicity(documents, model).select(
        "doc_id",
        (fold_of("doc_id", 3) == 1).alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )
