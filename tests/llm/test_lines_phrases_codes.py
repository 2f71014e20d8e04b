"""Common lines, collocations and vector codes against brute force on small made-up tables."""

import re
import string
from collections import Counter, defaultdict
from functools import reduce
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginwatch.llm import ball_codes, line_runs, phrases

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def documents(spark, texts, langs=None, parts=5):
    rows = [(i, text, langs[i] if langs else "en", "extra") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, key string").repartition(parts)


# --- lines ---------------------------------------------------------------------

def line_key(line):
    return line.strip(" \t\n\x0b\x0c\r").translate(LOWER)


def without_common_lines(texts, least):
    held = Counter(key for text in texts for key in {line_key(x) for x in text.split("\n")} if key)
    return ["\n".join(x for x in text.split("\n") if held[line_key(x)] < least) for text in texts]


def test_common_lines_go_everywhere(spark):
    random = Random(3)
    lines = ["Menu", " menu\t", "", " ", "É", "é", *(f"line {i}" for i in range(60))]
    texts = ["\n".join(random.choice(lines) for _ in range(random.choice([1, 3, 20]))) for _ in range(150)]
    texts += ["", "\n\n", "menu", "menu\nmenu\r", "line 1\n" * 3000]
    table = documents(spark, texts)
    got = {r.doc_id: r for r in line_runs.drop_common_lines(table, least=12).collect()}
    want = without_common_lines(texts, 12)
    assert [got[i].text for i in range(len(texts))] == want
    assert [got[i].n_lines for i in range(len(texts))] == [text.count("\n") + 1 for text in texts]
    assert got[152].n_dropped == 1 and got[150].n_dropped == 0
    assert got[0].key == "extra"


def test_odd_documents_keep_or_lose_lines_alike(spark):
    rows = [(None, "a\nb", 5)] * 3 + [(1, "a\nc", 5), (1, "x\na", 5), (2, None, 5), (3, "a", 5)]
    table = spark.createDataFrame(rows, "doc_id long, text string, n_lines int")
    got = line_runs.drop_common_lines(table, least=4).select("doc_id", "text", "n_lines", "n_dropped").collect()
    # The three equal rows are one document, so four documents hold an "a".
    assert Counter(map(tuple, got)) == Counter(
        {(None, "b", 2, 1): 3, (1, "c", 2, 1): 1, (1, "x", 2, 1): 1, (2, None, 1, 0): 1, (3, "", 1, 1): 1}
    )
    assert line_runs.drop_common_lines(table.limit(0)).collect() == []


def test_later_batches_go_on_from_the_runs(spark):
    runs = line_runs.LineRuns()
    texts = [[f"again\nrare {batch % 3}\nonce {batch}"] * 2 for batch in range(10)]
    for batch, both in enumerate(texts):
        table = spark.createDataFrame([(10 * batch + i, text) for i, text in enumerate(both)], "doc_id long, text string")
        line_runs.add_batch(runs, line_runs.line_hashes(table, 1), least=7)
    assert len(runs.levels) == 3 and all(len(level) < line_runs.RUNS for level in runs.levels)
    found = line_runs.common_lines(runs, 7)
    want = spark.createDataFrame([(0, "again\nrare 0")], "doc_id long, text string")  # 20 and 8 documents
    want = line_runs.line_hashes(want, 1).select(*line_runs.KEY)
    assert sorted(found.collect()) == sorted(want.collect())


# --- phrases ---------------------------------------------------------------------

def best_phrases(texts, langs, least, top):
    counts, words = defaultdict(Counter), Counter()
    for text, lang in zip(texts, langs):
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang or "und"] += len(found)
            for size in range(1, 5):
                counts[lang or "und"].update(tuple(found[i : i + size]) for i in range(len(found) - size + 1))
    rows = []
    for lang, count in counts.items():
        frequent = {phrase: a for phrase, a in count.items() if len(phrase) > 1 and a >= least}
        inside = Counter()
        for phrase, a in frequent.items():
            for size in range(2, len(phrase)):
                for i in range(len(phrase) - size + 1):
                    inside[phrase[i : i + size]] = max(inside[phrase[i : i + size]], a)
        scored = []
        for phrase, a in frequent.items():
            if 100 * inside[phrase] < 80 * a:
                cuts = [(count[phrase[:k]], count[phrase[k:]]) for k in range(1, len(phrase))]
                score, k = min((2_000_000 * a // (l + r), k) for k, (l, r) in enumerate(cuts))
                scored.append((-score, -a, " ".join(phrase).encode(), *cuts[k]))
        for place, (score, a, phrase, l, r) in enumerate(sorted(scored)[:top], 1):
            rows.append((lang, place, phrase.decode(), -a, l, r, words[lang], -score))
    return rows


def test_phrases_equal_a_full_count(spark):
    random = Random(5)
    words = ["new", "York", "city", "hall", "of", "the", "état", "9", "(a)"] + [f"w{i}" for i in range(40)]
    texts, langs = [], []
    for i in range(300):
        parts = [random.choice(["New  York city hall", "the\tstate of the", "of the", "état 9", random.choice(words), random.choice(words)]) for _ in range(25)]
        texts.append("".join(part + random.choice([" ", " ", "  ", ", ", ".\n", "\x0b"]) for part in parts))
        langs.append(random.choice(["en", "en", "fr", None]))
    texts[:3], langs[3] = [None, "", "of the " * 5000], "und"
    want = best_phrases(texts, langs, 30, 50)
    got = phrases.collocations(documents(spark, texts, langs), least=30, top=50)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, got.collect())) == sorted(want)
    assert {row[0] for row in want} == {"en", "fr", "und"} and any(row[2].count(" ") == 3 for row in want)


def test_late_phrases_see_every_shard(spark, monkeypatch):
    """A phrase may become frequent in the last shard only."""
    monkeypatch.setattr(phrases, "PLACES", 1 << 16)
    texts = ["alpha beta gamma delta"] * 9 + ["alpha x beta y gamma z delta"] * 9
    want = best_phrases(texts, ["en"] * 18, 9, 10)
    shards = [documents(spark, part, parts=1) for part in (texts[:1], texts[1:2], texts[2:])]
    got = phrases.collocations(reduce(DataFrame.union, shards), least=9, top=10)
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_few_strangers_pass_for_frequent_phrases(spark):
    """However many phrases are frequent, others are seldom taken for one."""
    known, strangers = (phrases.mix(np.arange(start, start + 300_000, dtype=np.uint64)) for start in (1, 10**6))
    table = spark.createDataFrame(pd.DataFrame({"phrase": known.view(np.int64)}))
    marked = phrases.both_places(table, len(known))
    assert phrases.look_up(marked, known).all()
    assert phrases.look_up(marked, strangers).mean() < 0.03


def test_each_phrase_is_named_once(spark):
    """Parts that hold the same phrases share the naming."""
    text = " ".join(f"w{i}" for i in range(500))
    rows = spark.range(0, 8, 1, 8).select(F.lit("en").alias("lang"), F.lit(text).alias("text"), F.col("id").cast("int").alias("part"), (F.col("id") % 3).alias("shard"))
    frequent = phrases.frequent_phrases(rows, 8).cache()
    assert frequent.count() == 500 + 499 + 498 + 497
    wanted = frequent.select(F.col("phrase").bitwiseXOR(F.col("turn") * phrases.TURN).alias("phrase"))
    named = phrases.name_in_turn(rows, phrases.both_places(wanted, 1994)).where("phrase is not null")
    assert named.select("phrase").distinct().count() == 1994 and named.count() < 1.1 * 1994
    assert {row.part for row in frequent.selectExpr("turn & 7 as part").distinct().collect()} == set(range(8))


def test_no_text_no_phrases(spark):
    assert phrases.collocations(documents(spark, [])).collect() == []
    assert phrases.collocations(documents(spark, [None, "", "?!"])).collect() == []


# --- codes -----------------------------------------------------------------------

def full_comparison(vectors, parts, entries, rounds):
    """Codes, errors and codebooks from comparing every part with every entry."""
    whole = np.floor(256 * np.array(vectors, float)).astype(np.int64).reshape(len(vectors), parts, -1)
    books = whole[:entries].copy()
    for last in [False] * rounds + [True]:
        away = ((whole[:, None] - books) ** 2).sum(-1)
        codes, error = away.argmin(1), away.min(1)
        for part in range(parts):
            for entry in range(len(books)):
                own = whole[codes[:, part] == entry, part]
                if len(own) and not last:
                    books[entry, part] = own.sum(0) // len(own)
    return codes, error, books.transpose(1, 0, 2)


@pytest.mark.parametrize("clustered", [True, False])
def test_codes_equal_a_full_comparison(spark, clustered):
    random = np.random.default_rng(4)
    vectors = random.normal(0, 0.3, (900, 12))
    if clustered:  # tight groups and many ties
        vectors = np.round(random.normal(0, 1, (12, 12))[random.integers(0, 12, 900)] + random.normal(0, 0.02, (900, 12)), 2)
    rows = [(i, [float(np.float32(x)) for x in v], int(i % 3)) for i, v in enumerate(vectors)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").repartition(4)
    coded, books = ball_codes.compress(table, parts=3, entries=20, rounds=3)
    got = sorted(coded.collect())
    codes, error, want = full_comparison([v for _, v, _ in rows], 3, 20, 3)
    assert (books == want).all()
    assert [r.codes for r in got] == codes.tolist()
    assert [r.distances for r in got] == error.tolist()


def test_neighbours_leave_most_entries_out():
    """In well-separated groups hardly any part leaves its stable core."""
    entries = np.arange(0, 6400, 100).reshape(1, 64, 1)
    balls = ball_codes.Balls(entries, np.full((1, 64), 60.0))
    assert balls.order.shape[2] == 2  # of 63
    parts = np.array([[3], [55], [149], [150], [6399]])
    codes, away = balls.assign(0, parts, np.array([0, 0, 1, 2, 63]))
    assert codes.tolist() == [0, 1, 1, 1, 63] and away.tolist() == [9, 2025, 2401, 2500, 9801]


def test_unusable_vectors_are_left_out(spark):
    good = [0.5] * 16
    rows = [(1, good, 1), (2, None, 1), (3, [None] + good[1:], 1), (4, [float("nan")] + good[1:], 2), (5, [float("-inf")] + good[1:], 2),
            (6, [1e30] + good[1:], None), (6, good, None), (None, good, None)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").withColumn("codes", F.lit("x"))
    coded, books = ball_codes.compress(table)
    assert Counter(r.vec_id for r in coded.collect()) == {1: 1, 6: 2, None: 1}
    assert books.shape == (16, 4, 1) and books.max() == ball_codes.LIMIT
    coded, books = ball_codes.compress(table.limit(0))
    assert coded.collect() == [] and books.size == 0
