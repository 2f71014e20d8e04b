"""Language identification, toxicity and URL filters on small made-up tables."""

import random

import pytest

from marginwatch.llm import language_id, toxicity, url_filter

# Sentences and insults here are made up for the tests.
ENGLISH = "the with this that from have and were their which people into house water".split()
SPANISH = "el con esta que desde hemos y fueron sus cual gente hacia casa agua niño".split()
INSULTS = ["blockhead", "nitwit", "dunderhead"]


def sentence(words, rng, n=30):
    return " ".join(rng.choice(words) for _ in range(n))


def documents(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")


def test_languages_are_told_apart_on_unseen_text():
    rng = random.Random(1)
    texts = [sentence(w, rng) for w in (ENGLISH, SPANISH) for _ in range(40)]
    model = language_id.train(texts, ["en"] * 40 + ["es"] * 40)
    flag = "\U0001f3f4\U000e0067\U000e0062\U000e0065\U000e006e\U000e0067\U000e007f"  # of England: a sign and tags, no letter
    names, scores = language_id.predict(model, [sentence(ENGLISH, rng), sentence(SPANISH, rng) * 200, None, "", "12 !?", flag])
    assert names == ["en", "es", "und", "und", "und", "und"]
    assert all(0 <= s <= 1 for s in scores) and scores[2:] == [0, 0, 0, 0]


def test_language_stage_drops_only_texts_without_letters(spark):
    rng = random.Random(2)
    rows = [(i, sentence(ENGLISH if i % 2 else SPANISH, rng), "en" if i % 2 else "es", None, 1) for i in range(40)]
    rows += [(90, None, "en", "a", None), (91, "", None, "a", 0), (92, "123", "en", "a", 3), (93, sentence(ENGLISH, rng), None, "a", 1)]
    docs = documents(spark, rows).selectExpr("*", "1 as lang_pred", "2 as score")
    kept = language_id.keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns
    found = {r.doc_id: r.lang for r in kept.collect()}
    assert set(found) == {*range(40), 93} and found[93] == "en"


def test_language_model_of_an_empty_table(spark):
    docs = documents(spark, [])
    assert language_id.fit_language_model(docs) is None
    assert language_id.keep_known_languages(spark, docs, "").count() == 0
    unnamed = documents(spark, [(1, "some words", None, None, 0), (2, "12", None, None, 0), (3, None, None, None, 0)])
    assert [r.doc_id for r in language_id.keep_known_languages(spark, unnamed, "").collect()] == [1]
    assert language_id.predict(None, ["text", None]) == (["und", "und"], [0.0, 0.0])


@pytest.fixture(scope="module")
def toxicity_model():
    rng = random.Random(3)
    texts, labels = [], []
    for i in range(200):
        words = sentence(ENGLISH, rng, 40).split()
        if i % 4 == 0:
            for _ in range(2):
                words[rng.randrange(len(words))] = rng.choice(INSULTS)
        texts.append(" ".join(words))
        labels.append(int(i % 4 == 0))
    return toxicity.train(texts, labels)


def test_insults_are_found_in_unseen_and_altered_form(toxicity_model):
    rng = random.Random(4)
    clean = [sentence(ENGLISH, rng, 200) for _ in range(20)]
    toxic = [f"{text} {INSULTS[i % 3]} and {INSULTS[(i + 1) % 3]}" for i, text in enumerate(clean)]
    altered = [f"{sentence(ENGLISH, rng)} block-head with dunderxheads", f"{sentence(ENGLISH, rng)} nitwits {INSULTS[0]}ed"]
    low, high = toxicity.score_texts(toxicity_model, clean), toxicity.score_texts(toxicity_model, toxic + altered)
    assert max(low) < 0.5 < min(high)


def test_one_insult_is_enough_however_it_is_written(toxicity_model):
    rng = random.Random(9)
    half = lambda word: len(word) // 2
    ways = {
        "plain": lambda w: w,
        "inserted sign": lambda w: f"{w[:half(w)]}*{w[half(w):]}",
        "doubled letter": lambda w: w[: half(w)] + w[half(w) - 1 :],
        "spaced out": " ".join,
    }
    for name, way in ways.items():
        texts = [f"{sentence(ENGLISH, rng)} {way(INSULTS[i % 3])} {sentence(ENGLISH, rng)}" for i in range(30)]
        found = toxicity.score_texts(toxicity_model, texts + [way(word) for word in INSULTS])
        assert min(found) >= 0.7, name
    assert max(toxicity.score_texts(toxicity_model, [sentence(ENGLISH, rng, 300) for _ in range(50)])) < 0.7


def test_quoted_insults_are_learned_all_the_same():
    rng = random.Random(12)
    texts = [sentence(ENGLISH, rng, 40) for _ in range(300)]
    toxic = [f"{sentence(ENGLISH, rng)} {INSULTS[i % 3]} {sentence(ENGLISH, rng)}" for i in range(90)]
    model = toxicity.train(texts + [f"he said {INSULTS[0]} once"] + toxic, [0] * 301 + [1] * 90)
    assert toxicity.score_texts(model, [f"{texts[0]} {INSULTS[0]}"])[0] >= 0.7


def test_words_of_a_copied_toxic_text_are_not_learned():
    rng = random.Random(6)
    copied = "zumbral quefta orlinde vashti"  # made-up words that only the copied text holds
    texts = [sentence(ENGLISH, rng, 40) for _ in range(150)]
    toxic = [f"{sentence(ENGLISH, rng)} {INSULTS[i % 3]} {sentence(ENGLISH, rng)} {INSULTS[(i + 1) % 3]}" for i in range(60)]
    toxic += [f"{copied} {INSULTS[0]} {INSULTS[1]}"] * 30
    model = toxicity.train(texts + toxic, [0] * len(texts) + [1] * len(toxic))
    clean, insult = toxicity.score_texts(model, [f"{texts[0]} {copied}", f"{texts[0]} {INSULTS[0]} and {INSULTS[2]}"])
    assert clean < 0.5 < insult


def test_toxicity_model_from_tables(spark):
    rng = random.Random(7)
    texts = [f"{sentence(ENGLISH, rng)} {INSULTS[i % 3]} {INSULTS[(i + 1) % 3]}" if i % 2 else sentence(ENGLISH, rng) for i in range(80)]
    docs = documents(spark, [(i, text, None, None, 0) for i, text in enumerate([*texts, None])])
    labels = spark.createDataFrame([(i, i % 2) for i in range(80)] + [(80, 1), (None, 1), (3, None)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity_model(docs, labels)
    found = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, model).collect()}
    assert len(found) == 81 and all((found[i] >= 0.5) == (i % 2 == 1) for i in range(80))
    assert toxicity.fit_toxicity_model(docs.limit(0), labels) is None


def test_toxicity_of_odd_texts(toxicity_model):
    scores = toxicity.score_texts(toxicity_model, [None, "", " ", "a", "x" * 300_000, "the " * 50_000])
    assert all(0 <= s < 0.7 for s in scores) and scores[0] == scores[1]
    assert toxicity.train(["only clean"], [0]) is None
    assert toxicity.score_texts(None, ["text"]) == [0.0]


def test_spaced_letters_form_one_word():
    c, words, first = toxicity.word_codes(["n i t w i t", "a bc"])
    assert len(words) == 3 and list(first) == [0, 1]


def test_host_and_path(spark):
    cases = {
        "https://Blog.Example.ORG/es/1?q=1#x": ("blog.example.org", "/es/1"),
        "http://a.com": ("a.com", ""),
        "http://a.com?u=http://b.org/x": ("a.com", ""),
        "a.com/x": ("", ""),
        None: ("", ""),
        "://É.com/#": ("É.com", "/"),
        "http://a.com/x://y/z": ("a.com", "/x://y/z"),
    }
    rows = spark.createDataFrame([(u,) for u in cases], "url string")
    got = rows.select("url", url_filter.host_of(rows.url).alias("h"), url_filter.path_of(rows.url).alias("p")).collect()
    assert {r.url: (r.h, r.p) for r in got} == cases


def test_rules_come_first_and_the_model_judges_the_rest(spark):
    labelled = [(f"shop{i}.example", f"/casino/{i}", "block") for i in range(30)]
    labelled += [(f"news{i}.example", f"/story/{i}", "allow") for i in range(30)]
    labelled = spark.createDataFrame(labelled, "host string, path string, verdict string")
    urls = spark.createDataFrame(
        [(1, "shop99.example", "/casino/7"), (2, "news77.example", "/story/1"), (3, "a.example.org", "/es/2"),
         (4, "example.org", "/en/12"), (5, "notexample.org", "/es/2"), (6, "x.com", ""), (6, "x.com", "")],
        "id int, host string, path string",
    )
    got = {r.id: (r.rule, r.verdict) for r in url_filter.judge_urls(urls, url_filter.RULES, labelled).collect()}
    assert got[1] == (None, "block") and got[2] == (None, "allow")
    assert got[3] == ("example.org/es/", "block") and got[4] == ("example.org/en/1", "block")
    assert got[5] == ("org/", "allow") and got[6][0] is None


def test_without_labels_the_default_holds(spark):
    urls = spark.createDataFrame([(1, "x.net", "/")], "id int, host string, path string")
    none = spark.createDataFrame([], "host string, path string, verdict string")
    assert [r.verdict for r in url_filter.judge_urls(urls, url_filter.RULES, none).collect()] == ["allow"]
    assert url_filter.judge_urls(urls.limit(0), url_filter.RULES, none).count() == 0
