"""Near-duplicates, fingerprints, secrets, mixing and packing against plain
versions of what they compute."""

import hashlib
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from marginwatch.llm import fingerprints, mixing, near_duplicates, packing, secrets
from marginwatch.llm.tables import tokenizer_dir

# All words, passwords and keys here are made up for the tests.
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def docs_of(spark, texts):
    rows = [(i, t, None, f"s{i % 3}", None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")


def shingles(text, width):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = WORD.findall(lower)
    if len(words) < width:
        return {tuple(words)} - {()}
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)}


def components(texts, width):
    sets = [shingles(t, width) for t in texts]
    root = list(range(len(texts)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= 80 * len(a | b) and root[i] != root[j]:
                    root[i] = root[j] = min(root[i], root[j])
                    changed = True
    return root, [len(s) for s in sets]


@pytest.mark.parametrize("width", [2, 5])
def test_near_duplicates_match_all_pairs(spark, width, monkeypatch):
    monkeypatch.setattr(near_duplicates, "CELL", 8)  # so that the large group spans several cells
    rng = random.Random(width)
    texts = [None, "", " \t", "One", "one", "two words", "TWO words", "É a", "é a"]
    for _ in range(6):
        base = [f"w{rng.randrange(500)}" for _ in range(rng.choice([8, 60, 120]))]
        for _ in range(rng.choice([1, 4, 25])):
            copy = list(base)
            for _ in range(rng.choice([0, 0, 1, 3, 6])):
                copy[rng.randrange(len(copy))] = f"x{rng.randrange(500)}"
            texts.append(" ".join(copy))
    rng.shuffle(texts)
    root, sizes = components(texts, width)
    got = near_duplicates.near_duplicates(spark, docs_of(spark, texts), width).orderBy("doc_id").collect()
    assert [r.component_id for r in got] == root
    assert [r.n_shingles for r in got] == sizes


@pytest.mark.parametrize("own", [24, 50])  # the longer texts in and beyond the size class of the short ones
def test_near_duplicates_among_many_longer_texts_with_their_passage(spark, own):
    rng = random.Random(own)
    words = lambda n: [f"w{rng.randrange(10**9)}" for _ in range(n)]
    texts, pairs = [], []
    for _ in range(12):
        passage = words(100)
        pairs.append((len(texts), len(texts) + 1))
        texts += [" ".join(passage + words(n)) for n in [9, 9] + [own] * 150]
    got = near_duplicates.near_duplicates(spark, docs_of(spark, texts), 2).collect()
    found = {r.doc_id: r.component_id for r in got if r.doc_id != r.component_id}
    assert found == {b: a for a, b in pairs}


def test_near_duplicates_of_an_empty_table(spark):
    assert near_duplicates.near_duplicates(spark, docs_of(spark, [])).count() == 0


def test_duplicate_stage_keeps_one_of_each_group(spark):
    text = " ".join(f"w{i}" for i in range(50))
    docs = docs_of(spark, [text, text.upper(), None, "other words stand in this one"]).selectExpr("*", "7 as component_id")
    kept = near_duplicates.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [0, 2, 3]


def phrases(text):
    found, phrase = set(), ""
    for char in text:
        phrase += char
        if phrase not in found:
            found.add(phrase)
            phrase = ""
    return found


def test_likeness_follows_shared_phrases():
    rng = random.Random(5)
    a = "".join(rng.choice("abcde ") for _ in range(20_000))
    b = a[:15_000] + "".join(rng.choice("vwxyz ") for _ in range(5_000))
    true = len(phrases(a) & phrases(b)) / len(phrases(a) | phrases(b))
    first, second = fingerprints.fingerprint(a), fingerprints.fingerprint(b)
    assert abs(fingerprints.likeness(first, second) - true) < 0.15
    assert fingerprints.likeness(first, first) == 1 and fingerprints.likeness(first, fingerprints.fingerprint(None)) == 0


def test_edited_texts_take_from_the_next_document(spark, tmp_path):
    texts = ["abcd" * 9, None, "", "ÄÖÜ😀" * 5, "x", "hello world again"] * 4
    docs_of(spark, texts).repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    got = fingerprints.document_fingerprints(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert len(got) == len(texts)
    for i, row in enumerate(got):
        text, following = texts[i] or "", texts[(i + 1) % len(texts)] or ""
        quarter = len(text) // 4
        edited = text[: len(text) - quarter] + following[:quarter]
        assert row.n_chars == len(text) and row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert row.fingerprint == fingerprints.as_text(fingerprints.fingerprint(text))
        assert row.edited_fingerprint == fingerprints.as_text(fingerprints.fingerprint(edited))


def test_documents_dealt_into_parts_keep_their_order(spark):
    docs = docs_of(spark, [f"t{i}" for i in range(95)]).select("doc_id", "text")
    dealt = fingerprints.dealt_in_order(docs, rows_per_part=10).rdd.glom().collect()
    parts = [[(r.own, r.doc_id) for r in part] for part in dealt if part]
    assert len(parts) > 5 and sum(own for part in parts for own, _ in part) == 95
    for part in parts:
        ids = [i for _, i in part]
        assert ids == [(ids[0] + k) % 95 for k in range(len(ids))] and [own for own, _ in part].count(False) == 1


def plain_secrets(text):
    assign = re.compile(
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
    )
    found = [("assign", *m.span()) for m in assign.finditer(text) if len(m[2]) >= 12]
    found += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    found += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    return sorted(found, key=lambda x: (x[1], ["assign", "access", "hex"].index(x[0])))


def test_secrets_match_a_search_of_the_whole_text():
    rng = random.Random(6)
    parts = ["password", "Token", "secret", "api_key", "APIKEY", "=", ": ", '"', "'", "AKIA", "ABCDEFGH12345678", "deadbeef",
             "0123456789abcdef", " ", "é", "😀", "K", "ſ", "a-b_c.d+e/f", "\n", "ghp_"]
    for _ in range(3000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(14)))
        assert [s for s in secrets.find_secrets(text) if s[0] != "checked"] == plain_secrets(text), text


def test_checksum_tells_tokens_from_lookalikes():
    body = "A1b2C3d4E5f6G7h8I9j0K1l2M3n4O5"
    value, check = zlib.crc32(body.encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        check = secrets.BASE62[digit] + check
    good, bad = f"ghp_{body}{check}", f"ghp_{body}{'0' * 6}"
    assert secrets.find_secrets(f"x {good} y") == [("checked", 2, 42)]
    assert secrets.find_secrets(bad) == []
    assert secrets.redact(f"x {good} y") == "x [secret] y" and secrets.redact(None) is None


def test_redaction_changes_only_texts_with_secrets(spark):
    docs = docs_of(spark, ["plain", None, "", "token=abcdefabcdefabcdef1 end"]).selectExpr("*", "1 as spans")
    got = secrets.redact_secrets(spark, docs, "").orderBy("doc_id").collect()
    assert [r.text for r in got] == ["plain", None, "", "[secret] end"]
    assert [r.n_chars for r in got] == [None, None, None, 12]


def plain_targets(sizes, share=1.5, repeats=2.0, weights=(3, 1, 2)):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    target, free, left = {}, set(names), share * sum(sizes.values())
    while free:
        total = sum(weight[s] for s in free)
        over = {s for s in free if left * weight[s] / total > repeats * sizes[s]}
        if not over:
            return target | {s: left * weight[s] / total for s in free}
        for s in over:
            target[s] = repeats * sizes[s]
        left -= sum(target[s] for s in over)
        free -= over
    return target


def test_mix_meets_the_targets(spark):
    rng = random.Random(7)
    rows = [(i, rng.choice(["hot"] * 6 + ["b", "c", "d", None]), rng.randrange(200)) for i in range(3000)]
    rows += [(5000, "zero", 0), (5001, "one", 5000)]
    got = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, source string, size long")).collect()
    again = mixing.mix_sources(spark.createDataFrame(rows[::-1], "doc_id long, source string, size long")).collect()
    assert {(r.doc_id, r.copies) for r in got} == {(r.doc_id, r.copies) for r in again} and len(got) == len(rows)
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in got:
        sizes[r.source] += r.size
        taken[r.source] += r.size * r.copies
        assert 0 <= r.copies <= 2
    targets = plain_targets(sizes)
    for r in got:
        assert r.target == pytest.approx(targets[r.source]) and r.source_size == sizes[r.source]
    for s in set(sizes) - {"one", "zero"}:
        assert abs(taken[s] - targets[s]) <= 200


def test_long_documents_have_the_higher_odds(spark):
    """The odds of being taken are in proportion to a document's size."""
    rows = [(i, "a", 10 * 4 ** (i % 3)) for i in range(6000)]
    got = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, source string, size long"), share=0.5).collect()
    share = [sum(r.copies for r in got if r.size == size) / 2000 for size in (10, 40, 160)]
    odds = [p / (1 - p) for p in share]
    assert odds[1] / odds[0] == pytest.approx(4, rel=0.25) and odds[2] / odds[1] == pytest.approx(4, rel=0.25)


def test_mix_goes_on_past_documents_that_do_not_fit(spark):
    rows = [(100 * k + i, f"s{k}", 400 if i == 0 else 5 + i % 3) for k in range(12) for i in range(100)]
    got = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, source string, size long"), share=0.6, weights=(1.0,)).collect()
    missing, spare = {}, defaultdict(list)
    for r in got:
        missing[r.source] = missing.get(r.source, r.target) - r.size * r.copies
        if not r.copies:
            spare[r.source].append(r.size)
    assert len(missing) == 12
    for source, words in missing.items():
        assert 0 <= words < min(spare[source])


def test_mix_of_an_empty_table_and_of_texts_without_words(spark):
    empty = spark.createDataFrame([], "doc_id long, source string, size long")
    assert mixing.mix_sources(empty).count() == 0
    zero = spark.createDataFrame([(1, "a", 0), (2, None, 0)], "doc_id long, source string, size long")
    assert {r.target for r in mixing.mix_sources(zero).collect()} == {0.0}


def test_mix_stage_repeats_documents(spark):
    docs = docs_of(spark, [f"a b c d {i}" for i in range(30)]).selectExpr("*", "1 as copies")
    mixed = mixing.apply_mix(spark, docs, "")
    assert mixed.columns == docs.columns and abs(mixed.count() - 45) <= 3


def test_stages_keep_rows_without_an_id(spark):
    text = " ".join(f"w{i}" for i in range(50))
    docs = spark.createDataFrame([(None, text, "a"), (None, None, None), (5, text, "a")], "doc_id long, text string, source string")
    assert near_duplicates.drop_near_duplicates(spark, docs, "").count() == 3
    assert mixing.apply_mix(spark, docs.where("text is not null"), "").where("doc_id is null").count() >= 1


def test_packed_pieces_hold_every_token_once(spark):
    rng = random.Random(8)
    texts = [" ".join(rng.choice(["one", "Zwölf", "x1", "它们", "don't", "\n\n", "  "]) for _ in range(rng.randrange(900))) for _ in range(40)]
    texts += [None, "", "😀" * 10, "a" * 200_000, " " * 50_000, "<|endoftext|>", "a<|endoftext|>b <|endoftext|> <|endoftext", texts[0]]
    tokenizer = Tokenizer.from_file(f"{tokenizer_dir()}/byte_bpe_50k.json")
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(docs_of(spark, texts), tokenizer_dir()).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        at = 0
        for r in sorted(pieces[i], key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids))
            assert r.ids_crc32 == zlib.crc32(ids[at : at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    for rows in sequences.values():
        at = 0
        for r in sorted(rows, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 2048 and at & at - 1 == 0
    assert packing.pack_documents(docs_of(spark, []), tokenizer_dir()).count() == 0


def test_hilbert_neighbours_touch():
    grid = np.array([(x, y) for x in range(16) for y in range(16)])
    keys = packing.hilbert_keys(grid, bits=4)
    walk = grid[np.argsort(keys)]
    assert sorted(keys) == list(range(256)) and (np.abs(np.diff(walk, axis=0)).sum(1) == 1).all()
