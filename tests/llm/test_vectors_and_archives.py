"""Vector search against brute force, and archives that are damaged on purpose."""

import gzip
import hashlib
import io
import random

import numpy as np
from pyspark.sql import functions as F

from marginwatch.llm import neighbours, warc


def plain_neighbours(vectors, is_query, k=5):
    good = {i: np.array(v, float) for i, v in vectors.items() if v and None not in v and np.isfinite(np.array(v, float)).all() and any(v)}
    out = []
    for i, v in good.items():
        if is_query(i):
            others = [(-(v * w).sum() / (np.sqrt((v * v).sum()) * np.sqrt((w * w).sum())), j)
                      for j, w in good.items() if j != i and len(w) == len(v)]
            out += [(i, rank + 1, j, -score) for rank, (score, j) in enumerate(sorted(others)[:k])]
    return sorted(out)


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = {i: rng.standard_normal(16).astype(np.float32).tolist() for i in range(600)}
    for i in range(100, 160):
        vectors[i] = vectors[100]  # ties
    for i in range(200, 260):
        vectors[i] = (np.array(vectors[200], np.float32) * np.float32(1 + 1e-4 * i)).tolist()
    vectors |= {700: None, 710: [0.0] * 16, 720: [1.0] * 15 + [None], 730: [float("nan")] * 16, 740: [1.0, 2.0], 750: []}
    table = spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<float>")
    got = neighbours.nearest_neighbours(table.selectExpr("*", "1 as score"), F.col("vec_id") % 10 == 0).collect()
    want = plain_neighbours(vectors, lambda i: i % 10 == 0)
    assert [tuple(r)[:3] for r in sorted(map(tuple, got))] == [r[:3] for r in want]
    assert np.allclose([r[3] for r in sorted(map(tuple, got))], [r[3] for r in want], atol=1e-14)


def test_fewer_vectors_than_asked_for(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 1.0])], "vec_id long, embedding array<float>")
    rows = neighbours.nearest_neighbours(table, F.col("vec_id") % 50 == 0).collect()
    assert [tuple(r) for r in rows] == [(0, 1, 1, 0.0)]
    assert neighbours.nearest_neighbours(table.limit(0), F.col("vec_id") % 50 == 0).count() == 0


def test_pages_come_back_from_their_archives(spark, tmp_path):
    long = "<p>é</p>" * 300
    pages = [(1, "http://a/1", long), (2, None, long), (3, "http://a/3\r\nX: y", long), (4, "http://a/4", "short"),
             (5, "http://a/5", "short"), (6, "http://a/6", None), (7, "http://a/7", ""), (8, "http://a/8", "WARC/1.1\r\n\r\n" * 200)]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    got = {r.page_id: r for r in warc.archived_pages(spark, str(tmp_path)).collect()}
    assert len(got) == len(pages)
    for page_id, _, html in pages:
        payload = (html or "").encode()
        row = got[page_id]
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (row.record_type, row.refers_to) == (("revisit", 3) if page_id in (1, 2) else ("response", None))


def salvaged(data):
    return list(warc.salvage(io.BytesIO(data), len(data)))


def test_reader_skips_damage_and_reports_the_gap():
    rng = random.Random(2)
    records = [warc.record_bytes(i, "http://a", bytes(rng.randrange(256) for _ in range(5000)), None) for i in range(6)]
    for members in ([gzip.compress(r, mtime=0) for r in records], records):
        start = sum(map(len, members[:2]))
        spoiled = bytearray(b"".join(members))
        for i in range(60):
            spoiled[start + 900 + i] ^= 0x5A  # deliberately corrupted text
        found = salvaged(bytes(spoiled))
        assert [r["record_id"] for r in found if r["record_type"] != "gap"] == ["0", "1", "3", "4", "5"]
        assert [(r["offset"], r["length"]) for r in found if r["record_type"] == "gap"] == [(start, len(members[2]))]


def test_reader_of_cut_empty_and_foreign_files():
    member = gzip.compress(warc.record_bytes(1, "http://a", b"x" * 3000, None), mtime=0)
    assert salvaged(b"") == []
    cut = salvaged(member + member[:-20])
    assert [r["record_type"] for r in cut] == ["response", "gap"] and cut[1]["length"] == len(member) - 20
    junk = salvaged(b"no archive" * 10 + member)
    assert [(r["record_type"], r["offset"]) for r in junk] == [("gap", 0), ("response", 100)]
