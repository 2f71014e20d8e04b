"""Collocations: phrases of two to four words that belong together.

Phrases are counted by dynamic itemset counting. The documents are dealt into
shards, which are scanned in turn. Words count from the first scan on. A longer
phrase starts to count as soon as the two phrases within it that lack its last and
its first word are frequent, and goes on until it has seen every shard once. So
short and long phrases are counted side by side, and most rare phrases never.

A phrase counts as frequent once one shard holds its share of the threshold. What
reaches the threshold in total does so in one shard at least, so nothing is missed.
The scans learn what is frequent from two tables of bits, in which every frequent phrase
marks one place each. The tables grow with the number of these phrases, so that few others
have both their places marked. Those are counted in vain.

The scans keep only what is frequent in a shard, as most phrases occur once. A last
scan of all shards gives the totals of what they kept. While they are counted, phrases
are 64-bit hashes. Those that reach the threshold get their text from one more scan, each
in one of the parts of the text that hold it.
"""

from __future__ import annotations

import hashlib
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marginwatch.llm.hashing import STEP, mix, segment_hashes
from marginwatch.llm.tables import read_table, steps
from marginwatch.sources.sinks import stage

LONGEST = 4
SHARDS = 3
PLACES = 1 << 16  # in a table of bits at least; a power of two, 32,768 or more
ROOM = 8  # places for each phrase at least
PARTS = 1 << 14  # of the text; a power of two
TURN = (1 << 32) + 1  # times the turn: changes both places of a phrase
CHUNK_CHARS = 1 << 20  # counted together before rows are passed on; takes about 80 bytes each
NAMED = 1 << 20  # phrases that a task remembers to have named; a power of two
UNKNOWN = "und"

_BYTE_HASH = np.random.default_rng(20250211).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_GAPS, _ENDS = np.zeros(256, bool), np.zeros(256, bool)
_ENDS[list(b".,;:!?\n\x0b\x0c\r")] = True
_GAPS[list(b" \t")] = True
_GAPS |= _ENDS


def cut_out(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The given stretches of UTF-8 bytes as strings."""
    sizes = ends - starts
    offsets = np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)
    taken = data[np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])]
    return pa.Array.from_buffers(pa.string(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(taken)])


class Phrases:
    """All phrases of some texts in one language, by length."""

    def __init__(self, lang: str, texts: list[str]):
        self.data = _LOWER[np.frombuffer("\n".join([*texts, ""]).encode("utf-8", "surrogatepass"), np.uint8)]
        gap = _GAPS[self.data]
        edges = np.flatnonzero(np.diff(np.concatenate(([True], gap)).astype(np.int8)))
        self.starts, self.ends = edges[::2], edges[1::2]
        self.piece = np.cumsum(_ENDS[self.data], dtype=np.int32)[self.starts]  # words of one piece have one number
        seed = int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest())  # keeps languages apart
        self.words = mix(segment_hashes(_BYTE_HASH[self.data], self.starts, self.ends) + np.uint64(seed))

    def __iter__(self):
        """Yields (length, hashes, whether each stays within a piece)."""
        hashes = self.words
        for length in range(1, LONGEST + 1):
            n = len(self.words) - length + 1
            if n <= 0:
                return
            if length > 1:
                hashes = mix(hashes[:n] * STEP + self.words[length - 1 :])
            yield length, hashes, self.piece[:n] == self.piece[length - 1 :]

    def text(self, at: np.ndarray, length: int) -> pa.Array:
        """Phrases that start at the given words, with single spaces."""
        parts = [cut_out(self.data, self.starts[at + i], self.ends[at + i]) for i in range(length)]
        return pc.binary_join_element_wise(*parts, " ") if length > 1 else parts[0]


def by_language(batches):
    """(language, part, phrases) for runs of texts of one language and part."""
    for batch in batches:
        languages, parts = (batch.column(name).dictionary_encode() for name in ("lang", "part"))
        texts = np.array(batch.column("text").to_pylist(), object)
        for at, lang in enumerate(languages.dictionary.to_pylist()):
            for number, part in enumerate(parts.dictionary.to_pylist()):
                here = (languages.indices.to_numpy() == at) & (parts.indices.to_numpy() == number)
                for run in steps(texts[here].tolist(), CHUNK_CHARS):
                    yield lang, part, Phrases(lang, run)


def places(hashes: np.ndarray, count: int, shift: int = 0) -> np.ndarray:
    return (hashes >> np.uint64(shift)).astype(np.int64) & (count - 1)


def look_up(tables: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether both places of each hash are marked."""
    found = np.ones(len(hashes), bool)
    for table, shift in zip(tables, (0, 32)):
        place = places(hashes, 8 * len(table), shift)
        found &= (table[place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool)
    return found


def both_places(phrases: DataFrame, number: int) -> np.ndarray:
    """Two tables of bits in which each of ``number`` different phrases marks a place."""
    size = max(PLACES, 1 << (ROOM * number).bit_length())
    return np.stack([places_of(phrases, size), places_of(phrases, size, 32)])


def places_of(phrases: DataFrame, size: int, shift: int = 0) -> np.ndarray:
    """A table of ``size`` bits with the places of the phrases.

    It comes to the driver as bitmaps, at one to two bytes for each phrase.
    """
    place = F.shiftrightunsigned("phrase", shift).bitwiseAND(size - 1) + 1  # bitmaps number their bits from 1
    found = phrases.select(F.bitmap_bucket_number(place).alias("bucket"), F.bitmap_bit_position(place).alias("bit"))
    # Dealt by bitmap first, as every task would pass on nearly all bitmaps otherwise.
    maps = found.repartition("bucket").groupBy("bucket").agg(F.bitmap_construct_agg("bit"))
    table = np.zeros(size // 8, np.uint8)
    for bucket, bits in maps.collect():
        table[(bucket - 1) * len(bits) : bucket * len(bits)] = np.frombuffer(bits, np.uint8)
    return table


def scan_shard(shard: DataFrame, known: np.ndarray, seen: np.ndarray | None) -> DataFrame:
    """words (their number), phrase (its hash) and f of what counts in a scan.

    ``known`` marks what is frequent so far, ``seen`` what was so when this shard was
    scanned last (None: it wasn't).
    """

    def count(batches):
        for _, _, found in by_language(batches):
            now = np.ones(len(found.words) + 1, bool)
            before = now & (seen is not None)
            for length, hashes, whole in found:
                # A phrase counts when both phrases in it are frequent. One that counted
                # when this shard was scanned last has seen it.
                starts = whole & now[:-1] & now[1:]
                done = starts & before[:-1] & before[1:]
                phrases, f = np.unique(hashes[starts & ~done], return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(f), length, np.int32)), pa.array(phrases.view(np.int64)), pa.array(f)], ["words", "phrase", "f"]
                )
                if length < LONGEST:
                    now = starts & look_up(known, hashes)
                    before = done & look_up(seen, hashes) if seen is not None else done

    found = shard.select("lang", "part", "text").mapInArrow(count, "words int, phrase long, f long")
    return found.groupBy("words", "phrase").agg(F.sum("f").alias("f"))


def count_known(rows: DataFrame, known: np.ndarray) -> DataFrame:
    """words, phrase and f over all rows, of every phrase that is ``known``, and its
    first turn (see :func:`turns`)."""

    def count(batches):
        for _, part, found in by_language(batches):
            for length, hashes, whole in found:
                phrases, f = np.unique(hashes[whole & look_up(known, hashes)], return_counts=True)
                columns = [np.full(len(f), length, np.int32), phrases.view(np.int64), f, turns(phrases, part)]
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in columns], ["words", "phrase", "f", "turn"])

    found = rows.select("lang", "part", "text").mapInArrow(count, "words int, phrase long, f long, turn int")
    return found.groupBy("words", "phrase").agg(F.sum("f").alias("f"), F.min("turn").alias("turn"))


def turns(phrases: np.ndarray, part: int) -> np.ndarray:
    """When it is a part's turn to name each phrase: every phrase begins with another
    part, so that all name about as many."""
    return ((phrases >> np.uint64(16)).astype(np.int64) + part & (PARTS - 1)).astype(np.int32)


def frequent_phrases(rows: DataFrame, least: int) -> DataFrame:
    """words, phrase and f of every phrase that occurs ``least`` times or more, and
    its first turn.

    ``rows`` has lang, text, part and shard.
    """
    kept: list[DataFrame] = []
    known = [np.zeros((2, PLACES // 8), np.uint8)]  # before each scan
    number = news = 0
    share = -(-least // SHARDS)
    while len(kept) - news < SHARDS:  # until nothing has become frequent for a whole cycle
        scan = len(kept)
        counts = scan_shard(rows.where(F.col("shard") == scan % SHARDS), known[scan], known[scan - SHARDS] if scan >= SHARDS else None)
        kept.append(stage(counts.where(F.col("f") >= share).select("words", "phrase"), "phrases-of-shard"))
        shorter = reduce(DataFrame.union, kept).where(F.col("words") < LONGEST)
        before, number = number, shorter.select("phrase").distinct().count()
        if number > before:
            news = len(kept)
        known.append(both_places(shorter, number) if number > before else known[scan])
    every = reduce(DataFrame.union, kept).select("phrase").distinct()
    return count_known(rows, both_places(every, every.count())).where(F.col("f") >= least)


def named_phrases(rows: DataFrame, frequent: DataFrame) -> DataFrame:
    """lang, phrase (the hash) and text of the frequent phrases and a few more, and
    n, the number of words, of every language (in rows without a phrase)."""
    in_turn = frequent.select((F.col("phrase").bitwiseXOR(F.col("turn") * TURN)).alias("phrase"))
    named = name_in_turn(rows, both_places(in_turn, frequent.count()))
    return named.groupBy("lang", "phrase").agg(F.any_value("text").alias("text"), F.sum("n").alias("n"))


def name_in_turn(rows: DataFrame, wanted: np.ndarray) -> DataFrame:
    """lang, phrase and text of each phrase that is ``wanted`` at the turn of the part,
    and n for some of the texts."""

    def name(batches):
        named = np.zeros(NAMED, np.uint64)  # at each place the last phrase named there
        named[0] = 1  # no phrase of this place
        for lang, part, found in by_language(batches):
            parts = [(pa.nulls(1, pa.int64()), pa.nulls(1, pa.string()), pa.array([len(found.words)]))]
            for length, hashes, whole in found:
                at = np.flatnonzero(whole & look_up(wanted, hashes ^ turns(hashes, part).astype(np.uint64) * np.uint64(TURN)))
                at = at[named[places(hashes[at], NAMED)] != hashes[at]]
                phrases, first = np.unique(hashes[at], return_index=True)
                named[places(phrases, NAMED)] = phrases
                parts.append((pa.array(phrases.view(np.int64)), found.text(at[first], length), pa.nulls(len(first), pa.int64())))
            for phrase, text, n in parts:
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(phrase), pa.string()), phrase, text, n], ["lang", "phrase", "text", "n"])

    return rows.select("lang", "part", "text").mapInArrow(name, "lang string, phrase long, text string, n long")


def collocations(documents: DataFrame, least: int = 30, covered: int = 80, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language, best first.

    A phrase of ``a`` occurrences is cut where that costs least: its score is
    2,000,000 * a / (l + r), with l and r the occurrences of the two parts. Phrases
    that stand inside a longer one at least ``covered`` percent of the time are
    left out. ``n`` is the language's number of words.

    ``documents`` has text and lang; other columns are not read. Null texts have no
    phrases, a null language is ``und``, and repeated rows count each.
    """
    rows = documents.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), "text").where("text is not null")
    rows = rows.withColumns({"part": F.spark_partition_id() % PARTS, "shard": F.spark_partition_id() % SHARDS})
    rows = stage(rows, "shards", partition_by=["shard"])
    counted = stage(frequent_phrases(rows, least), "phrase-totals")
    named = stage(named_phrases(rows, counted), "phrase-texts")
    total = named.where("phrase is null").select("lang", "n")
    frequent = counted.join(named, "phrase").select("lang", "words", F.col("text").alias("phrase"), "f")
    frequent = stage(frequent, "frequent-phrases")
    longer = frequent.where("words > 1").withColumnRenamed("f", "a").withColumn("part", F.split("phrase", " "))

    part = lambda start, size: F.array_join(F.slice("part", start, size), " ")
    cuts = longer.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    cuts = cuts.select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("first"), part(F.col("k") + 1, F.col("words") - F.col("k")).alias("rest"))
    for side, count in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(frequent.select("lang", F.col("phrase").alias(side), F.col("f").alias(count)), ["lang", side])
    wide = lambda name: F.col(name).cast("decimal(20,0)")
    exact = "cast(2000000 * cast(a as decimal(20,0)) div (cast(l as decimal(20,0)) + r) as bigint)"
    cuts = cuts.withColumn("score", F.expr(exact))
    scored = cuts.groupBy("lang", "phrase").agg(F.first("a").alias("a"), F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inner = F.explode(F.flatten(F.transform(
        F.sequence(F.lit(2), F.col("words") - 1),
        lambda size: F.transform(F.sequence(F.lit(1), F.col("words") - size + 1), lambda start: part(start, size)),
    )))
    inside = longer.where("words > 2").select("lang", inner.alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = scored.join(inside, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * wide("longer") < covered * wide("a"))
    )
    best = Window.partitionBy("lang").orderBy(F.col("cut.score").desc(), F.col("a").desc(), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= top)
    return ranked.join(total, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_phrases(spark: SparkSession, base_dir: str) -> DataFrame:
    """The collocations of every language of the documents."""
    return collocations(read_table(spark, base_dir, "documents", "text", "lang"))
