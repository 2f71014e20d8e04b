"""Secrets in texts: keywords first, patterns only beside them, then checksums.

An Aho-Corasick automaton finds the keywords that every secret of a kind must
contain. A regular expression is then tried at the keyword alone, never over
the whole text. Tokens whose last signs are a checksum of the others count only
if it holds.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from marginwatch.llm.tables import read_table

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
# Service tokens of 30 random signs and 6 signs of checksum.
CHECKED = re.compile(r"(?:gh[pousr]|npm)_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")

KEYWORDS = {
    "assign": ["password", "passwd", "secret", "token", "apikey", "api_key"],
    "access": ["akia"],
    "checked": ["ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"],
}
KINDS = ["assign", "access", "hex", "checked"]
HEX_LENGTH = 16
BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
# Lower-case hex digits become "h", so that a long run of them is a keyword too.
_HEX_SIGNS = bytes(104 if chr(i) in "0123456789abcdef" else 46 for i in range(256))


@lru_cache(maxsize=1)
def automata() -> tuple[ahocorasick.Automaton, ahocorasick.Automaton]:
    """Automata over lower-cased text and over text reduced to hex or not."""
    words, runs = ahocorasick.Automaton(), ahocorasick.Automaton()
    for kind, keywords in KEYWORDS.items():
        for word in keywords:
            words.add_word(word, (kind, len(word)))
    runs.add_word("h" * HEX_LENGTH, HEX_LENGTH)
    words.make_automaton()
    runs.make_automaton()
    return words, runs


def checksum_holds(body: str, check: str) -> bool:
    """Whether ``check`` is the base-62 CRC-32 of ``body``, padded with zeros."""
    value, digits = zlib.crc32(body.encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = BASE62[digit] + digits
    return digits == check


def find_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """(kind, start, end) of each secret, by start and then by kind.

    Positions count code points and the end is exclusive. Matches of one kind
    never overlap, the leftmost wins. Null and empty texts hold none.
    """
    if not text:
        return []
    words, runs = automata()
    plain = text.encode("latin-1", "replace")  # one byte per code point
    found = []
    after = dict.fromkeys(KINDS, 0)
    for last, (kind, size) in words.iter(plain.lower().decode("latin-1")):
        start = last - size + 1
        if start < after[kind]:
            continue
        if kind == "assign":
            match = ASSIGN.match(text, start)
            good = match and len(match[2]) >= 12
        elif kind == "access":
            match = ACCESS.match(text, start)
            good = match and len(match[0]) >= 18
        else:
            match = CHECKED.match(text, start)
            good = match and checksum_holds(match[1], match[2])
        if match:
            after[kind] = match.end()
        if good:
            found.append((kind, match.start(), match.end()))
    for last, size in runs.iter(plain.translate(_HEX_SIGNS).decode("latin-1")):
        if last >= after["hex"]:
            end = HEX.match(text, last).end()
            found.append(("hex", last - size + 1, end))
            after["hex"] = end
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


def redact(text: str | None, mark: str = "[secret]") -> str | None:
    """The text with each secret, or run of overlapping ones, replaced."""
    spans = find_secrets(text)
    if not spans:
        return text
    parts, at = [], 0
    for _, start, end in spans:
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def joined(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets of every document: counts and spans by kind.

    ``base_sha256`` digests the spans of the kinds known by their form alone
    (assign, access, hex); ``spans`` lists all, those with a checksum included.
    """
    documents = read_table(spark, base_dir, "documents", "doc_id", "text")

    def search(batches):
        for batch in batches:
            spans = [find_secrets(text) for text in batch.column(1).to_pylist()]
            base = [[s for s in each if s[0] != "checked"] for each in spans]
            counts = [pa.array([sum(s[0] == k for s in each) for each in spans], pa.int64()) for k in KINDS[:3]]
            digests = [hashlib.sha256(joined(each).encode()).hexdigest() for each in base]
            columns = [batch.column(0), *counts, pa.array(digests, pa.string()), pa.array(map(joined, spans), pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    schema = documents.select("doc_id").schema
    for name in ("n_assign", "n_access", "n_hex"):
        schema = schema.add(name, "long")
    return documents.mapInArrow(search, schema.add("base_sha256", "string").add("spans", "string"))


def redact_secrets(spark: SparkSession, documents: DataFrame, base_dir: str) -> DataFrame:
    """The documents with secrets replaced in ``text`` and ``n_chars`` to match.

    Every document stays, and other columns, whatever their names, pass through.
    """
    schema = documents.schema
    text_at, size_at = documents.columns.index("text"), documents.columns.index("n_chars")

    def clean(batches):
        for batch in batches:
            old = batch.column(text_at).to_pylist()
            new = [redact(text) for text in old]
            sizes = batch.column(size_at).to_pylist()
            sizes = [n if a is b else len(b) for a, b, n in zip(old, new, sizes)]
            columns = list(batch.columns)
            columns[text_at] = pa.array(new, pa.string())
            columns[size_at] = pa.array(sizes, batch.column(size_at).type)
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names)

    return documents.mapInArrow(clean, schema)
