"""WARC archives of web pages: a writer and a reader that salvages.

Each record is a gzip member of its own. The reader checks every record: its
compression, its version line, its length and its payload digest. Where a check
fails, it searches for the next gzip member or version line that gives a good
record, reads on from there, and reports the bytes between as a gap.
"""

from __future__ import annotations

import gzip
import hashlib
import posixpath
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginwatch.llm.tables import read_table
from marginwatch.plans.common import staged
from marginwatch.session import new_work_dir

ROLL_BYTES = 64 << 20  # an archive this large is closed and a new one begun
REVISIT_BYTES = 1000  # payloads shorter than this are always stored
MEMBER = b"\x1f\x8b\x08"
VERSION = b"WARC/1."
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
DATE = "2000-01-01T00:00:00Z"
CHUNK = 1 << 16


def record_bytes(page_id: int, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One WARC record. A revisit keeps the HTTP head, which states the length of
    the payload, and names the record that holds the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    target = "".join((url or "about:blank").split())
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{page_id}>",
        f"WARC-Date: {DATE}",
        f"WARC-Target-URI: {target}",
        f"WARC-Payload-Digest: sha1:{hashlib.sha1(payload).hexdigest()}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {IDENTICAL}"]
    return "\r\n".join([*head, "", ""]).encode("utf-8", "surrogatepass") + block + b"\r\n\r\n"


def parse_record(raw: bytes) -> tuple[dict, int]:
    """The record at the start of ``raw`` and its length; ValueError if a check
    fails, EOFError if it goes on beyond the end."""
    if not raw.startswith(VERSION):
        raise ValueError("no version line")
    head, found, _ = raw.partition(b"\r\n\r\n")
    if not found:
        raise EOFError("head is cut off")
    fields = {}
    for line in head.decode("utf-8", "replace").split("\r\n")[1:]:
        name, _, value = line.partition(":")
        fields[name.strip().lower()] = value.strip()
    if not fields.get("content-length", "").isdigit():
        raise ValueError("no length")
    start = len(head) + 4
    end = start + int(fields["content-length"])
    if len(raw) < end + 4:
        raise EOFError("block is cut off")
    if raw[end : end + 4] != b"\r\n\r\n":
        raise ValueError("length does not fit")
    http, _, payload = raw[start:end].partition(b"\r\n\r\n")
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:")
    kind = fields.get("warc-type", "")
    if kind == "response" and digest and hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError("payload digest differs")
    size = len(payload)
    if kind == "revisit":
        lengths = [x.split(b":")[1] for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:")]
        size = int(lengths[0]) if lengths else 0
    number = lambda name: fields[name].removeprefix("<urn:page:").removesuffix(">") if name in fields else None
    return {
        "record_type": kind,
        "record_id": number("warc-record-id"),
        "refers_to": number("warc-refers-to"),
        "url": fields.get("warc-target-uri"),
        "payload_digest": digest,
        "payload_bytes": size,
        "payload": payload if kind == "response" else None,
    }, end + 4


def read_at(file, at: int) -> tuple[dict, int]:
    """The record at a position of an archive, and where the next one starts."""
    file.seek(at)
    raw = file.read(CHUNK)
    if raw.startswith(MEMBER):
        member, parts = zlib.decompressobj(31), []
        while raw:
            parts.append(member.decompress(raw))
            at += len(raw) - len(member.unused_data)
            if member.eof:
                return parse_record(b"".join(parts))[0], at
            raw = file.read(CHUNK)
        raise EOFError("member is cut off")
    while True:
        try:
            record, size = parse_record(raw)
            return record, at + size
        except EOFError:
            more = file.read(max(CHUNK, len(raw)))
            if not more:
                raise
            raw += more


def next_start(file, at: int) -> int | None:
    """Position of the next gzip member or version line from ``at`` on."""
    tail = b""
    file.seek(at)
    while chunk := file.read(CHUNK):
        data = tail + chunk
        hits = [i for i in (data.find(MEMBER), data.find(VERSION)) if i >= 0]
        if hits:
            return at - len(tail) + min(hits)
        at += len(chunk)
        tail = data[-6:]
    return None


def salvage(file, size: int) -> Iterator[dict]:
    """All good records of an archive, and a ``gap`` for each run of bytes that
    belongs to none, with its offset, length and the check that failed first."""
    at, lost, reason = 0, None, ""
    while at < size:
        try:
            record, after = read_at(file, at)
        except (ValueError, EOFError, zlib.error) as error:
            if lost is None:
                lost, reason = at, str(error)
            at = next_start(file, at + 1)
            if at is None:
                break
            continue
        if lost is not None:
            yield {"record_type": "gap", "offset": lost, "length": at - lost, "reason": reason}
            lost = None
        yield record | {"offset": at, "length": after - at}
        at = after
    if lost is not None:
        yield {"record_type": "gap", "offset": lost, "length": size - lost, "reason": reason}


def open_store(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder)


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write page_id, url, html and refers_to as archives; returns their paths.

    Each task writes files of its own under a name that holds its attempt, and
    only the files of the attempts that count are returned, so repeated tasks do
    no harm. The result must be stored, as reading it again writes again.
    """

    def write(batches):
        store, path = open_store(folder)
        store.create_dir(path, recursive=True)
        context = TaskContext.get()
        out, paths = None, []
        for batch in batches:
            for page_id, url, html, refers_to in zip(*(column.to_pylist() for column in batch.columns)):
                if out is None:
                    name = f"pages-{context.partitionId():05d}-{context.taskAttemptId()}-{len(paths):04d}.warc.gz"
                    out = store.open_output_stream(posixpath.join(path, name), compression=None)
                    paths.append(name)
                payload = (html or "").encode("utf-8", "surrogatepass")
                out.write(gzip.compress(record_bytes(page_id, url, payload, refers_to), 5, mtime=0))
                if out.tell() >= ROLL_BYTES:
                    out.close()
                    out = None
        if out is not None:
            out.close()
        yield pa.RecordBatch.from_arrays([pa.array(paths, pa.string())], ["name"])

    return pages.select("page_id", "url", "html", "refers_to").mapInArrow(write, "name string")


RECORD = pa.schema(
    [
        ("record_type", pa.string()),
        ("record_id", pa.string()),
        ("refers_to", pa.string()),
        ("url", pa.string()),
        ("payload_digest", pa.string()),
        ("payload_bytes", pa.int64()),
        ("payload", pa.binary()),
        ("offset", pa.int64()),
        ("length", pa.int64()),
        ("reason", pa.string()),
        ("archive", pa.string()),
    ]
)
RECORD_DDL = (
    "record_type string, record_id string, refers_to string, url string, payload_digest string, payload_bytes long, "
    "payload binary, offset long, length long, reason string, archive string"
)


def read_archives(archives: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """Records and gaps of the archives named by ``archives`` (column name).

    Without ``payloads`` they are checked but not returned. An archive is read
    in pieces, one record in memory at a time.
    """

    def read(batches):
        store, path = open_store(folder)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                full = posixpath.join(path, name)
                rows, held = [], 0
                with store.open_input_file(full) as file:
                    for record in salvage(file, file.size()):
                        if not payloads:
                            record["payload"] = None
                        rows.append(record | {"archive": name})
                        held += len(record.get("payload") or b"") + 200
                        if held > 8 << 20:
                            yield pa.RecordBatch.from_pylist(rows, RECORD)
                            rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, RECORD)

    return archives.select("name").repartition(max(1, archives.count())).mapInArrow(read, RECORD_DDL)


def repeated_payloads(pages: DataFrame) -> DataFrame:
    """page_id and refers_to of the pages whose payload another page holds too.

    Of equal payloads of at least ``REVISIT_BYTES`` the page with the largest id
    keeps it. Only ids and digests are shuffled.
    """
    body = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    large = pages.select("page_id", F.sha1(body).alias("digest"), F.octet_length(body).alias("size"))
    large = large.where(F.col("size") >= REVISIT_BYTES).select("page_id", "digest")
    kept = large.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n"))
    return large.join(kept.where("n > 1"), "digest").where("page_id != refers_to").select("page_id", "refers_to")


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive every page as WARC, read the archives back, and list the records.

    Null pages have an empty payload. ``refers_to`` is the page that holds the
    payload of a revisit.
    """
    pages = read_table(spark, base_dir, "pages", "page_id", "url", "html")
    folder = new_work_dir(spark, "warc")
    repeats = staged(spark, repeated_payloads(pages), "revisits")
    archives = staged(spark, write_archives(pages.join(repeats, "page_id", "left"), folder), "archives")
    records = read_archives(archives, folder, payloads=False).where("record_type != 'gap'")
    return records.select(
        F.col("record_id").cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast("long").alias("refers_to"),
    )
