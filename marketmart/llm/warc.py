"""Writing and reading WARC archives.

The writer puts every page into a record with a gzip member of its own.  Pages with equal
payloads are stored once: the page with the smallest id is a response, the others are
revisits that name it.  The reader goes through an archive in one pass, inflates member by
member in small steps, takes each record's length from its header and verifies digests.

Archives lie in a shared folder.  Each task attempt writes files under new names and returns
them; only the names that Spark commits are read, so lost executors leave no double records.

Null payloads count as empty.  Rows that repeat the smallest page id of a payload are all
responses; a null page id is written and read as none.

Archives of other tools are read as well: their records keep their own ``record_id`` and have no
page id.  Digests are verified where a record has them as SHA-1, lengths always.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmart.llm import tables
from marketmart.operators.frames import write_and_read
from marketmart.session import job_folder

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_PREFIX = "urn:page:"
STEP = 1 << 16
RECORDS = ("record_id string, page_id long, url string, record_type string, payload_bytes long, "
           "payload_digest string, refers_to long, payload binary")


def sha1(data: bytes) -> str:
    """Base32 SHA-1, as WARC headers write it."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _name(page_id: int | None) -> str:
    return f"<{RECORD_PREFIX}{'' if page_id is None else page_id}>"


def _page(name: str | None) -> int | None:
    """The page id in a record id that this module wrote, else none."""
    prefix, _, digits = (name or "").strip("<>").rpartition(":")
    return int(digits) if f"{prefix}:" == RECORD_PREFIX and digits else None


def _sha1_of(head: dict[str, str], name: str) -> str | None:
    """The bare SHA-1 that a digest header states; other algorithms and encodings count as none."""
    kind, _, digest = head.get(name, "").partition(":")
    return digest.upper() if kind.lower() == "sha1" and len(digest) == 32 else None


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None,
           revisit: bool, date: str) -> bytes:
    """One gzip member with a response, or a revisit that has the response's headers only."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http if revisit else http + payload
    head = {"WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": _name(page_id),
            "WARC-Date": date, "WARC-Target-URI": quote(url or "", safe="%/:=&?~#+!$,;'@()*[]"),
            "WARC-Payload-Digest": f"sha1:{sha1(payload)}", "WARC-Block-Digest": f"sha1:{sha1(block)}",
            "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    if revisit:
        head |= {"WARC-Profile": PROFILE, "WARC-Refers-To": _name(refers_to)}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    packer = zlib.compressobj(wbits=31)
    return packer.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n") + packer.flush()


def _members(file: BinaryIO) -> Iterator[Iterator[bytes]]:
    """For each gzip member, its inflated bytes in steps."""
    rest = file.read(STEP)
    while rest:
        inflater = zlib.decompressobj(wbits=31)

        def steps() -> Iterator[bytes]:
            nonlocal rest
            while not inflater.eof:
                if not rest and not (rest := file.read(STEP)):
                    raise ValueError("the archive ends inside a record")
                yield inflater.decompress(rest, STEP)
                rest = inflater.unconsumed_tail or inflater.unused_data

        yield steps()
        rest = rest or file.read(STEP)


def _headers(data: bytes) -> tuple[str, dict[str, str]]:
    first, *lines = data.decode("utf-8", "replace").split("\r\n")
    return first, {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}


def read_records(file: BinaryIO) -> Iterator[dict]:
    """The records of an archive in order; a damaged one raises ``ValueError``."""
    for steps in _members(file):
        data = bytearray()
        while (end := data.find(b"\r\n\r\n")) < 0:
            if (step := next(steps, None)) is None:
                raise ValueError("a record has no header")
            data += step
        version, head = _headers(bytes(data[:end]))
        if not version.startswith("WARC/"):
            raise ValueError(f"not a WARC record: {version[:20]!r}")
        name = head.get("warc-record-id")
        if not head.get("content-length", "").isdecimal():
            raise ValueError(f"{name}: there is no content length")
        size = int(head["content-length"])
        for step in steps:
            data += step
        block, tail = bytes(data[end + 4:end + 4 + size]), data[end + 4 + size:]
        if len(block) != size or tail != b"\r\n\r\n":
            raise ValueError(f"{name}: the content length is wrong")
        if _sha1_of(head, "warc-block-digest") not in (None, sha1(block)):
            raise ValueError(f"{name}: the block digest is wrong")
        http, payload = b"", block
        if head.get("content-type", "").lower().startswith("application/http"):
            http, _, payload = block.partition(b"\r\n\r\n")
        digest, length = _sha1_of(head, "warc-payload-digest"), len(payload)
        revisit = head.get("warc-type") == "revisit"
        if revisit:  # the payload lies elsewhere; only its HTTP header tells the length
            stated = _headers(http)[1].get("content-length", "")
            length = int(stated) if stated.isdecimal() else None
        elif digest not in (None, sha1(payload)):
            raise ValueError(f"{name}: the payload digest is wrong")
        yield {"record_id": name, "page_id": _page(name), "url": head.get("warc-target-uri"),
               "record_type": head.get("warc-type"), "payload_bytes": length,
               "payload_digest": digest if revisit else sha1(payload),
               "refers_to": _page(head.get("warc-refers-to")), "payload": None if revisit else payload}


def with_revisits(pages: DataFrame) -> DataFrame:
    """(page_id, url, payload, refers_to, revisit): which pages repeat an earlier payload."""
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url",
                        F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"))
    keys = rows.select("page_id", F.sha1("payload").alias("digest"))
    # only payloads that more than one page has; copies meet as ids, never with their payload
    first = (keys.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("last"))
             .where("refers_to < last").drop("last"))
    later = (keys.join(first, "digest").where("page_id > refers_to").distinct()
             .withColumn("revisit", F.lit(True)))
    return (rows.withColumn("digest", F.sha1("payload")).join(later, ["page_id", "digest"], "left")
            .select("page_id", "url", "payload", "refers_to", F.coalesce("revisit", F.lit(False)).alias("revisit")))


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write one archive per partition under ``folder``; returns (path, records) as committed."""
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base)
        name, count = f"{uuid.uuid4().hex}.warc.gz", 0
        with store.open_output_stream(f"{base}/{name}", compression=None) as out:
            for batch in batches:
                for row in batch.to_pylist():
                    out.write(record(**row, date=date))
                    count += 1
        yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "records": [count]})

    return write_and_read(pages.mapInArrow(run, "path string, records long"), "archives")


def read_archives(archives: DataFrame, payload: bool = True) -> DataFrame:
    """Every record of the archives named in ``path``; ``payload`` False leaves the bodies out."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("record_id", pa.string()), ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                            ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                            ("refers_to", pa.int64()), ("payload", pa.binary())])
        for path in (p for batch in batches for p in batch.column("path").to_pylist()):
            store, name = fs.FileSystem.from_uri(path)
            with store.open_input_stream(name, compression=None) as file:
                rows, held = [], 0
                for row in read_records(file):
                    rows.append(row if payload else row | {"payload": None})
                    held += len(row["payload"] or b"") + 200
                    if held > tables.SLICE_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    # one archive is one unit of work
    return archives.repartition(max(1, archives.count()), "path").mapInArrow(run, RECORDS)


def page_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and describe every record."""
    pages = with_revisits(tables.read(spark, source_dir, "pages"))
    archives = write_archives(pages, job_folder(spark, "warc", fresh=True))
    return read_archives(archives, payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
