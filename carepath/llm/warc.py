"""Web archives written and read by many tasks.

Every page is a record of its own compressed member in a WARC file.  Pages with
equal content are stored once: the others are revisit records that name it.  An
index of file, offset, length, URL and digest is made with the files; reads
start from it, put neighbouring records together and fetch only their bytes.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carepath.llm.storage import written

#: Records at most this far apart are fetched together, up to about this many bytes at once.
GAP, FETCH = 1 << 16, 1 << 23
INDEX = "page_id long, url string, digest string, record_type string, file string, offset long, length long"
RECORD = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload string"


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder, and its path there; ``file:/x`` is also understood."""
    return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", folder))


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> tuple[bytes, str]:
    """One record, and the digest of its payload; a revisit has the headers of the answer only."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    answer = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = answer + (payload if refers_to is None else b"")
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if url is not None:
        headers["WARC-Target-URI"] = quote(url, safe="%:/?#[]@!$&'()*+,;=~")
    if refers_to is not None:
        headers |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    head = "".join(f"{k}: {v}\r\n" for k, v in headers.items())
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n", digest


def parse_record(data: bytes) -> tuple:
    """A record's values in the order of RECORD."""
    head, _, block = data.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    answer, _, payload = block[: int(headers["Content-Length"])].partition(b"\r\n\r\n")
    page = lambda name: int(m[1]) if (m := re.search(r"urn:page:(-?\d+)", headers.get(name, ""))) else None
    size = int(re.search(rb"Content-Length: (\d+)", answer)[1])
    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
    if headers["WARC-Type"] == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"the payload of {headers['WARC-Record-ID']} doesn't match its digest")
    text = payload.decode() if headers["WARC-Type"] == "response" else None
    return page("WARC-Record-ID"), headers.get("WARC-Target-URI"), headers["WARC-Type"], page("WARC-Refers-To"), digest, size, text


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "string": pa.string()}
    columns = [c.split() for c in schema.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kinds[k]) for i, (_, k) in enumerate(columns)], [n for n, _ in columns])


def _write(folder: str, date: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = _open(folder)
        # A task that runs again writes a file of its own; the index names only those of finished tasks.
        name = f"{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.warc.gz"
        file, offset = None, 0
        for batch in batches:
            rows = []
            for page_id, url, html, refers_to in zip(*(batch[c] for c in ("page_id", "url", "html", "refers_to")), strict=True):
                data, digest = record(page_id.as_py(), url.as_py(), (html.as_py() or "").encode(), refers_to.as_py(), date)
                member = gzip.compress(data, 1, mtime=0)
                file = file or system.open_output_stream(f"{path}/{name}", compression=None)
                file.write(member)
                rows.append((page_id.as_py(), url.as_py(), digest, "response" if refers_to.as_py() is None else "revisit", name, offset, len(member)))
                offset += len(member)
            yield _batch(rows, INDEX)
        if file:
            file.close()

    return run


def write_archives(pages: DataFrame, folder: str, date: str, min_bytes: int = 0) -> DataFrame:
    """Write a record for every page to WARC files in ``folder``; returns their index.

    Among pages with equal content of at least ``min_bytes``, the one with the
    largest page_id is stored and the others refer to it; shorter pages are all
    stored.  NULL html is empty content, and a NULL page_id is never referred
    to.  Rows that repeat that largest page_id are all stored.  ``date`` is the
    time of the visit, such as 2024-01-31T00:00:00Z.
    """
    spark = pages.sparkSession
    system, path = _open(folder)
    system.create_dir(path, recursive=True)
    html = F.coalesce("html", F.lit(""))
    own = pages.select("page_id", "url", "html", F.sha1(html.cast("binary")).alias("sha1"))
    sums = own.where(F.octet_length(html) >= min_bytes).select("page_id", "sha1")
    stored = sums.groupBy("sha1").agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    revisits = sums.join(stored, "sha1").where(~F.col("page_id").eqNullSafe(F.col("refers_to")) & F.col("refers_to").isNotNull()).distinct()
    revisits = written(revisits.select(F.col("page_id").alias("_page_id"), F.col("sha1").alias("_sha1"), "refers_to"), "revisits")
    same = F.col("page_id").eqNullSafe(F.col("_page_id")) & (F.col("sha1") == F.col("_sha1"))
    rows = own.join(revisits, same, "left").select("page_id", "url", "html", "refers_to")
    return written(rows.mapInArrow(_write(folder, date), INDEX), "archive-index")


def _read(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = _open(folder)
        for batch in batches:
            for name, records in zip(batch["file"].to_pylist(), batch["records"].to_pylist(), strict=True):
                begin = records[0]["offset"]
                with system.open_input_file(f"{path}/{name}") as file:
                    data = file.read_at(records[-1]["offset"] + records[-1]["length"] - begin, begin)
                cuts = [(r["offset"] - begin, r["length"]) for r in records]
                yield _batch([parse_record(gzip.decompress(data[a : a + n])) for a, n in cuts], RECORD)

    return run


def read_archives(index: DataFrame, folder: str) -> DataFrame:
    """The records that the rows of an archive's ``index`` select, with their content.

    ``payload`` is NULL for revisits; size and digest are always those of the
    full content, and stored content is checked against its digest.
    """
    file = Window.partitionBy("file").orderBy("offset")
    gap = F.col("offset") - F.lag(F.col("offset") + F.col("length")).over(file)
    apart = index.distinct().select("file", "offset", "length", F.coalesce((gap > GAP).cast("int"), F.lit(0)).alias("apart"))
    # Neighbours are fetched at once until a gap, or until the next border of FETCH bytes.
    ranges = apart.withColumn("group", F.sum("apart").over(file)).groupBy("file", "group", F.floor(F.col("offset") / FETCH))
    ranges = ranges.agg(F.array_sort(F.collect_list(F.struct("offset", "length"))).alias("records")).select("file", "records")
    return ranges.mapInArrow(_read(folder), RECORD)
