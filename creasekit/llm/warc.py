"""WARC archives with segmented records: writing pages, and putting them together again.

A page is stored as an HTTP response in chunked transfer framing.  A response
longer than a segment goes on in continuation records that name the first one as
their origin; archives may hold them in any order.  Reading groups continuations by
origin, orders them by segment number, checks the total length, and takes the
chunked framing off.  A page whose payload another page already holds is stored as
a revisit of that page, without its payload.
"""

from __future__ import annotations

import gzip
import hashlib
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import new_work_dir
from .common import read_table, stored
from .files import new_file, one_task_each, open_file

HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = ("id string, page_id bigint, record_type string, refers_to bigint, payload_digest string, "
          "payload_bytes bigint, segment int, total_length bigint, block binary")


def chunked(payload: bytes, size: int = 8192) -> bytes:
    """The payload in chunked transfer framing."""
    parts = [payload[i:i + size] for i in range(0, len(payload), size)]
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def unchunked(framed: bytes) -> bytes:
    """The payload behind chunked framing; ValueError where the framing is broken."""
    parts, at = [], 0
    while True:
        line = framed.index(b"\r\n", at)
        size = int(framed[at:line].split(b";")[0], 16)
        at = line + 2
        if size == 0:
            return b"".join(parts)
        if framed[at + size:at + size + 2] != b"\r\n":
            raise ValueError("chunk without its end")
        parts.append(framed[at:at + size])
        at += size + 2


def payload_of(block: bytes) -> bytes:
    head, _, body = block.partition(b"\r\n\r\n")
    return unchunked(body) if b"transfer-encoding: chunked" in head.lower() else body


def record(kind: str, record_id: str, block: bytes, headers: dict[str, object]) -> bytes:
    """One gzip member that holds one record; headers without a value are left out."""
    lines = {"WARC-Type": kind, "WARC-Record-ID": f"<{record_id}>", "WARC-Date": "1970-01-01T00:00:00Z",
             "Content-Type": "application/http; msgtype=response", "Content-Length": len(block), **headers}
    head = "".join(f"{k}: {v}\r\n" for k, v in lines.items() if v is not None)
    return gzip.compress(b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n", 5, mtime=0)


def page_records(page, segment_bytes: int) -> Iterator[bytes]:
    """The records of a page (page_id, url, html, payload_digest, first_id)."""
    page_id, first = (None if pd.isna(x) else int(x) for x in (page.page_id, page.first_id))
    record_id = f"urn:page:{page_id}:{page.payload_digest}"
    headers = {"WARC-Target-URI": quote(page.url, safe=":/?#[]@!$&'()*+,;=%") if isinstance(page.url, str) else None,
               "WARC-Payload-Digest": f"sha256:{page.payload_digest}", "Page-ID": page_id}
    if first is not None and first != page_id:
        yield record("revisit", record_id, HTTP, headers | {
            "WARC-Profile": SAME_PAYLOAD, "WARC-Refers-To": f"<urn:page:{first}:{page.payload_digest}>"})
        return
    block = HTTP + chunked(page.html.encode())
    parts = [block[i:i + segment_bytes] for i in range(0, len(block), segment_bytes)]
    yield record("response", record_id, parts[0], headers | {"WARC-Segment-Number": 1 if len(parts) > 1 else None})
    for number, part in enumerate(parts[1:], 2):
        yield record("continuation", f"{record_id}:{number}", part, {
            "WARC-Segment-Origin-ID": f"<{record_id}>", "WARC-Segment-Number": number,
            "WARC-Segment-Total-Length": len(block) if number == len(parts) else None})


def read_records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (lower-case names) and block of each record of a gzip-compressed archive."""
    with gzip.GzipFile(fileobj=stream) as archive:
        while line := archive.readline():
            if not line.startswith(b"WARC/"):
                raise ValueError("an archive record must start with its version")
            headers = {}
            while (line := archive.readline()).strip():
                name, _, value = line.decode().partition(":")
                headers[name.lower()] = value.strip()
            block = archive.read(int(headers["content-length"]))
            archive.read(4)
            yield headers, block


def write_archives(pages: DataFrame, folder: str, segment_bytes: int = 16_384, least_revisit: int = 100) -> DataFrame:
    """Write pages (page_id, url, html) as archives; returns one row per archive (uri, records).

    A null html is an empty payload.  Of pages with equal payloads of at least
    least_revisit bytes, the one with the smallest page_id keeps the payload and the
    others become revisits; rows that repeat its id keep theirs too.  Where no such
    page has an id, all keep their payloads.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn(
        "payload_digest", F.sha2(F.col("html").cast("binary"), 256))
    shared = (rows.where(F.octet_length("html") >= least_revisit).groupBy("payload_digest")
              .agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        batch, count = next(batches, None), 0
        if batch is None:
            return
        with new_file(folder, ".warc.gz") as (uri, stream):
            while batch is not None:
                for page in batch.itertuples():
                    for one in page_records(page, segment_bytes):
                        stream.write(one)
                        count += 1
                batch = next(batches, None)
        yield pd.DataFrame({"uri": [uri], "records": [count]})

    # As decimals, ids stay exact beside nulls.
    chosen = rows.join(shared, "payload_digest", "left").select(
        F.col("page_id").cast("decimal(20,0)"), "url", "html", "payload_digest", F.col("first_id").cast("decimal(20,0)"))
    return stored(chosen.mapInPandas(write, "uri string, records bigint"), "archives")


def read_archives(archives: DataFrame) -> DataFrame:
    """Every page of the archives: page_id, payload_bytes, payload_digest, record_type, refers_to.

    Size and digest are those of the payload as read and put together; a
    revisit has those of the page it refers to.  A broken record ends the job.
    """
    spark = archives.sparkSession

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = lambda headers, name: int(headers[name]) if name in headers else None
        for batch in batches:
            for uri in batch["uri"]:
                rows, size = [], 0
                with open_file(uri) as stream:
                    for headers, block in read_records(stream):
                        kind, segment = headers["warc-type"], number(headers, "warc-segment-number")
                        origin = headers.get("warc-segment-origin-id", headers["warc-record-id"])
                        refers = headers["warc-refers-to"].split(":")[2] if kind == "revisit" else None
                        payload = payload_of(block) if kind == "response" and segment is None else None
                        rows.append((origin, number(headers, "page-id"), kind, int(refers) if refers else None,
                                     None if payload is None else hashlib.sha256(payload).hexdigest(),
                                     None if payload is None else len(payload), segment,
                                     number(headers, "warc-segment-total-length"), block if segment else None))
                        size += len(block)
                        if size > 8_000_000:
                            yield _frame(rows)
                            rows, size = [], 0
                yield _frame(rows)

    def assemble(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for row in batch.itertuples():
                blocks = [part["block"] for part in row.parts]
                if [part["segment"] for part in row.parts] != list(range(1, len(blocks) + 1)):
                    raise ValueError(f"{row.id} lacks a segment")
                whole = b"".join(blocks)
                if len(whole) != row.total_length:
                    raise ValueError(f"{row.id} has {len(whole)} bytes instead of {row.total_length}")
                payload = payload_of(whole)
                found.append((row.id, len(payload), hashlib.sha256(payload).hexdigest()))
            yield pd.DataFrame(found, columns=["id", "payload_bytes", "payload_digest"])

    names = [row.uri for row in archives.select("uri").collect()]  # one row per archive
    records = stored(one_task_each(spark, [(n,) for n in names], "uri string").mapInPandas(read, RECORD), "records")
    segments = records.where("segment is not null").groupBy("id", "segment").agg(
        F.first("block").alias("block"), F.max("total_length").alias("total_length"))
    whole = (segments.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("segment", "block"))).alias("parts"),
                                        F.max("total_length").alias("total_length"))
             .mapInPandas(assemble, "id string, payload_bytes bigint, payload_digest string"))
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    segmented = records.where("segment = 1").drop("payload_bytes", "payload_digest").join(whole, "id")
    responses = records.where("record_type = 'response' and segment is null").select(columns).unionByName(
        segmented.select(columns))
    held = (responses.where("page_id is not null").groupBy("page_id", "payload_digest")
            .agg(F.first("payload_bytes").alias("payload_bytes")))
    revisits = (records.where("record_type = 'revisit'").select("page_id", "record_type", "refers_to",
                                                                F.split("id", ":")[3].substr(1, 64).alias("digest"))
                .join(held.withColumnRenamed("page_id", "origin"),
                      (F.col("refers_to") == F.col("origin")) & (F.col("digest") == F.col("payload_digest"))))
    return responses.unionByName(revisits.select(columns))


def _frame(rows: list[tuple]) -> pd.DataFrame:
    names = [part.split()[0] for part in RECORD.split(", ")]
    frame = pd.DataFrame(rows, columns=names, dtype=object)
    whole = [n for n in names if n in ("page_id", "refers_to", "payload_bytes", "segment", "total_length")]
    return frame.astype({n: "Int64" for n in whole})


def archived_pages(spark, data_dir: str) -> DataFrame:
    """Write all pages as archives and report each page as read back from them."""
    return read_archives(write_archives(read_table(spark, data_dir, "pages"), new_work_dir(spark, "warc")))
