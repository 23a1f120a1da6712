"""Web archives: writing WARC files and reading them back by verified record boundaries.

A WARC record says how long it is, so the end of one is the start of the next.
Files are read in parallel from any place, and there a payload may hold what
looks like the start of a record. Tasks therefore only propose records and
where each one's successor would begin; pointer jumping from the start of each
file then keeps the records on the real chain.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import work_root
from .common import join_light, read, stored

MAGIC = "WARC/1.1\r\n"
END = "\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Payloads below this size are stored again rather than referred to.
REVISIT_BYTES = 1000


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html") -> None:
    """Write one record per row as WARC files into the new folder ``path``.

    Of rows with equal payloads of ``REVISIT_BYTES`` or more, the one with the
    largest id is a response and the others are revisits that refer to it. A
    null payload is empty, a null id or url an empty header. Payloads are text
    or binary columns.
    """
    payload = F.coalesce(F.col(payload_col).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), payload.alias("payload")).withColumn("digest", F.sha1("payload"))
    large = F.octet_length("payload") >= REVISIT_BYTES
    repeated = stored(rows.filter(large).groupBy(F.col("digest").alias("seen")).agg(F.max("id").alias("first_id"), F.count("*").alias("n")).filter("n > 1").drop("n"))
    rows = join_light(rows, repeated, (F.col("digest") == F.col("seen")) & large, "left")

    revisit = F.col("first_id").isNotNull() & ~F.col("id").eqNullSafe(F.col("first_id"))
    text = lambda c: F.coalesce(F.regexp_replace(F.col(c).cast("string"), r"[\r\n]+", " "), F.lit(""))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.octet_length("payload").cast("string"), F.lit(END))
    block = F.concat(http.cast("binary"), F.when(revisit, F.lit(b"")).otherwise(F.col("payload")))
    head = F.concat(
        F.lit(MAGIC + "WARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: <urn:page:"), text("id"), F.lit(">\r\nWARC-Target-URI: "), text("url"),
        F.lit("\r\nWARC-Date: "), F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("digest"),
        F.when(revisit, F.concat(F.lit(f"\r\nWARC-Profile: {PROFILE}\r\nWARC-Refers-To: <urn:page:"), F.col("first_id").cast("string"), F.lit(">"))).otherwise(""),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "), F.octet_length(block).cast("string"), F.lit(END),
    )
    # A text file whose lines end as records do: Spark writes the bytes as they are and commits whole files.
    rows.select(F.concat(head.cast("binary"), block).cast("string").alias("value")).write.option("lineSep", END).text(path)


def _field(head: str, name: str) -> str | None:
    found = re.search(rf"^{name}:[ \t]*(.*?)[ \t]*$", head, re.I | re.M)
    return found and found[1]


def _propose(batches: Iterator[pd.DataFrame], with_payload: bool) -> Iterator[pd.DataFrame]:
    """Each piece of text between two magics as a candidate record: its place in its split, its size and the size it claims."""
    at: dict[tuple[str, int], int] = {}
    for batch in batches:
        out = []
        for file, split, value in zip(batch["file"], batch["split"], batch["value"]):
            place = at.get((file, split), 0)
            at[file, split] = place + len(value) + len(MAGIC)
            head, blank, rest = value.partition(END.encode())
            head = head.decode("utf-8", "replace").replace("\r\n", "\n")
            length = _field(head, "Content-Length") or ""
            claims = len(MAGIC) + len(value) - len(rest) + int(length) + len(END) if blank and length.isdecimal() and len(length) < 16 else None
            payload = digest = size = None
            if claims == len(value) + len(MAGIC):
                payload = rest[: -len(END)].partition(END.encode())[2]
                digest, size = hashlib.sha1(payload).hexdigest(), len(payload)
            out.append((file, split, place, len(value), claims, head, size, digest, value if with_payload else None))
        yield pd.DataFrame(out, columns=PROPOSED_COLUMNS).astype({"claims": "Int64", "payload_bytes": "Int64"})


PROPOSED = "file string, split long, place long, size long, claims long, head string, payload_bytes long, payload_digest string, value binary"
PROPOSED_COLUMNS = [c.split()[0] for c in PROPOSED.split(", ")]


def proposed(spark: SparkSession, path: str, with_payload: bool = False) -> DataFrame:
    """Candidate records of all files in ``path``; the first piece of a file, before its first magic, comes along."""
    pieces = spark.read.option("lineSep", MAGIC).text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"), F.col("value").cast("binary").alias("value")
    )
    return pieces.mapInPandas(partial(_propose, with_payload=with_payload), PROPOSED)


def _verify(file: pd.DataFrame) -> pd.DataFrame:
    """The chain of records in one file: for each piece, the offset of the record it belongs to."""
    file = file.sort_values(["split", "place"], ignore_index=True)
    ends = np.cumsum(file["size"].to_numpy() + len(MAGIC))  # where the magic after each piece ends
    edges = np.concatenate([[0], ends]) - len(MAGIC)  # where the magic before each piece begins, and the end of the file
    starts = edges[:-1]
    claims = file["claims"].fillna(0).to_numpy(np.int64)
    n = len(file)
    successor = np.searchsorted(edges, starts + claims)
    sound = (claims > 0) & (np.append(edges, -1)[successor] == starts + claims)  # it ends where another record or the file does
    successor = np.append(np.where(sound, successor, n), n)
    reached = np.zeros(n + 1, bool)
    reached[1 if n > 1 else n] = starts[:2][-1] == 0  # the first record, if the file begins with one
    while True:
        new = reached.copy()
        new[successor[reached]] = True
        if (new[:n] == reached[:n]).all():
            break
        reached, successor = new, successor[successor]
    reached[:n] &= sound
    owner = np.maximum.accumulate(np.where(reached[:n], starts, -1))
    inside = (owner >= 0) & (starts < owner + np.where(reached[:n], claims, 0)[np.searchsorted(starts, owner)])
    return file.assign(offset=starts, record=np.where(inside, owner, -1))[["file", "split", "place", "offset", "record"]]


def read_records(spark: SparkSession, path: str, with_payload: bool = False) -> DataFrame:
    """The verified records of all WARC files in ``path``.

    Returns ``file``, ``offset``, ``record_type``, ``record_id``, ``refers_to``,
    ``payload_bytes``, ``stated_digest`` (as the record gives it), ``payload_digest``
    (SHA-1 of the payload stored in the record) and, if asked for, ``payload``. What
    follows a broken record is left out with it, as its place cannot be verified.
    """
    pieces = proposed(spark, path, with_payload)
    if not with_payload:
        pieces = stored(pieces)
    chain = stored(pieces.select("file", "split", "place", "size", "claims").groupBy("file").applyInPandas(
        _verify, "file string, split long, place long, offset long, record long"
    ).filter("record >= 0"))
    key = ["file", "split", "place"]
    parts = chain.groupBy("file", "record").agg(F.count("*").alias("parts"))
    whole = chain.join(parts, ["file", "record"]).filter("parts = 1 and offset = record")
    split = stored(chain.join(parts, ["file", "record"]).filter("parts > 1"))
    records = pieces.join(whole, key).select("file", "offset", "head", "payload_bytes", "payload_digest", F.col("value").alias("raw"))
    if not split.isEmpty():  # payloads that hold the magic were read in pieces: put them together
        joined = (
            proposed(spark, path, True).join(F.broadcast(split) if split.count() < 10_000 else split, key).groupBy("file", "record")
            .applyInPandas(_together, "file string, offset long, head string, payload_bytes long, payload_digest string, raw binary")
        )
        records = records.union(joined if with_payload else joined.withColumn("raw", F.lit(None).cast("binary")))
    field = lambda name: F.nullif(F.regexp_extract("head", rf"(?im)^{name}:[ \t]*(.*?)[ \t]*$", 1), F.lit(""))
    page = lambda name: F.regexp_extract(field(name), r"^<urn:page:(.*)>$", 1)
    out = records.select(
        "file", "offset", field("WARC-Type").alias("record_type"), page("WARC-Record-ID").alias("record_id"), page("WARC-Refers-To").alias("refers_to"),
        "payload_bytes", "payload_digest", F.regexp_replace(field("WARC-Payload-Digest"), "^sha1:", "").alias("stated_digest"), "raw",
    )
    if not with_payload:
        return out.drop("raw")
    # Behind the head of the record and that of the response, without the record's end.
    body = F.expr(f"substring(raw, octet_length(raw) - {len(END)} - payload_bytes + 1, payload_bytes)")
    return out.withColumn("payload", body).drop("raw")


def _together(parts: pd.DataFrame) -> pd.DataFrame:
    parts = parts.sort_values("offset", ignore_index=True)
    value = MAGIC.encode().join(parts["value"])
    payload = value.partition(END.encode())[2][: -len(END)].partition(END.encode())[2]
    return pd.DataFrame({
        "file": parts["file"][:1], "offset": parts["record"][:1], "head": parts["head"][:1],
        "payload_bytes": [len(payload)], "payload_digest": [hashlib.sha1(payload).hexdigest()], "raw": [value],
    })


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive every web page, read the archives back and list each page's record: its payload, type and, of revisits, the response.

    There is one row for each page, also where ids are null or repeat. A page
    without an id is never one that others refer to.
    """
    path = f"{work_root(spark)}/archives-{uuid.uuid4().hex}"
    write_archives(read(spark, source_dir, "pages"), path)
    records = stored(read_records(spark, path).select(
        F.col("record_id").try_cast("long").alias("page_id"), "payload_bytes", "payload_digest", "stated_digest", "record_type", F.col("refers_to").try_cast("long").alias("refers_to")
    ))
    first = records.filter("record_type = 'response'").select(F.col("page_id").alias("first_id"), F.col("payload_bytes").alias("b"), F.col("payload_digest").alias("d")).distinct()
    revisits = records.filter("record_type = 'revisit'").join(first, (F.col("refers_to") == F.col("first_id")) & (F.col("stated_digest") == F.col("d")))
    return records.filter("record_type = 'response'").drop("stated_digest").union(
        revisits.select("page_id", F.col("b").alias("payload_bytes"), F.col("d").alias("payload_digest"), "record_type", "refers_to")
    )
