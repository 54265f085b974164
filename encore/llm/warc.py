"""Web archives (WARC files): writing with deduplication, and parallel reading.

A large archive is read in splits, and a split may begin anywhere. Every line that
starts with "WARC/1." is a candidate for a record's start, also one within a web
page. No line of a header starts so, whatever its values hold, so none is cut. The
length in a true record's header leads to the next record, so each task emits for
its candidates where their chain leaves the split. Pointer jumping from the start
of the file over these exits tells where the first true record of each split
starts, and with it a second pass reads only true records.
"""

from __future__ import annotations

import re
import uuid
from functools import partial
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.session import checkpoint_root, ship_package

MAGIC = "WARC/1."
#: What the text is cut at; a record's offset is that of the line feed before it.
CUT = "\n" + MAGIC
END = "\r\n\r\n"
#: Smaller payloads are always stored; a reference would take as much space.
LEAST_SHARED_BYTES = 100
#: So many repeated payloads are joined by broadcast, more of them by a shuffle.
BROADCAST_ROWS = 100_000
_LENGTH = re.compile(rb"(?:^|\r\n)content-length:[ \t]*(\d+)[ \t]*(?:\r\n|$)", re.IGNORECASE)


#: What a revisit record is: its payload equals that of the record it refers to.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"


def write_archive(pages: DataFrame, path: str) -> None:
    """Write ``page_id``, ``url`` and ``html`` as one WARC record for each row.

    Of pages with equal payloads of 100 bytes or more, the one with the smallest
    page_id is stored, and the others refer to it. A null html is an empty payload;
    a null url leaves its header out.
    """
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", payload.alias("html"), F.sha2(payload.cast("binary"), 256).alias("digest"), F.octet_length(payload).alias("bytes"))
    repeated = (rows.where(F.col("bytes") >= LEAST_SHARED_BYTES).groupBy("digest").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n"))
                .where("n > 1").select("digest", "first").checkpoint())
    if repeated.count() <= BROADCAST_ROWS:
        repeated = F.broadcast(repeated)
    refers = F.col("first") != F.col("page_id")
    now = F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    headers = [F.lit(f"{MAGIC}0\r\nWARC-Type: "), F.when(refers, "revisit").otherwise("response"),
               F.lit("\r\nWARC-Date: "), now, F.when(refers, f"\r\nWARC-Profile: {SAME_PAYLOAD}").otherwise(""),
               F.lit("\r\nWARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")),
               F.coalesce(F.concat(F.lit(">\r\nWARC-Target-URI: "), F.regexp_replace("url", r"[\r\n]", "%0A")), F.lit(">")),
               F.lit("\r\nWARC-Payload-Digest: sha256:"), F.col("digest"), F.lit("\r\nX-Payload-Length: "), F.col("bytes").cast("string"),
               F.when(refers, F.concat(F.lit("\r\nWARC-Refers-To: <urn:page:"), F.col("first").cast("string"), F.lit(">"))).otherwise(""),
               F.lit("\r\nContent-Length: "), F.when(refers, "0").otherwise(F.col("bytes").cast("string")), F.lit(END)]
    # The writer ends each row with the record's last line feed.
    record = F.concat(*headers, F.when(refers, "").otherwise(F.col("html")), F.lit(END[:-1]))
    rows.join(repeated, "digest", "left").select(record.alias("value")).write.option("lineSep", "\n").text(path)


def _pieces(batches):
    """(path, split, start, end, text) of each piece that follows a magic.

    Offsets count from the split's first magic. What stands before the first magic
    of a file has a negative start.
    """
    at, start = None, 0
    for batch in batches:
        for path, split, size, text in zip(batch["path"], batch["split"], batch["size"], batch["text"]):
            if (path, split) != at:
                at, start = (path, split), 0
                if not split and text.startswith(MAGIC.encode()):
                    text, size = text[len(MAGIC):], size - len(MAGIC)  # No line feed comes before a file's first record.
                elif not split:
                    start = -len(CUT) - size
            end = start + len(CUT) + size
            yield path, split, start, end, text
            start = end


def _successor(start: int, header: bytes) -> int | None:
    """Where the record after this one starts; None if this is no header."""
    length = _LENGTH.search(header)
    return start + len(MAGIC) + len(header) + 2 * len(END) + int(length[1]) if length else None


def _exits(batches):
    """For each candidate of a split, where its chain of records leaves the split; none if it breaks.

    A chain leaves the split behind its last candidate, ``last``.
    """
    for (path, split), pieces in groupby(_pieces(batches), key=lambda piece: piece[:2]):
        candidates, size = [], 0
        for _, _, start, size, header in pieces:
            if start >= 0:
                candidates.append((start, _successor(start, header)))
        exits: dict[int, int | None] = {}
        last = candidates[-1][0] if candidates else None
        for start, after in reversed(candidates):
            exits[start] = exits.get(after) if after is None or after <= last else after
        rows = [(path, split, None, None, size, last), *((path, split, start, out, size, last) for start, out in exits.items() if out is not None)]
        yield pd.DataFrame(rows, columns=["path", "split", "start", "exit", "size", "last"]).astype({"start": "Int64", "exit": "Int64", "last": "Int64"})


def _records(batches, entries):
    """The records that start in each split, and the pieces of one that began before it.

    ``entries`` has the offset of each split's first magic in its file, and of its first true record.
    """
    columns = ["path", "end", "at", "header", "content", "whole"]
    for (path, split), pieces in groupby(_pieces(batches), key=lambda piece: piece[:2]):
        base, entry = entries.value[path, split]
        at, end, header, parts = base, entry, None, []
        out, held = [], 0
        for _, _, start, after, text in pieces:
            if start < 0:
                continue
            if base + start >= end:
                header = text.partition(END.encode())[0]
                at, end, parts = base + start, _successor(base + start, header), []
                text = text[len(header) + len(END):]
            else:
                text = MAGIC.encode() + text
            parts.append(text)
            held += len(text)
            if base + after >= end:
                content = b"".join(parts)
                if header is not None:
                    content = content[:end - at - len(MAGIC) - len(header) - 2 * len(END)]
                out.append((path, end, at, header, content, header is not None))
                parts = []
            if held > 16_000_000:
                yield pd.DataFrame(out, columns=columns)
                out, held = [], 0
        if parts:
            out.append((path, end, at, header, b"".join(parts), False))
        yield pd.DataFrame(out, columns=columns)


def _entries(exits: DataFrame) -> dict[tuple[str, int], tuple[int, int]]:
    """For each split its first magic's offset and its first true record's, found from the file's start.

    There is one row for each split of a file, so this is small beside the archive.
    Raises ``ValueError`` if a file's chain of records doesn't lead to its end.
    """
    before = Window.partitionBy("path").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = (exits.groupBy("path", "split").agg(F.max("size").alias("size"), F.max("last").alias("last"))
              .withColumn("base", F.coalesce(F.sum("size").over(before), F.lit(0))).checkpoint())
    reached = (splits.where("split = 0").select("path", F.lit(0).cast("long").alias("at"))
               .union(exits.where("split = 0 and start = 0").select("path", "exit")))
    if splits.where("split > 0").limit(1).count():
        jumps = (exits.where("start is not null").join(splits, ["path", "split"])
                 .select("path", (F.col("base") + F.col("start")).alias("at"), (F.col("base") + F.col("exit")).alias("to")).checkpoint())
        known = 0
        while known < (found := reached.count()):
            known = found
            reached = reached.union(reached.join(jumps, ["path", "at"]).select("path", "to")).distinct().checkpoint()
            # Each round jumps twice as far.
            farther = jumps.select("path", F.col("at").alias("to"), F.col("to").alias("_to"))
            jumps = jumps.join(farther, ["path", "to"]).select("path", "at", F.col("_to").alias("to")).checkpoint()
    ends = splits.groupBy("path").agg(F.max(F.col("base") + F.col("last")).alias("last"), F.max(F.col("base") + F.col("size")).alias("size"))
    damaged = (reached.groupBy("path").agg(F.max("at").alias("at")).join(ends, "path")
               .where("at <= last or at > size").select("path").first())
    if damaged:
        raise ValueError(f"{damaged['path']} is damaged: its records don't lead to its end")
    first = (splits.join(reached, "path").where(F.col("at") >= F.col("base"))
             .groupBy("path", "split").agg(F.min("at").alias("entry")))
    rows = splits.join(first, ["path", "split"], "left").select("path", "split", "base", F.coalesce("entry", F.lit((1 << 62))).alias("entry"))
    return {(r["path"], r["split"]): (r["base"], r["entry"]) for r in rows.collect()}


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The records of uncompressed WARC files: ``header`` without its first seven bytes, and ``content``.

    Text that only looks like a record, within the content of another, is left
    where it is. A file whose chain of records breaks before its end raises ``ValueError``.
    """
    checkpoint_root(spark)
    ship_package(spark)
    lines = (spark.read.option("lineSep", CUT).text(path)
             .select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("split"),
                     F.octet_length("value").cast("long").alias("size"),
                     # The line feed of the cut may end a header.
                     F.concat("value", F.lit("\n")).alias("value")))
    header = F.substring_index("value", END, 1).cast("binary").alias("text")
    exits = lines.select("path", "split", "size", header).mapInPandas(_exits, "path string, split long, start long, exit long, size long, last long").checkpoint()
    entries = _entries(exits)
    records = (lines.select("path", "split", "size", F.col("value").cast("binary").alias("text"))
               .mapInPandas(partial(_records, entries=spark.sparkContext.broadcast(entries)),
                            "path string, end long, at long, header binary, content binary, whole boolean"))
    whole = records.where("whole").select("header", "content")
    if not any(split and entry > base for (_, split), (base, entry) in entries.items()):
        return whole
    pieces = F.sort_array(F.collect_list(F.struct("at", "header", "content")))
    joined = F.aggregate("pieces", F.lit(b""), lambda all_, piece: F.concat(all_, piece["content"]))
    return whole.unionByName(
        records.where("not whole").groupBy("path", "end").agg(pieces.alias("pieces"))
        .select(F.col("pieces")[0]["header"].alias("header"), joined.alias("content"), (F.col("end") - F.col("pieces")[0]["at"]).alias("size"))
        .select("header", F.expr(f"substring(content, 1, int(size - octet_length(header) - {len(MAGIC) + 2 * len(END)}))").alias("content")))


def header_field(name: str):
    """The value of a header field of a record, null if it is missing."""
    value = F.regexp_extract(F.col("header").cast("string"), rf"(?im)^{name}:[ \t]*(.*?)[ \t]*$", 1)
    return F.when(value != "", value)


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages, read the archive back, and tell what it holds of each page."""
    path = f"{checkpoint_root(spark)}/archive-{uuid.uuid4()}"
    write_archive(spark.read.parquet(f"{sf_dir}/pages.parquet"), path)
    revisit = F.col("record_type") == "revisit"
    return (read_archive(spark, path)
            .withColumn("record_type", header_field("WARC-Type"))
            .select(F.regexp_extract(header_field("WARC-Record-ID"), r"page:(-?\d+)", 1).try_cast("long").alias("page_id"),
                    F.when(revisit, header_field("X-Payload-Length").cast("long")).otherwise(F.octet_length("content")).alias("payload_bytes"),
                    F.when(revisit, F.substring_index(header_field("WARC-Payload-Digest"), ":", -1)).otherwise(F.sha2("content", 256)).alias("payload_digest"),
                    "record_type", F.regexp_extract(header_field("WARC-Refers-To"), r"page:(-?\d+)", 1).try_cast("long").alias("refers_to")))
