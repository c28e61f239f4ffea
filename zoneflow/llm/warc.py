"""Write web pages to WARC archives, and read archives back as one nested row per capture.

Spark's text source does the file work: every record begins with the format's version
line, so that line separates records.  A payload may hold the same words; the record's
stated length tells whether the next piece still belongs to it.  Archives are compressed,
which keeps each file in one task and its pieces in order.

A capture is a response with the request and the metadata recorded beside it.  These
are separate records that name each other as concurrent.
"""

from __future__ import annotations

import base64
import datetime as _dt
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .frames import saved

BREAK = "\r\n"
#: What every record starts with; the minor version follows.
VERSION = "WARC/1."
#: Shorter payloads are stored again each time, since a reference is hardly smaller.
SHORTEST_REVISIT = 1000

RECORDS = (
    "record_id string, type string, concurrent_to array<string>, refers_to string, target_uri string, date string, "
    "digest string, payload_bytes long, payload binary"
)


# ---- writing ------------------------------------------------------------------------------


def first_copies(pages: DataFrame, shortest: int = SHORTEST_REVISIT) -> DataFrame:
    """For every page whose payload a page with a greater page_id holds too: capture, response_page, response.

    ``response`` is the capture that keeps the payload; of repeated page_ids, the one with the greatest capture.
    """
    keys = pages.select("capture", "page_id", F.sha2("html", 256).alias("content"), F.octet_length("html").alias("size"))
    keys = saved(keys.where(F.col("size") >= shortest).drop("size"))
    latest = F.max(F.struct("page_id", "capture")).alias("latest")
    groups = saved(keys.groupBy("content").agg(latest, F.count("*").alias("copies")).where("copies > 1"))
    # One payload can be that of most pages.  Those with over a thousandth of all rows, so fewer than
    # a thousand payloads, are sent to the rows; only the others are joined by a shuffle.
    common = F.col("copies") * 1000 > keys.count()
    hot = groups.where(common).select("content", F.col("latest").alias("hot"))
    rest = groups.where(~common).select("content", "latest")
    found = keys.join(F.broadcast(hot), "content", "left")
    found = found.withColumn("content", F.when(F.col("hot").isNull(), F.col("content")).otherwise(F.col("capture")))
    found = found.join(rest, "content", "left").withColumn("latest", F.coalesce("hot", "latest"))
    found = found.where(F.col("latest.capture") != F.col("capture"))
    return found.select("capture", F.col("latest.page_id").alias("response_page"), F.col("latest.capture").alias("response"))


def record_id(kind: str, capture: Column) -> Column:
    """A record's URI, the same each time for one capture."""
    digest = F.md5(F.concat(F.lit(kind), capture))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(digest, "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"), F.lit(">"))


def record(kind: Column, content_type: Column | str, fields: dict[str, Column], block: Column) -> Column:
    """One record without the blank lines that end it; fields that are null are left out."""
    fields = {
        "WARC-Type": kind,
        **fields,
        "WARC-Date": F.lit(_dt.datetime.now(_dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")),
        "Content-Type": F.lit(content_type),
        "Content-Length": F.octet_length(block).cast("string"),
    }
    lines = [F.concat(F.lit(f"{name}: "), value, F.lit(BREAK)) for name, value in fields.items()]
    return F.concat(F.lit(f"{VERSION}1{BREAK}"), F.concat_ws("", *lines), F.lit(BREAK), block)


def write_archives(pages: DataFrame, folder: str) -> None:
    """Write every page's request, response and metadata records to compressed archives in a new folder.

    ``pages`` holds page_id, url, html (UTF-8; null counts as empty) and ``capture``, a string that no
    two rows share.  Of equal payloads of at least 1000 bytes only that of the greatest page_id is
    stored; the others become revisit records.  Spark commits the files, so a lost executor leaves
    no half-written archive.  Each file is one gzip stream, not one per record.
    """
    pages = pages.select("capture", "page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    pages = pages.join(saved(first_copies(pages)), "capture", "left")
    again = F.col("response").isNotNull()
    own = record_id("response", F.col("capture"))
    # A line break in a URL would end its header line.
    url = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    head = F.concat(
        F.lit(f"HTTP/1.1 200 OK{BREAK}Content-Type: text/html; charset=utf-8{BREAK}Content-Length: "),
        F.octet_length("html").cast("string"),
        F.lit(BREAK * 2),
    )
    response = record(
        F.when(again, F.lit("revisit")).otherwise(F.lit("response")),
        "application/http; msgtype=response",
        {
            "WARC-Record-ID": own,
            "WARC-Target-URI": url,
            "WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.sha1("html")),
            "WARC-Refers-To": F.when(again, record_id("response", F.col("response"))),
            "WARC-Profile": F.when(again, F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        },
        F.when(again, head).otherwise(F.concat(head, "html")),
    )
    target = F.regexp_extract(F.coalesce(url, F.lit("")), "^[^:]*://([^/?#]*)([^#]*)", 2)
    request = record(
        F.lit("request"),
        "application/http; msgtype=request",
        {"WARC-Record-ID": record_id("request", F.col("capture")), "WARC-Target-URI": url, "WARC-Concurrent-To": own},
        F.concat(
            F.lit("GET "),
            F.when(target.startswith("/"), target).otherwise(F.concat(F.lit("/"), target)),
            F.lit(f" HTTP/1.1{BREAK}Host: "),
            F.regexp_extract(F.coalesce(url, F.lit("")), "^[^:]*://([^/?#]*)", 1),
            F.lit(BREAK * 2),
        ),
    )
    facts = {"page_id": "page_id", "same-payload-as": "response_page"}
    metadata = record(
        F.lit("metadata"),
        "application/warc-fields",
        {"WARC-Record-ID": record_id("metadata", F.col("capture")), "WARC-Target-URI": url, "WARC-Concurrent-To": own},
        F.concat_ws("", *[F.concat(F.lit(f"{name}: "), F.col(c).cast("string"), F.lit(BREAK)) for name, c in facts.items()]),
    )
    lines = F.concat_ws(BREAK * 2, request, response, metadata)
    pages.select(lines.alias("value")).write.option("lineSep", BREAK * 2).option("compression", "gzip").text(folder)


# ---- reading ------------------------------------------------------------------------------


def fields_of(head: bytes) -> dict[str, list[str]]:
    """Header lines by lower-case name; a line that starts with white space continues the one before."""
    found: dict[str, list[str]] = {}
    for line in re.sub(rb"\r\n[ \t]+", b" ", head).split(b"\r\n"):
        name, colon, value = line.partition(b":")
        if colon:
            found.setdefault(name.strip().lower().decode(errors="replace"), []).append(value.strip().decode(errors="replace"))
    return found


def hex_digest(text: str) -> str:
    """The hex form of a labelled digest; archives often hold it in base 32."""
    label, _, digest = text.rpartition(":")
    if label.lower() == "sha1" and len(digest) == 32:
        return base64.b32decode(digest.upper()).hex()
    return digest.lower()


def parsed(record: bytes, start: int, length: int) -> tuple:
    """A row of RECORDS from a record whose block starts at ``start``."""
    fields, block = fields_of(record[:start]), record[start : start + length]
    payload, size = block, None
    if fields.get("content-type", [""])[0].startswith("application/http"):
        head, _, payload = block.partition(b"\r\n\r\n")
        size = fields_of(head).get("content-length", [""])[0]
    (kind,) = fields.get("warc-type", [None])[:1]
    stated = kind == "revisit" and size and size.isdigit()
    one = {name: values[0] for name, values in fields.items()}
    return (
        one.get("warc-record-id"),
        kind,
        fields.get("warc-concurrent-to", []),
        one.get("warc-refers-to"),
        one.get("warc-target-uri"),
        one.get("warc-date"),
        hex_digest(one["warc-payload-digest"]) if "warc-payload-digest" in one else None,
        int(size) if stated else len(payload),
        payload,
    )


def whole_records(pieces):
    """Put records together from the pieces between version marks; (path, piece) pairs come in file order."""
    mark, file, held, have, need, start = VERSION.encode(), None, [], 0, None, 0
    for path, piece in pieces:
        if path != file:
            if held:
                raise ValueError(f"{file} ends within a record")
            # What comes before a file's first mark is no record.
            file = path
            continue
        held.append(piece)
        have += len(piece) + (len(mark) if len(held) > 1 else 0)
        if need is None:
            text = mark.join(held)
            start = text.find(b"\r\n\r\n") + 4
            if start < 4:
                continue
            need = start + int(fields_of(text[:start])["content-length"][0])
        if have >= need:
            yield parsed(mark.join(held), start, need - start)
            held, have, need = [], 0, None
    if held:
        raise ValueError(f"{file} ends within a record")


def read_archives(spark: SparkSession, folder: str, rows: int = 256) -> DataFrame:
    """Every record of the compressed archives (``*.gz``) in a folder, in the columns of RECORDS.

    ``payload`` is the block without HTTP headers, as stored; ``payload_bytes`` is its full length, also
    for revisits, which hold none.  A file that ends within a record fails the read.
    """
    schema = spark.createDataFrame([], RECORDS).schema
    names = schema.names
    kinds = dict(zip(names, [pa.string()] * 2 + [pa.list_(pa.string())] + [pa.string()] * 4 + [pa.int64(), pa.binary()], strict=True))

    def table(found: list[tuple]) -> pa.RecordBatch:
        columns = zip(*found, strict=True)
        return pa.RecordBatch.from_arrays([pa.array(c, kinds[n]) for n, c in zip(names, columns, strict=True)], names)

    def run(batches):
        pieces = (
            (path.as_py(), piece.as_py()) for batch in batches for path, piece in zip(*batch.columns, strict=True)
        )
        waiting, size = [], 0
        for found in whole_records(pieces):
            waiting.append(found)
            size += len(found[-1])
            if len(waiting) == rows or size > 1 << 24:
                yield table(waiting)
                waiting, size = [], 0
        if waiting:
            yield table(waiting)

    files = spark.read.option("lineSep", VERSION).option("pathGlobFilter", "*.gz").text(folder)
    return files.select("_metadata.file_path", F.col("value").cast("binary").alias("value")).mapInArrow(run, schema)


def captures(records: DataFrame) -> DataFrame:
    """One nested row per capture: record_id, target_uri, response, request, metadata.

    Requests and metadata are joined to their response (or revisit, or resource) by the concurrent-to
    identifiers of either side.  Each of the three columns is a struct of all other columns of
    ``records``, or null.  Of several requests or metadata records, the one with the smallest record
    id is taken; those without a response make no row.
    """
    inside = F.struct(*[F.col(c) for c in records.columns if c not in ("record_id", "target_uri", "concurrent_to")])
    mains = records.where(F.col("type").isin("response", "revisit", "resource"))
    others = records.where(F.col("type").isin("request", "metadata"))
    links = others.select("record_id", F.explode("concurrent_to").alias("capture"))
    links = links.union(mains.select(F.explode("concurrent_to"), "record_id")).distinct()
    beside = others.select("record_id", "type", inside.alias("inside")).join(links, "record_id")
    beside = beside.groupBy("capture").agg(
        *[
            F.min(F.when(F.col("type") == kind, F.struct("record_id", "inside")))["inside"].alias(kind)
            for kind in ("request", "metadata")
        ]
    )
    mains = mains.select("record_id", "target_uri", inside.alias("response"))
    return mains.join(beside.withColumnRenamed("capture", "record_id"), "record_id", "left")


def metadata_field(payload: Column, name: str) -> Column:
    """The value of one field of a metadata record, null if it has none."""
    found = F.regexp_extract(payload.cast("string"), f"(?:^|\n){name}: ([^\r]*)", 1)
    return F.nullif(found, F.lit(""))
