"""Web archives (WARC 1.1): writing pages, and reading records by their chain.

Archives are written by Spark's text writer, one record per row, and scanned in
parallel splits at every occurrence of the record magic. An occurrence may as
well lie inside a payload. So each one is only a candidate that names the offset
where its successor must start, and pointer jumping from the start of the file
keeps those candidates that the chain of records really reaches.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from obsmart.llm.tables import read
from obsmart.session import fresh_dir, materialize

MAGIC = "WARC/1.1\r\n"
END = "\r\n\r\n"
HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
RECORD_ID = "urn:page:"
#: Payloads from this size are stored once; later copies refer to the first.
LEAST_SHARED = 100
#: Jumps between two written states of the chain.
JUMPS = 4

#: What the archives of ``pages`` hold, stated over the table itself.
ARCHIVED_PAGES_SQL = f"""
WITH payloads AS (
  SELECT page_id, octet_length(encode(coalesce(html, ''))) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest
  FROM pages
), firsts AS (
  SELECT *, min(page_id) OVER (PARTITION BY payload_digest) AS first_id FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN payload_bytes >= {LEAST_SHARED} AND page_id <> first_id THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN payload_bytes >= {LEAST_SHARED} AND page_id <> first_id THEN first_id END AS refers_to
FROM firsts
"""

FIELDS = "record_type string, page_id bigint, payload_bytes bigint, payload_digest string, refers_to bigint"


def write_archives(pages: DataFrame, path: str, date: str = "2026-01-01T00:00:00Z") -> None:
    """Writes a record per row of ``pages`` (``page_id``, ``url``, ``html``) below ``path``.

    Of equal payloads, the row with the smallest id is a response and the others
    revisit it; payloads under ``LEAST_SHARED`` bytes are all responses. A null
    page is an empty payload, and a null address is the record's own id.
    """
    html = F.coalesce("html", F.lit(""))
    pages = pages.select(
        "page_id",
        F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20]+", "%20").alias("url"),
        html.alias("html"),
        F.sha2(html, 256).alias("digest"),
    )
    shared = materialize(
        pages.where(F.octet_length("html") >= LEAST_SHARED)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first_id"), F.count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies"),
        name="shared-payloads",
    )
    revisits = F.col("first_id").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first_id"))
    name = F.concat(F.lit(f"<{RECORD_ID}"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">"))
    address = F.when(F.col("url") == "", F.regexp_replace(name, "[<>]", "")).otherwise(F.col("url"))

    def record(kind: str, more: list[Column], block: Column) -> Column:
        return F.concat(
            F.lit(f"{MAGIC}WARC-Type: {kind}\r\nWARC-Record-ID: "), name,
            F.lit(f"\r\nWARC-Date: {date}\r\nWARC-Target-URI: "), address,
            F.lit("\r\nWARC-Payload-Digest: sha256:"), F.col("digest"), *more,
            F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
            F.octet_length(block).cast("string"), F.lit(END), block,
        )

    profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    refers = [
        F.lit(f"\r\nWARC-Profile: {profile}\r\nWARC-Refers-To: <{RECORD_ID}"),
        F.col("first_id").cast("string"),
        F.lit(">"),
    ]
    records = pages.join(shared, "digest", "left").select(
        F.when(revisits, record("revisit", refers, F.lit(HTTP)))
        .otherwise(record("response", [], F.concat(F.lit(HTTP), F.col("html"))))
        .alias("value")
    )
    records.write.option("lineSep", END).text(path)


def header_of(part: bytes) -> tuple[dict[str, str], int] | None:
    """The fields after a magic and their length with the blank line; None without a block length."""
    end = part.find(b"\r\n\r\n")
    if end < 0:
        return None
    lines = part[:end].decode("utf-8", "replace").split("\r\n")
    fields = {k.strip().lower(): v.strip() for k, colon, v in (line.partition(":") for line in lines) if colon}
    return (fields, end + 4) if re.fullmatch(r"\d+", fields.get("content-length", "")) else None


def page_number(record_id: str) -> int | None:
    found = re.fullmatch(rf"<{RECORD_ID}(-?\d+)>", record_id)
    return int(found[1]) if found else None


def parse_record(part: bytes) -> tuple | None:
    """``FIELDS`` of a whole record without its magic; None if it isn't whole.

    A revisit has no payload of its own, so its size is null.
    """
    if not (found := header_of(part)):
        return None
    fields, start = found
    end = start + int(fields["content-length"])
    if len(part) != end + len(END):
        return None
    kind = fields.get("warc-type", "")
    page_id = page_number(fields.get("warc-record-id", ""))
    if kind == "revisit":
        digest = fields.get("warc-payload-digest", "").removeprefix("sha256:")
        return kind, page_id, None, digest, page_number(fields.get("warc-refers-to", ""))
    payload = part[start:end].partition(b"\r\n\r\n")[2]
    return kind, page_id, len(payload), hashlib.sha256(payload).hexdigest(), None


def _record_array(records: list[tuple | None]) -> pa.Array:
    names = ["record_type", "page_id", "payload_bytes", "payload_digest", "refers_to"]
    kinds = [pa.string(), pa.int64(), pa.int64(), pa.string(), pa.int64()]
    columns = zip(*[r or (None,) * 5 for r in records], strict=True) if records else [()] * 5
    return pa.StructArray.from_arrays(
        [pa.array(list(c), k) for c, k in zip(columns, kinds, strict=True)],
        names,
        mask=pa.array([r is None for r in records], pa.bool_()),
    )


def _parts(with_text: bool):
    """Places each part of a split behind the one before it, and parses it."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, at = None, 0
        for batch in batches:
            places, sizes, jumps, records = [], [], [], []
            for file, block, text in zip(batch["file"].to_pylist(), batch["block"].to_pylist(), batch["value"], strict=True):
                part = text.as_buffer().to_pybytes()
                if split != (file, block):
                    split, at = (file, block), 0
                places.append(at)
                sizes.append(len(MAGIC) + len(part))
                at += sizes[-1]
                if not with_text:
                    found = header_of(part)
                    jumps.append(found and len(MAGIC) + found[1] + int(found[0]["content-length"]) + len(END))
                    records.append(parse_record(part))
            columns = {"file": batch["file"], "block": batch["block"], "place": pa.array(places, pa.int64())}
            if with_text:
                yield pa.record_batch(columns | {"value": batch["value"]})
            else:
                yield pa.record_batch(columns | {
                    "size": pa.array(sizes, pa.int64()), "jump": pa.array(jumps, pa.int64()), "record": _record_array(records),
                })

    return run


def _scan(spark: SparkSession, path: str, with_text: bool) -> DataFrame:
    """What follows each magic, by file, split and place in the split."""
    rest = "value string" if with_text else f"size bigint, jump bigint, record struct<{FIELDS}>"
    return (
        spark.read.option("lineSep", MAGIC)
        .text(path)
        .select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"))
        .mapInArrow(_parts(with_text), f"file string, block bigint, place bigint, {rest}")
    )


def reachable(candidates: DataFrame) -> DataFrame:
    """The candidates (``file``, ``start``, ``successor``) that the chain from offset 0 of their file reaches.

    In every round the reached ones jump, and the jumps double in length.
    """
    reached = candidates.where("start = 0").select("file", "start")
    jumps = candidates.where("successor IS NOT NULL").select("file", "start", "successor")
    count = -1
    while True:
        for _ in range(JUMPS):
            landed = reached.join(jumps, ["file", "start"]).select("file", F.col("successor").alias("start"))
            reached = reached.unionByName(landed).distinct()
            onward = jumps.select("file", F.col("start").alias("successor"), F.col("successor").alias("beyond"))
            jumps = jumps.join(onward, ["file", "successor"]).select("file", "start", F.col("beyond").alias("successor"))
        reached, jumps = materialize(reached, name="reached"), materialize(jumps, name="jumps")
        before, count = count, reached.count()
        if count == before or jumps.isEmpty():
            return candidates.select("file", "start").join(reached, ["file", "start"], "left_semi")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives below ``path``: ``record_type``, ``page_id``,
    ``payload_bytes``, ``payload_digest`` and ``refers_to``.

    A revisit takes its payload size from the response that it refers to. Text
    before the first record of a file, and after a broken one, is no record.
    """
    parts = materialize(_scan(spark, path, with_text=False), name="archive-parts")
    in_file = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    bases = (
        parts.groupBy("file", "block")
        .agg(F.sum("size").alias("size"))
        .select("file", "block", F.coalesce(F.sum("size").over(in_file), F.lit(0)).alias("base"))
    )
    # A file starts with a magic, so its first part is the nothing before it.
    start = F.col("base") + F.col("place") - F.lit(len(MAGIC))
    parts = parts.join(bases, ["file", "block"]).withColumn("start", start).where("start >= 0")
    parts = materialize(parts.withColumn("successor", F.col("start") + F.col("jump")), name="placed-parts")
    records = parts.join(reachable(parts).withColumn("reached", F.lit(True)), ["file", "start"], "left")

    whole = records.where("reached AND record IS NOT NULL").select("record.*")
    torn = records.where("reached AND record IS NULL AND successor IS NOT NULL")
    if not torn.isEmpty():
        whole = whole.unionByName(_rejoined(spark, path, records))
    whole = materialize(whole, name="archive-records")
    sizes = whole.where("record_type = 'response'").select(
        F.col("page_id").alias("refers_to"), F.col("payload_bytes").alias("full_bytes")
    )
    revisits = whole.where("record_type = 'revisit'").join(sizes.distinct(), "refers_to", "left")
    return whole.where("record_type != 'revisit'").unionByName(
        revisits.withColumn("payload_bytes", F.col("full_bytes")).drop("full_bytes")
    )


def _rejoined(spark: SparkSession, path: str, records: DataFrame) -> DataFrame:
    """The records whose payload holds a magic, put together from their parts."""
    so_far = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, 0)
    owner = F.last(F.when(F.col("reached"), F.struct("start", F.col("record").isNull().alias("torn"))), True).over(so_far)
    torn = records.withColumn("owner", owner).where("owner.torn").select(
        "file", "block", "place", "start", F.col("owner.start").alias("owner")
    )

    @F.arrow_udf(f"struct<{FIELDS}>")
    def parse(texts: pa.Array) -> pa.Array:
        return _record_array([parse_record(text.as_buffer().to_pybytes()) for text in texts])

    pieces = F.array_sort(F.collect_list(F.struct("start", "value")))
    return (
        _scan(spark, path, with_text=True)
        .join(torn, ["file", "block", "place"])
        .groupBy("file", "owner")
        .agg(F.array_join(F.transform(pieces, lambda piece: piece["value"]), MAGIC).alias("text"))
        .select(parse(F.col("text")).alias("record"))
        .where("record IS NOT NULL")
        .select("record.*")
    )


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages written to archives and read back."""
    path = fresh_dir(spark, "archives")
    write_archives(read(spark, tables_dir, "pages"), path)
    return read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
