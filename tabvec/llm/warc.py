"""Writing pages as WARC archives and reading them back in parallel.

Archives are read in blocks, cut wherever the record magic occurs, also inside payloads. Every
cut is a candidate record that names the offset of its successor. Per archive, pointer jumping
from the first byte keeps the candidates that the chain reaches; the others are payload.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabvec.operators.materialize import materialize
from tabvec.workspace import run_dir

MAGIC = "WARC/1.1\r\n"
END = "\r\n\r\n"


def with_revisits(pages: DataFrame, id_col: str, text_col: str, least: int) -> DataFrame:
    """Add size, SHA-1 and, where a page with a larger id has the same payload, that page's id.

    Payloads under ``least`` bytes never refer to another page.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    pages = pages.where(F.col(id_col).isNotNull()).withColumns({
        "_text": text, "_bytes": F.octet_length(text).cast("long"), "_digest": F.sha1(text)})
    latest = pages.where(F.col("_bytes") >= least).groupBy("_digest").agg(F.max(id_col).alias("_latest"), F.count("*").alias("n")).where("n > 1")
    # written first, so that its true size decides how Spark joins it
    latest = materialize(latest.select(F.col("_digest").alias("_same"), "_latest"), "latest-pages")
    found = (F.col("_digest") == F.col("_same")) & (F.col("_bytes") >= least)
    return pages.join(latest, found, "left").withColumn("_refers", F.when(F.col("_latest") != F.col(id_col), F.col("_latest")))


def write_archives(
    pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", text_col: str = "html",
    least: int = 1000, date: str = "1970-01-01T00:00:00Z",
) -> None:
    """Write one record per page to WARC archives in the folder ``path``.

    Of equal payloads of at least ``least`` bytes, the one with the largest id is stored whole;
    the others are revisit records that refer to it. Null texts are empty payloads, null urls
    are left out; rows without an id aren't written; extra columns are ignored.
    """
    pages = with_revisits(pages.select(id_col, url_col, text_col), id_col, text_col, least)

    def line(name: str, value: Column) -> Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n")), F.lit(""))

    again = F.col("_refers").isNotNull()
    record = F.concat(
        F.lit(MAGIC),
        line("WARC-Type", F.when(again, F.lit("revisit")).otherwise(F.lit("response"))),
        line("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.col(id_col), F.lit(">"))),
        line("WARC-Date", F.lit(date)),
        line("WARC-Target-URI", F.regexp_replace(url_col, r"[\r\n]+", " ")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("_digest"))),
        line("WARC-Payload-Bytes", F.col("_bytes")),
        line("WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.col("_refers"), F.lit(">"))),
        line("Content-Type", F.lit("text/html; charset=utf-8")),
        line("Content-Length", F.when(again, F.lit(0)).otherwise(F.col("_bytes"))),
        F.lit("\r\n"), F.when(again, F.lit("")).otherwise(F.col("_text")),
        F.lit(END[:-1]))  # the writer adds the last line feed
    pages.select(record.alias("value")).write.option("lineSep", "\n").option("maxRecordsPerFile", 100_000).text(path)


def reachable(begins: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """Which candidates the chain from the first one reaches; offsets ascend."""
    n = len(begins)
    jump = np.searchsorted(begins, successors)
    jump[(jump < n) & (begins[np.minimum(jump, n - 1)] != successors)] = n
    jump = np.append(jump, n)
    reached = np.zeros(n + 1, bool)
    reached[0] = True
    for _ in range(n.bit_length()):
        reached[jump[reached]] = True
        jump = jump[jump]
    return reached[:n]


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """The records of all WARC archives in a folder: ``file, offset, headers, payload``.

    Without ``payloads`` only headers leave the tasks that read the archives, and ``intact``
    tells whether the payload has the digest that its header names (null where the magic occurs
    inside it). Archives that don't begin with the magic have no records.
    """
    value = F.col("value")
    head = F.substring_index(value, END, 1)
    length = F.regexp_extract(head, r"(?i)(?:^|\r\n)Content-Length: *(\d{1,18})", 1)
    chunks = spark.read.option("lineSep", MAGIC).text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"), "value", head.alias("head"), F.octet_length(value).alias("bytes"),
        F.when((F.length(length) > 0) & value.contains(END), F.octet_length(head) + len(END) + length.cast("long")).alias("ends"))
    body = F.expr(f"substring(encode(value, 'UTF-8'), octet_length(head) + {len(END) + 1}, greatest(0, bytes - octet_length(head) - {2 * len(END)}))")
    named = F.regexp_extract("head", r"(?i)\r\nWARC-Payload-Digest: *sha1:(\w+)", 1)
    whole = (F.col("ends") + len(END) == F.col("bytes")) & ~F.col("head").rlike("(?i)^WARC-Type: *revisit")
    chunks = chunks.select(
        "file", "block", "row", "bytes", "ends", F.when(F.col("ends").isNotNull(), F.col("head")).alias("head"),
        F.when(whole, F.sha1(body) == named).alias("intact"), *([F.encode("value", "UTF-8").alias("value")] if payloads else []))

    def chain(table: pa.Table) -> pa.Table:
        table = table.sort_by([("block", "ascending"), ("row", "ascending")])
        sizes = table["bytes"].to_numpy()
        begins = np.cumsum(sizes + len(MAGIC)) - sizes - len(MAGIC)
        ends = table["ends"].fill_null(-1).to_numpy()
        after = np.where(ends < 0, -1, begins + ends + len(END) + len(MAGIC))
        # a record follows each magic; what stands before the first one is no record
        kept = np.flatnonzero(reachable(begins[1:], after[1:]) & (ends[1:] >= 0)) + 1 if len(begins) > 1 and sizes[0] == 0 else np.empty(0, int)
        out = {"file": table["file"].take(pa.array(kept)), "offset": pa.array(begins[kept] - len(MAGIC)), "head": table["head"].take(pa.array(kept))}
        if payloads:
            values, own = table["value"].to_pylist(), []
            for k, stop in zip(kept, np.append(kept[1:], len(sizes)), strict=True):
                text = MAGIC.encode().join(values[k:stop])
                own.append(text[text.index(END.encode()) + len(END) : ends[k]])
            out["payload"] = pa.array(own, pa.binary())
        else:
            out["intact"] = table["intact"].take(pa.array(kept))
        return pa.table(out)

    found = chunks.groupBy("file").applyInArrow(
        chain, "file string, offset long, head string, " + ("payload binary" if payloads else "intact boolean"))
    headers = F.expr(r"str_to_map(regexp_replace(head, ': *', ':'), '\r\n', ':(?<=^[^:]{1,99}:)')")
    return found.select("file", "offset", F.transform_keys(headers, lambda k, _: F.lower(k)).alias("headers"), found.columns[-1])


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read those back and tell how each page is stored."""
    path = run_dir(spark, "archives")
    write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), path)
    records = read_archives(spark, path, payloads=False)

    def header(name: str) -> Column:
        return F.col("headers")[name.lower()]

    return records.select(
        F.regexp_extract(header("WARC-Record-ID"), r"(-?\d+)>", 1).cast("long").alias("page_id"),
        header("WARC-Payload-Bytes").cast("long").alias("payload_bytes"),
        F.substring_index(header("WARC-Payload-Digest"), ":", -1).alias("payload_digest"),
        header("WARC-Type").alias("record_type"),
        F.regexp_extract(header("WARC-Refers-To"), r"(-?\d+)>", 1).cast("long").alias("refers_to"), "intact")
