"""Web archives (WARC) in which equal payloads are stored once.

Headers of all pages are grouped by payload digest. Of the pages with one
payload, the one with the largest id keeps it as a ``response`` record; the
others become ``revisit`` records that refer to it and hold headers only. Small
payloads are always kept, since a reference would take as much room.

Only headers are shuffled to find revisits. Spark writes the archives as text
whose rows are records, so a lost task is written again and files appear when
complete, and reads them back split at the lines that begin every record, so a
task never holds more than a record at a time. A payload with such lines in its
own text is written in base 64, as its headers then say.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from searchlens.session import checkpoint_root, new_checkpoint_path

VERSION = "WARC/1.1"
# What every record begins with, and nothing else in an archive holds.
RECORD_START = f"{VERSION}\r\nWARC-Type: "
BLANK = "\r\n\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Payloads of fewer bytes are not worth a reference.
LEAST_BYTES = 1_000
# A payload of more than one in this many pages is joined by broadcast; there are never more such payloads than that.
HOT_SHARE = 1_000


def page_records(pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """``page_id, url, payload`` with the payload's ``digest`` (SHA-1 in hex digits) and ``bytes``; a null page is empty."""
    text = F.coalesce(F.col(html), F.lit(""))
    return pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"), text.alias("payload"),
                        F.sha1(text.cast("binary")).alias("digest"), F.octet_length(text).cast("long").alias("bytes"))


def find_revisits(headers: DataFrame, least_bytes: int = LEAST_BYTES) -> DataFrame:
    """``page_id, digest, refers_to`` of the pages whose payload is stored with the page ``refers_to``.

    ``headers`` has ``page_id, digest, bytes``. Pages without an id keep their payload.
    """
    checkpoint_root(headers.sparkSession)
    large = headers.where((F.col("bytes") >= least_bytes) & F.col("page_id").isNotNull()).select("page_id", "digest").checkpoint()
    originals = large.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("pages")).where("pages > 1").checkpoint()
    is_hot = F.col("pages") > large.count() / HOT_SHARE
    hot, others = (originals.where(side).select("digest", "refers_to") for side in (is_hot, ~is_hot))
    # A payload that very many pages share would otherwise bring their headers to one task.
    found = large.join(F.broadcast(hot), "digest").unionByName(
        large.join(F.broadcast(hot), "digest", "left_anti").join(others, "digest"))
    return found.where("page_id < refers_to").select("page_id", "digest", "refers_to").distinct()


def _field(name: str, value: Column) -> Column:
    """A header line; nothing for a null value. Line ends inside values are escaped, as they would end the header."""
    escaped = F.replace(F.replace(value.cast("string"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.coalesce(F.concat(F.lit(f"{name}: "), escaped, F.lit("\r\n")), F.lit(""))


def _page_urn(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))


def record_text(refers_to: Column) -> Column:
    """The record of a page from ``page_records``, a revisit where ``refers_to`` names another page."""
    revisit = refers_to.isNotNull()
    odd = F.contains("payload", F.lit(VERSION))
    body = F.when(revisit, "").when(odd, F.base64(F.col("payload").cast("binary"))).otherwise(F.col("payload"))
    block = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"), _field("Content-Length", F.col("bytes")),
                     F.when(~revisit & odd, "Content-Transfer-Encoding: base64\r\n").otherwise(""), F.lit("\r\n"), body)
    now = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    return F.concat(
        F.lit(RECORD_START), F.when(revisit, "revisit\r\n").otherwise("response\r\n"),
        _field("WARC-Record-ID", _page_urn(F.col("page_id"))), _field("WARC-Date", F.lit(now)), _field("WARC-Target-URI", F.col("url")),
        _field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")), _field("WARC-Profile", F.when(revisit, SAME_PAYLOAD)),
        _field("WARC-Refers-To", F.when(revisit, _page_urn(refers_to))), F.lit("Content-Type: application/http; msgtype=response\r\n"),
        _field("Content-Length", F.octet_length(block)), F.lit("\r\n"), block)


def write_archives(pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url", html: str = "html",
                   least_bytes: int = LEAST_BYTES, compression: str = "gzip") -> None:
    """Write one record per row of ``pages`` to new archive files in ``folder``.

    With ``compression="none"`` files are larger, but several tasks can read one.
    Rows that repeat the page with the largest id all keep their payload.
    Other columns are ignored; an empty table gives a folder without records.
    """
    records = page_records(pages, page_id, url, html)
    revisits = find_revisits(records.select("page_id", "digest", "bytes"), least_bytes)
    # Every record ends with a blank line.
    records.join(revisits, ["page_id", "digest"], "left").select(record_text(F.col("refers_to"))).write.text(
        folder, compression=compression, lineSep=BLANK)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The records in ``folder``, as ``write_archives`` writes them.

    Returns ``record_type, page_id, url, refers_to, payload_digest,
    payload_bytes, payload``. Digest and size of a response are those of the
    payload read; those of a revisit are what its headers say of the payload
    it refers to, and its own payload is null.
    """
    rows = spark.read.option("lineSep", RECORD_START).text(folder).where("value != ''")
    fields = F.str_to_map(F.concat(F.lit("WARC-Type: "), F.substring_index("value", BLANK, 1)), F.lit("\r\n"), F.lit(": "))
    heads = F.substring_index("value", BLANK, 2)
    http = F.str_to_map(F.substring_index(heads, BLANK, -1), F.lit("\r\n"), F.lit(": "))
    start = F.octet_length(heads) + len(BLANK)
    end = F.octet_length(F.substring_index("value", BLANK, 1)) + len(BLANK) + fields["Content-Length"].cast("int")
    raw = F.substring(F.col("value").cast("binary"), start + 1, end - start)
    body = F.when(http["Content-Transfer-Encoding"] == "base64", F.unbase64(raw.cast("string"))).otherwise(raw)

    def page(field: str) -> Column:
        return F.nullif(F.regexp_extract(fields[field], "^<urn:page:(.*)>$", 1), F.lit("")).cast("long")

    records = rows.select(fields["WARC-Type"].alias("record_type"), page("WARC-Record-ID").alias("page_id"), fields["WARC-Target-URI"].alias("url"),
                          page("WARC-Refers-To").alias("refers_to"), F.substring_index(fields["WARC-Payload-Digest"], ":", -1).alias("_digest"),
                          http["Content-Length"].cast("long").alias("_bytes"), F.when(fields["WARC-Type"] == "response", body).alias("payload"))
    return records.select("record_type", "page_id", "url", "refers_to", F.coalesce(F.sha1("payload"), "_digest").alias("payload_digest"),
                          F.coalesce(F.octet_length("payload").cast("long"), "_bytes").alias("payload_bytes"), "payload")


def archived_pages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Write all pages to archives in the shared folder and list the records read back from them."""
    folder = new_checkpoint_path(spark, "archives")
    write_archives(spark.read.parquet(f"{input_dir}/pages.parquet"), folder)
    return read_archives(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
