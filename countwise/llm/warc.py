"""Web archives that store equal payloads once.

An archive is a folder with two tables.  ``payloads`` holds every distinct payload once, under
its SHA-256 digest.  ``records`` holds the exact header of every WARC record, with the digest of
its payload.  Joining the two gives the original records back; ``export_warc`` writes them as
WARC files.

Of several records with the same payload, the first is a ``response`` and the others are
``revisit`` records that refer to it.  Short payloads are always responses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from countwise.llm.batches import quoted

SHORTEST_REVISITED = 100
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record_uri(record: Column) -> Column:
    return F.concat(F.lit("<urn:record:"), record.cast("string"), F.lit(">"))


def _header() -> Column:
    """The header block of a record, up to and with its empty line."""
    # Control characters and spaces would end a header line early.
    uri = F.regexp_replace(F.coalesce("url", F.lit("about:blank")), r"[\x00-\x20\x7F]", "%20")
    revisit = F.col("first") != F.col("id")
    lines = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), _record_uri(F.col("id"))),
        F.concat(F.lit("WARC-Target-URI: "), uri),
        F.lit("WARC-Date: 1970-01-01T00:00:00Z"),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), F.col("digest")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), _record_uri(F.col("first")))),
        F.when(revisit, F.lit(f"WARC-Profile: {_REVISIT_PROFILE}")),
        F.lit("Content-Type: text/html; charset=utf-8"),
        F.concat(F.lit("Content-Length: "), F.when(revisit, F.lit(0)).otherwise(F.col("size")).cast("string")),
        F.lit("\r\n"),
    ]
    return F.concat_ws("\r\n", *lines)


def write_archive(df: DataFrame, path: str, record_id: str, url: str, payload: str) -> None:
    """Write one WARC record per row of ``df`` to the new folder ``path``.

    ``record_id`` must be unique and not NULL.  A NULL payload is stored as an empty one, and
    a NULL address as ``about:blank``.  Characters that would end a header line are replaced
    in addresses.  Records with equal payloads of 100 bytes or more refer to the one with the
    smallest id.
    """
    pages = df.select(
        F.col(quoted(record_id)).alias("id"), F.col(quoted(url)).alias("url"), F.coalesce(quoted(payload), F.lit("")).alias("payload")
    ).withColumn("digest", F.sha2("payload", 256))
    pages.select("digest", "payload").dropDuplicates(["digest"]).write.parquet(f"{path}/payloads", compression="zstd")
    sized = pages.select("id", "url", "digest", F.octet_length("payload").cast("long").alias("size"))
    # Only long payloads can be revisited; the others never meet, however often they occur.
    long = sized.where(f"size >= {SHORTEST_REVISITED}")
    firsts = long.groupBy("digest").agg(F.min("id").alias("first"))
    linked = long.join(firsts, "digest").unionByName(
        sized.where(f"size < {SHORTEST_REVISITED}").withColumn("first", F.col("id"))
    )
    linked.select(_header().alias("header"), "digest").write.parquet(f"{path}/records", compression="zstd")


def read_payloads(spark: SparkSession, path: str) -> DataFrame:
    """``digest, payload, size`` of an archive; a payload that does not match its digest is an error."""
    stored = spark.read.parquet(f"{path}/payloads")
    sound = F.when(F.sha2("payload", 256) == F.col("digest"), F.octet_length("payload").cast("long"))
    damaged = F.raise_error(F.concat(F.lit("damaged payload: "), F.col("digest"))).cast("long")
    return stored.withColumn("size", F.coalesce(sound, damaged))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """One row per record, joined from headers and payloads.

    ``record_id, record_type, refers_to, digest`` are read from the header.  ``payload`` is the
    full payload, for revisits too, and ``size`` its length in bytes.
    """
    field = lambda name, value: F.regexp_extract("header", rf"\r\n{name}: {value}\r\n", 1)
    records = spark.read.parquet(f"{path}/records").select(
        "header",
        field("WARC-Record-ID", "<urn:record:([^>]*)>").alias("record_id"),
        field("WARC-Type", "([a-z]+)").alias("record_type"),
        F.nullif(field("WARC-Refers-To", "<urn:record:([^>]*)>"), F.lit("")).alias("refers_to"),
        field("WARC-Payload-Digest", "sha256:([0-9a-f]{64})").alias("digest"),
    )
    return records.join(read_payloads(spark, path), "digest")


def export_warc(spark: SparkSession, path: str, output: str) -> None:
    """Write an archive's records as WARC files to the new folder ``output``."""
    body = F.when(F.col("record_type") == "revisit", F.lit("")).otherwise(F.col("payload"))
    # Each record ends with two line ends, which the text writer puts after every row.
    read_archive(spark, path).select(F.concat("header", body)).write.text(output, lineSep="\r\n\r\n")
