"""A content-addressed archive of web captures in WARC form.

The archive is two Parquet tables. ``payloads`` holds the bytes of each distinct payload
once, under its SHA-256 digest. ``headers`` holds the exact WARC header of every record
and the digest of what it captured. Joining the two gives back the original records. A
capture whose payload was stored before is a ``revisit`` record that refers to the first
one, the ``response``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.llm.common import stored, table
from fundlens.session import work_path

MIN_REVISIT_BYTES = 0  # smaller payloads are written anew each time
RECORD_DATE = "1970-01-01T00:00:00Z"  # for captures that carry no date
CRLF = "\r\n"


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 digest of a payload in upper-case base 32, as WARC headers write it."""
    digest = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(digest, start, 5), 16, 32), 4, "0")
              for start in range(1, 41, 5)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV",
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def record_name(record_id: Column) -> Column:
    """The ``WARC-Record-ID`` of a capture."""
    return F.concat(F.lit("<urn:capture:"), record_id.cast("string"), F.lit(">"))


def write_archive(captures: DataFrame, path: str,
                  min_revisit_bytes: int = MIN_REVISIT_BYTES) -> None:
    """Write ``captures`` (``record_id, url, payload``, the payload as bytes) to the new
    folder ``path``.

    Of captures with equal payloads of at least ``min_revisit_bytes``, the one with the
    smallest id is the response. A null payload is an empty one; a null URL leaves the
    header line out; line breaks in a URL are percent-encoded. Repeated rows give one
    record each, and a capture without an id is a response. Copies are found by digest;
    the bytes move once, and copies within a task are merged before that.
    """
    payload = F.coalesce("payload", F.lit(b""))
    digests = captures.select(
        "record_id", F.regexp_replace(F.regexp_replace("url", "\r", "%0D"), "\n", "%0A")
        .alias("url"), F.unhex(F.sha2(payload, 256)).alias("address"),
        F.octet_length(payload).cast("long").alias("payload_bytes"),
        base32_sha1(payload).alias("payload_digest"))
    # Stored, so that the captures of one payload can be split over tasks in the join.
    firsts = stored(digests.groupBy("address").agg(F.min("record_id").alias("first_id")))
    records = digests.join(firsts, "address").withColumn("record_type", F.when(
        (F.col("payload_bytes") >= min_revisit_bytes)
        & (F.col("record_id") > F.col("first_id")), "revisit").otherwise("response"))
    revisit = F.col("record_type") == "revisit"
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit(CRLF))
    header = F.concat(
        F.lit("WARC/1.1" + CRLF), line("WARC-Type", F.col("record_type")),
        line("WARC-Record-ID", record_name(F.col("record_id"))),
        line("WARC-Date", F.lit(RECORD_DATE)),
        F.coalesce(line("WARC-Target-URI", F.col("url")), F.lit("")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        F.when(revisit, F.concat(
            line("WARC-Profile", F.lit(
                "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
            line("WARC-Refers-To", record_name(F.col("first_id"))))).otherwise(""),
        line("Content-Length", F.when(revisit, 0).otherwise(F.col("payload_bytes")).cast("string")),
        F.lit(CRLF))
    records.select("record_id", header.cast("binary").alias("header"), "address").write.option(
        "compression", "zstd").parquet(f"{path}/headers")

    captures.select(F.unhex(F.sha2(payload, 256)).alias("address"), payload.alias("payload")) \
        .dropDuplicates(["address"]).write.option("compression", "zstd") \
        .parquet(f"{path}/payloads")


def header_field(header: Column, name: str) -> Column:
    """The value of a field of a WARC header; null if it is absent."""
    value = F.regexp_extract(header.cast("string"), f"\r\n{name}: ([^\r]*)\r\n", 1)
    return F.when(value != "", value)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Records of an archive, rebuilt by joining headers with payloads.

    ``header`` and ``payload`` are the exact bytes; ``record`` is the record as it stands
    in a WARC file, where a revisit has an empty block. ``payload_bytes`` and
    ``payload_digest`` are measured anew on the stored bytes. A payload that doesn't match
    its address raises an error.
    """
    headers = spark.read.parquet(f"{path}/headers")
    payloads = spark.read.parquet(f"{path}/payloads").select(
        "address", "payload", F.octet_length("payload").cast("long").alias("payload_bytes"),
        base32_sha1(F.col("payload")).alias("payload_digest"),
        (F.unhex(F.sha2("payload", 256)) == F.col("address")).alias("sound"))
    kind = header_field(F.col("header"), "WARC-Type")
    damaged = F.raise_error(F.lit("a stored payload does not match its digest"))
    return headers.join(payloads, "address", "left").select(
        "record_id", "header", "payload", "payload_bytes",
        F.when(F.col("sound"), F.col("payload_digest")).otherwise(damaged).alias("payload_digest"),
        kind.alias("record_type"),
        header_field(F.col("header"), "WARC-Refers-To").alias("refers_to"),
        F.concat("header", F.when(kind == "revisit", F.lit(b"")).otherwise(F.col("payload")),
                 F.lit((CRLF * 2).encode())).alias("record"))


def page_archive(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Archive every page and read the archive back: ``page_id, payload_bytes,
    payload_digest, record_type, refers_to``. Without ``path`` the archive goes to the
    shared checkpoint folder."""
    path = path or work_path(spark, "warc", uuid.uuid4().hex)
    pages = table(spark, data_dir, "pages")
    write_archive(pages.select(F.col("page_id").alias("record_id"), "url",
                               F.col("html").cast("binary").alias("payload")), path)
    return read_archive(spark, path).select(
        F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.regexp_extract("refers_to", "^<urn:capture:(.*)>$", 1).try_cast("long")
        .alias("refers_to"))
