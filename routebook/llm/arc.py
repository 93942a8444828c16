"""Convert ARC archives, the format before WARC, into WARC files and read those back.

An ARC file opens with a version block and holds, for each capture, one header
line whose fields depend on the version, then as many bytes as it declares. WARC
asks for more than ARC has: record ids, types, dates in ISO form and digests.
They are derived from the capture, so converting again gives the same records.
A payload is stored once; later captures of it become revisit records.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routebook.session import scratch_path

# Fields of the header line before each record, by the version in the file's first block.
FIELDS = {
    "1": ("url", "ip", "date", "mime", "length"),
    "2": ("url", "ip", "date", "mime", "status", "checksum", "location", "offset", "filename", "length"),
}
CAPTURE = ("record_id string, number long, kind string, url string, ip string, captured string, mime string, "
           "head binary, payload binary, payload_bytes long, digest string, truncated boolean")
NUMBER = "x-page-id"


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def iso_date(stamp: str) -> str:
    """ARC's yyyyMMddhhmmss as WARC's date; missing digits are those of the earliest moment."""
    s = stamp + "00000101000000"[len(stamp):]
    return f"{s[:4]}-{s[4:6]}-{s[6:8]}T{s[8:10]}:{s[10:12]}:{s[12:14]}Z"


def header(head: bytes, name: str) -> str | None:
    """Value of an HTTP header, if there is one."""
    for line in head.split(b"\n"):
        key, _, value = line.partition(b":")
        if key.strip().lower() == name.encode():
            return value.strip().decode("latin-1")
    return None


def parse_arc(name: str, content: bytes) -> Iterator[dict]:
    """Captures of one ARC file.

    Lines that aren't header lines of the file's version are skipped. A record
    that ends before its declared length is kept and marked as truncated.
    """
    at, version = 0, "1"
    while at < len(content):
        end = content.find(b"\n", at)
        end = len(content) if end < 0 else end
        line, place, at = content[at:end].decode("utf-8", "replace").rstrip("\r"), at, end + 1
        fields = FIELDS["1"] if line.startswith("filedesc:") else FIELDS[version]
        # URLs of that time may hold spaces; the other fields can't.
        values = dict(zip(fields, line.rsplit(" ", len(fields) - 1)))
        if len(values) < len(fields) or not values["length"].isdigit() or not values["date"].isdigit():
            continue
        size = int(values["length"])
        body = content[at:at + size]
        at += size
        kind, head, payload = "resource", b"", body
        if line.startswith("filedesc:"):
            kind, version = "warcinfo", body[:1].decode() if body[:1].decode("latin-1") in FIELDS else "1"
        elif body.startswith(b"HTTP/"):
            kind = "response"
            breaks = [(i, len(b)) for b in (b"\r\n\r\n", b"\n\n") if (i := body.find(b)) >= 0]
            cut = sum(min(breaks)) if breaks else len(body)
            head, payload = body[:cut], body[cut:]
        number = header(head, NUMBER) or ""
        yield {"record_id": f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{name}#{place}')}",
               "number": int(number) if number.lstrip("-").isdigit() else None, "kind": kind, "url": values["url"],
               "ip": values["ip"], "captured": iso_date(values["date"]), "mime": values["mime"], "head": head,
               "payload": payload, "payload_bytes": len(payload), "digest": digest(payload), "truncated": len(body) < size}


def read_arc(archives: DataFrame) -> DataFrame:
    """Captures in ARC files given as (name, content) rows. Null or empty files have none."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, content in zip(batch["name"], batch["content"]):
                rows = list(parse_arc(name, bytes(content or b"")))
                if rows:
                    # Missing numbers would turn the others into floats.
                    yield pd.DataFrame(rows).astype({"number": "Int64"})

    return archives.select("name", "content").mapInPandas(run, CAPTURE)


def find_revisits(captures: DataFrame) -> DataFrame:
    """Add ``original`` to captures whose payload an earlier one has: the number, id, URL and date of the first.

    The first is that with the smallest number, then the smallest id. Payload
    digests are summed up before they are joined, so one payload may fill any
    share of the captures.
    """
    seen = captures.filter("kind = 'response'").select("digest", F.struct(
        F.col("number").isNull().alias("unnumbered"), "number", "record_id", "url", "captured").alias("original"))
    firsts = seen.groupBy("digest").agg(F.min("original").alias("original"), F.count("*").alias("n")).filter("n > 1").drop("n")
    joined = captures.join(firsts, "digest", "left")
    return joined.withColumn("original", F.when(
        (F.col("kind") == "response") & (F.col("original.record_id") != F.col("record_id")), F.col("original")))


def write_warc(captures: DataFrame, folder: str) -> None:
    """Write captures, with ``original`` from find_revisits, as gzipped WARC files.

    Revisits keep their HTTP header and name the record that has the payload.
    """
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    given = lambda name, value: F.coalesce(line(name, value), F.lit(""))
    first = F.col("original")
    body = F.when(first.isNull(), F.concat("head", "payload")).otherwise(F.col("head"))
    # Each record ends in two line ends; Spark's text writer adds the second.
    record = F.concat(F.concat(
        F.lit("WARC/1.0\r\n"), line("WARC-Type", F.when(first.isNull(), F.col("kind")).otherwise("revisit")),
        line("WARC-Record-ID", F.concat(F.lit("<"), "record_id", F.lit(">"))), line("WARC-Date", F.col("captured")),
        line("WARC-Target-URI", F.col("url")), line("WARC-IP-Address", F.col("ip")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        given("WARC-Refers-To", F.concat(F.lit("<"), first["record_id"], F.lit(">"))),
        given("WARC-Refers-To-Target-URI", first["url"]), given("WARC-Refers-To-Date", first["captured"]),
        F.when(first.isNotNull(), line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"))).otherwise(""),
        F.when(F.col("truncated"), line("WARC-Truncated", F.lit("unspecified"))).otherwise(""),
        given("X-Number", F.col("number").cast("string")), given("X-Refers-To-Number", first["number"].cast("string")),
        line("X-Payload-Length", F.col("payload_bytes").cast("string")),
        line("Content-Type", F.when(F.col("kind") == "response", "application/http; msgtype=response").otherwise(F.col("mime"))),
        line("Content-Length", F.octet_length(body).cast("string")), F.lit("\r\n")).cast("binary"), body, F.lit("\r\n").cast("binary"))
    captures.select(record.cast("string").alias("value")).write.option("lineSep", "\r\n").option("compression", "gzip").text(folder)


def parse_warc(file: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """(header fields in lower case, content) of each record of an open WARC file."""
    while line := file.readline():
        if not line.startswith(b"WARC/"):
            continue
        fields = {}
        while (line := file.readline()) not in (b"\r\n", b"\n", b""):
            key, _, value = line.decode("utf-8", "replace").partition(":")
            fields[key.strip().lower()] = value.strip()
        yield fields, file.read(int(fields["content-length"]))


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Records of gzipped WARC files: header fields and, unless a revisit leaves it out, the payload."""
    schema = "record_type string, number long, refers_to long, payload_bytes long, payload_digest string, fields map<string, string>, payload binary"

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        whole = lambda x: int(x) if x is not None else None
        for batch in batches:
            for content in batch["content"]:
                rows, held = [], 0
                for fields, body in parse_warc(gzip.open(io.BytesIO(content))):
                    kind, own = fields["warc-type"], None
                    if kind != "revisit":
                        own = body.split(b"\r\n\r\n", 1)[-1] if kind == "response" and b"\r\n\r\n" in body else body
                    rows.append((kind, whole(fields.get("x-number")), whole(fields.get("x-refers-to-number")),
                                 int(fields["x-payload-length"]) if own is None else len(own),
                                 fields["warc-payload-digest"].removeprefix("sha1:") if own is None else digest(own), fields, own))
                    held += len(body)
                    if held > 8_000_000:
                        yield _records(rows)
                        rows, held = [], 0
                if rows:
                    yield _records(rows)

    return spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.gz").load(folder).select("content").mapInPandas(run, schema)


def _records(rows: list[tuple]) -> pd.DataFrame:
    names = ["record_type", "number", "refers_to", "payload_bytes", "payload_digest", "fields", "payload"]
    return pd.DataFrame(rows, columns=names).astype({"number": "Int64", "refers_to": "Int64"})


def convert_archives(archives: DataFrame) -> DataFrame:
    """Convert ARC files given as (name, content) rows, write the WARC files to the shared folder and list their pages."""
    spark = archives.sparkSession
    folder = scratch_path(spark, "warc")
    write_warc(find_revisits(read_arc(archives)), folder)
    return read_warc(spark, folder).filter("record_type IN ('response', 'revisit')").select(
        F.col("number").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")
