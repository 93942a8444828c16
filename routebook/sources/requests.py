"""The raw API request log: de-duplication, body decoding and typed access.

``parse_field_requests`` turns the log into one row per request with its body
decoded into ``fields`` (top-level scalars as text) and ``items`` (document
lines), quarantining bodies that do not decode. Later jobs read payload
values through the accessors below, which apply the log's reading rules:
a number is a JSON number, or a text of optional sign, digits and optional
fraction after trimming; anything else (``NaN``, ``12abc``, ``1e5`` as text)
counts as absent.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from routebook.functions.body import decode_bodies
from routebook.sources.tables import conform, scan_table

PARSED_COLUMNS = ("request_id", "ts", "logged_at", "user_id", "kind", "valid", "fields", "items")

PARSED_SCHEMA = ("request_id bigint, ts timestamp_ntz, logged_at timestamp_ntz, user_id bigint, kind string, "
                 "valid boolean, fields map<string,string>, items array<map<string,string>>")

# A number written as text: optional sign, digits, optional fraction.
NUMBER_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?$"
NUMBER = "decimal(38,9)"


def decode_log(raw: DataFrame) -> DataFrame:
    """Decode every log row (no de-duplication). Keeps ``numbers`` and
    ``item_numbers`` (keys holding JSON numbers) for the typed accessors."""
    d = decode_bodies(F.col("content_type"), F.col("payload"), F.col("kind"))
    decoded = raw.select("request_id", "ts", "logged_at", "user_id", "kind", "content_type", "payload",
                         d.alias("d"))
    return decoded.select(
        "request_id", "ts", "logged_at", "user_id", "kind", "content_type", "payload",
        F.col("d.valid").alias("valid"),
        F.map_from_entries("d.fields").alias("fields"),
        F.transform("d.items", lambda e: F.map_from_entries(e)).alias("items"),
        F.col("d.numbers").alias("numbers"),
        F.col("d.item_numbers").alias("item_numbers"))


def parse_requests(raw: DataFrame) -> DataFrame:
    """One decoded row per distinct request_id (repeated log rows are copies).

    De-duplication happens before decoding, so each body is decoded once.
    """
    return decode_log(conform(raw, "field_requests").dropDuplicates(["request_id"]))


def parse_kinds(raw: DataFrame, kinds) -> DataFrame:
    """Parsed requests of the given kinds only; the kind filter is applied
    before decoding, so it reaches the Parquet scan and only those bodies
    are decoded."""
    return parse_requests(raw.filter(F.col("kind").isin(*kinds)))


def parse_field_requests(spark: SparkSession, source: str) -> DataFrame:
    """Parsed request log of a snapshot folder, in the published column set."""
    return parse_requests(scan_table(spark, source, "field_requests")).select(*PARSED_COLUMNS)


def write_parsed_requests(parsed: DataFrame, out_dir: str) -> dict[str, str]:
    """Write decodable requests partitioned by kind, and a quarantine of the
    undecodable ones with their raw row, into a new folder ``out_dir``.
    Returns the two paths."""
    good = os.path.join(out_dir, "requests")
    bad = os.path.join(out_dir, "quarantine")
    (parsed.filter(F.col("valid")).select(*PARSED_COLUMNS, "numbers", "item_numbers")
     .write.partitionBy("kind").parquet(good))
    (parsed.filter(~F.col("valid"))
     .select("request_id", "ts", "logged_at", "user_id", "kind", "content_type", "payload")
     .write.parquet(bad))
    return {"requests": good, "quarantine": bad}


def stage_by_kind(parsed: DataFrame, out_dir: str) -> DataFrame:
    """Write a decoded log (all columns) into a new folder partitioned by
    kind and read it back, so each job's kind filter prunes to its own
    partitions instead of scanning the whole log."""
    columns = parsed.select("request_id", "ts", "logged_at", "user_id", "kind", "content_type", "payload", "valid",
                            "fields", "items", "numbers", "item_numbers")
    columns.write.partitionBy("kind").parquet(out_dir)
    # An empty log writes no files to read a schema from.
    return parsed.sparkSession.read.schema(columns.schema).parquet(out_dir)


def read_parsed_requests(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Read back a written parse: valid requests plus quarantined ones (valid false)."""
    good = spark.read.schema(PARSED_SCHEMA).parquet(paths["requests"]).select(*PARSED_COLUMNS)
    bad = spark.read.schema(PARSED_SCHEMA).parquet(paths["quarantine"]).select(
        "request_id", "ts", "logged_at", "user_id", "kind", F.lit(False).alias("valid"),
        F.create_map().cast("map<string,string>").alias("fields"),
        F.array().cast("array<map<string,string>>").alias("items"))
    return good.unionByName(bad)


def of_kind(parsed: DataFrame, *kinds: str) -> DataFrame:
    return parsed.filter(F.col("kind").isin(*kinds))


# --- typed accessors ---------------------------------------------------------

def text(key: str, fields: str = "fields") -> Column:
    """The field's text, NULL when absent."""
    return F.col(fields)[key]


def number(key: str, fields: str = "fields", numbers: str = "numbers") -> Column:
    """The field as a decimal when readable, else NULL."""
    raw = F.col(fields)[key]
    is_json_number = F.array_contains(F.col(numbers), F.lit(key))
    as_text = F.when(F.btrim(raw).rlike(NUMBER_TEXT), F.btrim(raw).try_cast(NUMBER))
    as_json = F.coalesce(raw.try_cast(NUMBER), raw.try_cast("double").try_cast(NUMBER))
    return F.when(is_json_number, as_json).otherwise(as_text)


def integer(key: str, fields: str = "fields", numbers: str = "numbers") -> Column:
    """The field as a whole number (bigint) when readable and integral, else NULL."""
    n = number(key, fields, numbers)
    return F.when(n == F.floor(n), n.try_cast("bigint"))


def item_number(element: Column, element_numbers: Column, key: str) -> Column:
    """Readable number of one document line (a map) given its JSON-number keys."""
    raw = element[key]
    as_text = F.when(F.btrim(raw).rlike(NUMBER_TEXT), F.btrim(raw).try_cast(NUMBER))
    as_json = F.coalesce(raw.try_cast(NUMBER), raw.try_cast("double").try_cast(NUMBER))
    return F.when(F.array_contains(element_numbers, F.lit(key)), as_json).otherwise(as_text)


def item_integer(element: Column, element_numbers: Column, key: str) -> Column:
    n = item_number(element, element_numbers, key)
    return F.when(n == F.floor(n), n.try_cast("bigint"))


def flag(key: str, fields: str = "fields") -> Column:
    """True when the field reads as 1, true, on or yes (any case)."""
    return F.coalesce(F.lower(F.btrim(F.col(fields)[key])).isin("1", "true", "on", "yes"), F.lit(False))


def strict_date(value: Column) -> Column:
    """A real calendar date written yyyy-MM-dd, else NULL."""
    return F.when(value.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(value, "yyyy-MM-dd"))


def document_lines(parsed: DataFrame) -> DataFrame:
    """One row per item of each request: request_id, line_no (1-based), line, line_numbers."""
    zipped = F.arrays_zip(F.col("items").alias("line"), F.col("item_numbers").alias("line_numbers"))
    return (parsed.select("request_id", F.posexplode(zipped).alias("pos", "z"))
            .select("request_id", (F.col("pos") + 1).alias("line_no"),
                    F.col("z.line").alias("line"), F.col("z.line_numbers").alias("line_numbers")))
