"""Typed reads of the snapshot tables.

Every table is read with its declared schema: present columns are cast to the
declared type, absent ones get their declared default (or NULL), so extracts
written before a column existed still load. Reads stay lazy, so Catalyst
prunes columns and pushes filters into the Parquet scan of each query.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from routebook.schemas import COLUMN_DEFAULTS, SNAPSHOT_TABLES, TABLE_DDL

_SCHEMA_CACHE: dict[str, T.StructType] = {}


def declared_schema(name: str) -> T.StructType:
    """The declared StructType of a table."""
    if name not in _SCHEMA_CACHE:
        _SCHEMA_CACHE[name] = T.StructType.fromDDL(TABLE_DDL[name])
    return _SCHEMA_CACHE[name]


def _default_column(value: object, dtype: T.DataType):
    if value is None:
        return F.lit(None).cast(dtype)
    if isinstance(value, list):
        return F.array().cast(dtype)
    return F.lit(value).cast(dtype)


def conform(df: DataFrame, name: str) -> DataFrame:
    """Cast a DataFrame to a table's declared schema, filling absent columns."""
    present = set(df.columns)
    defaults = COLUMN_DEFAULTS.get(name, {})
    cols = []
    for field in declared_schema(name).fields:
        if field.name in present:
            col = F.col(field.name)
            if df.schema[field.name].dataType != field.dataType:
                col = col.cast(field.dataType)
        else:
            col = _default_column(defaults.get(field.name), field.dataType)
        cols.append(col.alias(field.name))
    return df.select(*cols)


def scan_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read table ``name`` from ``source`` (a folder of ``<name>.parquet``)."""
    path = os.path.join(source, f"{name}.parquet")
    return conform(spark.read.parquet(path), name)


class Snapshot:
    """Lazy, typed access to the tables of one snapshot folder."""

    def __init__(self, spark: SparkSession, source: str):
        self.spark = spark
        self.source = source
        self._frames: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = scan_table(self.spark, self.source, name)
        return self._frames[name]

    def override(self, name: str, df: DataFrame) -> "Snapshot":
        """Return a snapshot that reads ``name`` from ``df`` instead of storage."""
        other = Snapshot(self.spark, self.source)
        other._frames = dict(self._frames)
        other._frames[name] = conform(df, name)
        return other


def from_frames(spark: SparkSession, frames: dict[str, DataFrame]) -> Snapshot:
    """A snapshot over in-memory DataFrames (each conformed to its schema)."""
    snap = Snapshot(spark, "")
    for name, df in frames.items():
        snap._frames[name] = conform(df, name)
    return snap


def scan_domain_tables(spark: SparkSession, source: str) -> DataFrame:
    """Typed read of every snapshot table: one row per table with its row count.

    Each table is read through its declared schema; the result lists, per
    table, the declared column count, how many columns the stored file lacks
    (filled with their defaults), the number of rows read and how many of their
    values are not NULL, for which every column is read in its declared type.
    """
    rows = []
    for name in SNAPSHOT_TABLES:
        path = os.path.join(source, f"{name}.parquet")
        stored = set(spark.read.parquet(path).columns)
        declared = declared_schema(name)
        missing = [f.name for f in declared.fields if f.name not in stored]
        df = scan_table(spark, source, name)
        filled = reduce(lambda a, b: a + b, [F.count(c) for c in df.columns])
        rows.append(df.agg(F.count(F.lit(1)).alias("row_count"), filled.alias("filled_values"))
                    .select(F.lit(name).alias("table_name"),
                            F.lit(len(declared.fields)).alias("declared_columns"),
                            F.lit(len(missing)).alias("defaulted_columns"),
                            "row_count", "filled_values"))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out
