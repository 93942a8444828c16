"""A bounded, balanced sample of labelled documents to fit a classifier on."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(modulus: int, rest: int) -> Column:
    """Whether a document is kept from training: by the checksum of its id. False without an id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % modulus == rest, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, usable: Column, per_class: int) -> pd.DataFrame:
    """Up to ``per_class`` documents of each label as (text, label, weight).

    ``usable`` picks the rows of ``labels`` that may be learnt from. Rows are
    chosen by a hash of doc_id, so the same tables give the same sample. Rows
    without a document, a label or an id, and documents labelled both ways,
    are left out. ``weight`` restores the share that each label has among all
    usable rows.
    """
    known = (labels.filter(usable & F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
             .groupBy("doc_id").agg(F.min(label).alias("label"), F.max(label).alias("most"))
             .filter("label = most").select("doc_id", "label"))
    totals = {row["label"]: row["count"] for row in known.groupBy("label").count().collect()}
    picked = None
    for value in totals:
        part = known.filter(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
        picked = part if picked is None else picked.unionByName(part)
    if picked is None:
        return pd.DataFrame({"text": [], "label": [], "weight": []})
    # At most 2 * per_class pairs of numbers: small enough to send to every task, whatever the tables' size.
    sample = (docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
              .select("doc_id", F.coalesce("text", F.lit("")).alias("text"), "label").toPandas()
              .drop_duplicates("doc_id").sort_values("doc_id", ignore_index=True))
    taken = sample["label"].value_counts()
    sample["weight"] = sample["label"].map({k: totals[k] / sum(totals.values()) * len(sample) / taken[k] for k in taken.index})
    return sample[["text", "label", "weight"]]
