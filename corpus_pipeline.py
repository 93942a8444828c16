"""Prepare a corpus for training a language model, stage by stage.

Each stage reads what the last one wrote and works on all of it. The first four
drop documents or parts of them and keep the columns of ``documents``; the last
adds token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from routebook.llm.bpe import default_vocabulary, encode_documents
from routebook.llm.common import staged, table
from routebook.llm.decontaminate import drop_contaminated
from routebook.llm.lines import deduplicate_lines
from routebook.llm.similar import drop_similar
from routebook.llm.toxicity import drop_toxic, toxicity_model


def toxicity(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop toxic documents; the model learns from the folder's labelled documents."""
    return drop_toxic(docs, toxicity_model(table(spark, folder, "documents"), table(spark, folder, "labels")))


def line_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Delete runs of lines that an earlier document has."""
    return deduplicate_lines(docs)


def ngram_join(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_similar(docs)


def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return drop_contaminated(docs, table(spark, folder, "benchmark"))


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add the token ids of every text."""
    return encode_documents(docs, default_vocabulary())


STAGES = [
    ("toxicity", toxicity),
    ("line dedup", line_dedup),
    ("n-gram join", ngram_join),
    ("decontamination", decontamination),
    ("token encoding", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents, each written to the shared folder before the next."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
