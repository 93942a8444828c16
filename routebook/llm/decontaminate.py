"""Find documents that hold passages of a benchmark, by multi-pattern search over words.

Every benchmark item gives its windows of consecutive words. The search looks
at two words of a document at a time. A shift table says how far the next
window can end at the earliest, so most words are never looked at; where a
window may end, those with the same two words at that place are compared word
by word. Short items have shorter windows and are searched for apart, since the
shortest window limits the shifts.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routebook.llm.common import per_text, staged, table

# Letters and digits of ASCII and every other character make words; in UTF-8 the same class holds for bytes.
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
WINDOW = 13
LEAST_SHARE = 20
BLOCK_CHARS = 2_000_000


def words_of(text: str | None) -> list[bytes]:
    """Words with A to Z in lower case; none for null."""
    return WORD.findall((text or "").encode("utf-8", "replace").lower())


class Search:
    """Windows of about one length, with their shift table."""

    def __init__(self, windows: dict[tuple[bytes, ...], set[str]]):
        self.items = windows
        self.least = min(map(len, windows))
        self.width = min(2, self.least)
        self.far = self.least - self.width + 1
        self.shift: dict[tuple[bytes, ...], int] = {}
        self.ends: dict[tuple[bytes, ...], list[tuple[bytes, ...]]] = {}
        for window in windows:
            for end in range(self.width, self.least + 1):
                block = window[end - self.width:end]
                self.shift[block] = min(self.shift.get(block, self.far), self.least - end)
            self.ends.setdefault(window[self.least - self.width:self.least], []).append(window)

    def find(self, words: list[bytes]) -> Iterable[tuple[int, tuple[bytes, ...]]]:
        """Every place where a window occurs, with the window."""
        least, width, far, shift = self.least, self.width, self.far, self.shift
        end = least
        while end <= len(words):
            block = tuple(words[end - width:end])
            step = shift.get(block, far)
            if step:
                end += step
                continue
            start = end - least
            for window in self.ends[block]:
                if tuple(words[start:start + len(window)]) == window:
                    yield start, window
            end += 1


def searches(items: Iterable[tuple[str | None, str | None]], window: int = WINDOW) -> list[Search]:
    """Search tables for (item id, text) pairs. An item with fewer words than ``window`` is one window; one without words has none."""
    groups: dict[int, dict[tuple[bytes, ...], set[str]]] = {}
    for item, text in items:
        words = words_of(text)
        for start in range(max(len(words) - window, 0) + 1 if words else 0):
            part = tuple(words[start:start + window])
            size = window if len(part) == window else 1 << (len(part).bit_length() - 1)
            groups.setdefault(size, {}).setdefault(part, set()).update([item] if item is not None else [])
    return [Search(group) for group in groups.values()]


def _hits(tables: list[Search], text: str) -> tuple[int, list[dict], list[str]]:
    """Number of words, runs of words inside windows, and items found."""
    words = words_of(text)
    found, items = [], set()
    for search in tables:
        for start, window in search.find(words):
            found.append((start, start + len(window)))
            items |= search.items[window]
    runs: list[dict] = []
    for start, end in sorted(found):
        if runs and start <= runs[-1]["end"]:
            runs[-1]["end"] = max(runs[-1]["end"], end)
        else:
            runs.append({"start": start, "end": end})
    return len(words), runs, sorted(items)


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Add ``hits`` to every document: n_words, runs (start and end of words in benchmark windows) and items (ids as text).

    Null texts have no words. Equal items count under each of their ids; items
    without an id mark words but aren't named. Search tables are sent to every
    task, so a benchmark of more than ``block_chars`` characters is searched
    for in several passes, each over all documents.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), "text").filter("text IS NOT NULL").distinct()
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = -(-total // block_chars) or 1
    schema = "n_words long, runs array<struct<start: int, end: int>>, items array<string>"
    for k in range(passes):
        rows = items.filter(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == k).collect()
        sent = spark.sparkContext.broadcast(searches(map(tuple, rows)))

        def begin(sent=sent) -> Callable[[list[str]], pd.DataFrame]:
            return lambda texts: pd.DataFrame([_hits(sent.value, t) for t in texts], columns=["n_words", "runs", "items"])

        hits = per_text(schema, begin)("text")
        if k == 0:
            docs = docs.withColumn("hits", hits)
        else:
            docs = docs.withColumn("more", hits).withColumn("hits", F.struct(
                F.col("hits.n_words").alias("n_words"), F.concat("hits.runs", "more.runs").alias("runs"),
                F.array_union("hits.items", "more.items").alias("items"))).drop("more")
        if passes > 1:
            docs = staged(docs, "benchmark-hits")
    return docs


# Runs from several passes can overlap, so words are counted one by one.
N_HIT = "CAST(size(array_distinct(flatten(transform(hits.runs, r -> sequence(r.start, r.end - 1))))) AS LONG)"


def contaminated(least_share: int = LEAST_SHARE) -> str:
    """Condition on ``hits``: at least one word in ``least_share`` lies in a benchmark window."""
    return f"{N_HIT} > 0 AND {least_share} * {N_HIT} >= hits.n_words"


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words and benchmark items found in every document, and whether they make it unfit for training."""
    docs = benchmark_hits(table(spark, folder, "documents").select("doc_id", "text"), table(spark, folder, "benchmark"))
    return docs.select(
        "doc_id", "hits.n_words", F.expr(N_HIT).alias("n_hit"), F.size("hits.items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", F.array_sort("hits.items")), 256).alias("items_sha256"),
        F.expr(contaminated()).alias("contaminated"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that aren't contaminated, with their columns as they were."""
    whole = docs.select(F.struct("*").alias("row"), "text")
    return benchmark_hits(whole, benchmark).filter(f"NOT ({contaminated()})").select("row.*")
