"""Delete passages of WINDOW words that an earlier document has, found by Rabin-Karp hashes of every window.

A hash of words follows from running sums, so each window costs the same
however long it is. Windows are dealt to buckets by the lowest hash among the
shorter word groups inside them. Neighbouring windows mostly share that group,
so they travel together and their place is sent once for the run. Each bucket
finds the smallest document for each window; the windows of later documents
merge into the longest runs of words to delete.

A task first settles its own windows, so a passage that fills much of the corpus
reaches its bucket once from each task and not once from each copy. Two
different windows are confused only if they agree on a 64-bit hash and a bucket.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routebook.llm.common import compressed, numbers, packed, table, text_pieces, unpacked

WINDOW = 13
GROUP = 6
# Windows that a task holds before it deals them, and text behind each bucket.
HELD = 500_000
BUCKET_BYTES = 4 << 20
BLANK = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_BYTES = np.random.default_rng(12).integers(1, 2**64, 256, dtype=np.uint64)
_BASES = 0x9E3779B97F4A7C13, 0xD1342543DE82EF93


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    both = base, pow(base, -1, 2**64)
    return tuple(np.cumprod(np.append(np.uint64(1), np.full(size, b, np.uint64))) for b in both)


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """Polynomial hash of values[start:end] for every range."""
    up, down = _powers(base, 1 << len(values).bit_length())
    total = np.append(np.uint64(0), np.cumsum(values * up[:len(values)]))
    value = (total[ends] - total[starts]) * down[starts]
    value = (value ^ (value >> np.uint64(32))) * np.uint64(0xFF51AFD7ED558CCD)
    return value ^ (value >> np.uint64(29))


def word_places(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word of texts that lie end to end, and the text that it belongs to."""
    inside = ~BLANK[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = ends[(ends > 0) & (ends < len(data))]
    opens[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    start = np.flatnonzero(opens)
    return start, np.flatnonzero(closes) + 1, np.searchsorted(ends, start, "right")


def windows(data: np.ndarray, ends: np.ndarray, size: int) -> tuple[np.ndarray, ...]:
    """Every window of ``size`` words: its hash, the lowest hash of a group in it, its text, and its place in that text."""
    start, end, owner = word_places(data, ends)
    count = len(start) - size + 1
    if count < 1:
        return (np.empty(0, np.uint64),) * 2 + (np.empty(0, np.int64),) * 2
    words = range_hashes(_BYTES[data], start, end, _BASES[0])
    at = np.arange(len(words))
    group = min(GROUP, size)
    low = range_hashes(words, at[:len(at) - group + 1], at[group - 1:] + 1, _BASES[1])
    width, n = size - group + 1, 1
    while 2 * n <= width:
        low = np.minimum(low[:-n], low[n:])
        n *= 2
    low = np.minimum(low[:count], low[width - n:width - n + count])
    whole = range_hashes(words, at[:count], at[size - 1:] + 1, _BASES[1])
    one = np.flatnonzero(owner[:count] == owner[size - 1:])
    first = np.searchsorted(owner, owner[one])
    return whole[one], low[one], owner[one], one - first


def later_copies(value: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Which windows also occur in a smaller document."""
    order = np.argsort(value)
    ahead = value[order]
    same = ahead[1:] == ahead[:-1]
    own = order[np.append(same, False) | np.append(False, same)]
    later = np.zeros(len(value), bool)
    if len(own):
        own = own[np.lexsort((doc[own], value[own]))]
        opens = np.append(True, value[own[1:]] != value[own[:-1]])
        later[own] = doc[own] > doc[own][opens][np.cumsum(opens) - 1]
    return later


def _runs(*follow: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of consecutive places open that agree on all columns of ``follow``, and their lengths."""
    opens = np.append(True, place[1:] != place[:-1] + 1)
    for column in follow:
        opens[1:] |= column[1:] != column[:-1]
    first = np.flatnonzero(opens)
    return first, np.diff(np.append(first, len(place)))


def _dealt(parts: list[tuple[np.ndarray, ...]], buckets: int) -> pd.DataFrame:
    """One row for each bucket with the hashes of a task's windows and the runs they form; the first also has what the task settled."""
    value, low, doc, place = (np.concatenate(x) for x in zip(*parts))
    later = later_copies(value, doc)
    first, sizes = _runs(doc[later], place=place[later]) if later.any() else (np.empty(0, int),) * 2
    settled = packed(doc[later][first], place[later][first], sizes)
    value, low, doc, place = (x[~later] for x in (value, low, doc, place))
    home = ((low >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
    first, sizes = _runs(home, doc, place=place)
    order = np.argsort(home[first], kind="stable")
    first, sizes = first[order], sizes[order]
    value, run_home = value[numbers(first, sizes)], home[first]
    edges = np.flatnonzero(np.diff(run_home, prepend=-1))
    ends = np.append(edges[1:], len(first))
    last = np.append(0, np.cumsum(sizes))
    rows = [(int(run_home[a]), value[last[a]:last[b]].tobytes(), packed(doc[first[a:b]], place[first[a:b]], sizes[a:b]), None)
            for a, b in zip(edges, ends)]
    rows[0] = (*rows[0][:3], settled)
    return pd.DataFrame(rows, columns=["bucket", "hashes", "runs", "settled"])


def _settle(bucket: pd.DataFrame) -> pd.DataFrame:
    """Runs of windows that a smaller document has."""
    value = np.frombuffer(b"".join(bucket["hashes"]), np.uint64)
    doc, place, sizes = (np.concatenate(x).view(np.int64) for x in zip(*[unpacked(r, 3) for r in bucket["runs"]]))
    doc, place = np.repeat(doc, sizes), numbers(place, sizes)
    later = later_copies(value, doc)
    found = [unpacked(s, 3) for s in bucket["settled"] if s is not None]
    if later.any():
        doc, place = doc[later], place[later]
        first, sizes = _runs(doc, place=place)
        found.append((doc[first], place[first], sizes))
    columns = [np.concatenate([f[i].view(np.int64) for f in found]) if found else np.empty(0, np.int64) for i in range(3)]
    return pd.DataFrame(dict(zip(("doc_id", "place", "size"), columns)))


def repeated_windows(docs: DataFrame, size: int, buckets: int) -> DataFrame:
    """Runs of windows that also start in a document with a smaller id: (doc_id, place, size).

    ``docs`` has doc_id, text and ``twin``, which tells rows with equal ids
    apart; ``place`` is twin << 32 | first word of the run's first window.
    """

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts, held = [], 0
        for rows, data, ends in text_pieces(batches):
            value, low, owner, place = windows(data, ends, size)
            if len(value):
                twin = rows["twin"].to_numpy(np.int64)[owner]
                parts.append((value, low, rows["doc_id"].to_numpy(np.int64)[owner], twin << 32 | place))
                held += len(value)
            if held > HELD:
                yield _dealt(parts, buckets)
                parts, held = [], 0
        if held:
            yield _dealt(parts, buckets)

    dealt = docs.select("doc_id", "twin", "text").mapInPandas(deal, "bucket long, hashes binary, runs binary, settled binary")
    return dealt.groupBy("bucket").applyInPandas(_settle, "doc_id long, place long, size long")


def without_repeated_passages(docs: DataFrame, size: int = WINDOW) -> DataFrame:
    """For each document: doc_id, n_words, the (start, end) words deleted, and the text kept, words joined by one space.

    Deleted are all words inside a window of ``size`` words that also starts in
    a document with a smaller id. Words lie between blanks. A null text has no
    words. Rows with equal ids never delete from each other, and documents
    without an id stay whole and delete nothing. Other columns are not looked at.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = math.ceil(total / BUCKET_BYTES) + 8
    rows = docs.select("doc_id", "text")
    again = rows.groupBy("doc_id").count().filter("count > 1 AND doc_id IS NOT NULL").select("doc_id", F.lit(True).alias("again"))
    if again.isEmpty():
        rows = rows.withColumn("twin", F.lit(0))
    else:
        rows = rows.join(again, "doc_id", "left").withColumn(
            "twin", F.when(F.col("again"), F.abs(F.hash("text") % 2**31)).otherwise(0)).drop("again")
    found = repeated_windows(rows.filter("doc_id IS NOT NULL"), size, buckets)
    runs = found.groupBy("doc_id", F.shiftright("place", 32).cast("int").alias("twin")).agg(
        F.collect_list(F.struct(F.expr("place & 4294967295").alias("place"), "size")).alias("found"))
    texts = rows.select("doc_id", F.col("twin").cast("int").alias("twin"), compressed("text").alias("text")).join(runs, ["doc_id", "twin"], "left")
    texts = texts.select("doc_id", "text", F.col("found.place").alias("place"), F.col("found.size").alias("size"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, data, ends in text_pieces(batches):
            start, end, owner = word_places(data, ends)
            bounds = np.searchsorted(owner, np.arange(len(rows) + 1))
            edge = np.zeros(len(start) + 1, np.int64)
            for first, places, sizes in zip(bounds, rows["place"], rows["size"]):
                if places is not None:
                    places = first + np.asarray(places, np.int64)
                    np.add.at(edge, places, 1)
                    np.add.at(edge, places + np.asarray(sizes, np.int64) + size - 1, -1)
            gone = np.cumsum(edge)[:-1] > 0
            # Every word is copied with the byte after it, which becomes the blank between words.
            lengths = np.where(gone, 0, end - start + 1)
            text = np.append(data, np.uint8(0))[numbers(start, lengths)]
            close = np.append(0, np.cumsum(lengths))
            text[close[1:][~gone] - 1] = 0x20
            text = text.tobytes()
            done = []
            for a, b in zip(bounds, bounds[1:]):
                turns = np.flatnonzero(np.diff(np.concatenate([[False], gone[a:b], [False]])))
                done.append((b - a, turns.reshape(-1, 2).tolist(), text[close[a]:close[b]][:-1].decode()))
            yield pd.DataFrame(done, columns=["n_words", "deleted", "kept"]).assign(doc_id=rows["doc_id"].astype("Int64").to_numpy())[["doc_id", "n_words", "deleted", "kept"]]

    return texts.mapInPandas(cut, "doc_id long, n_words long, deleted array<array<int>>, kept string")


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words deleted from every document as copies of earlier passages, and a checksum of what is left."""
    return without_repeated_passages(table(spark, folder, "documents")).select(
        "doc_id", "n_words", F.expr("aggregate(deleted, 0L, (n, r) -> n + r[1] - r[0])").alias("n_removed"),
        F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
