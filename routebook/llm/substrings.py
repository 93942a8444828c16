"""Delete byte strings that already occur in an earlier document, with blockwise sorted suffixes.

Sorting every suffix of a corpus takes many times its size. As with a
difference cover, a sample of places is enough if any two equal strings of
``LENGTH`` bytes have a place in it at the same offset. A fixed difference cover
would sample a fifth of all places; here a place is sampled if its hash is the
lowest in some window, which depends on the text alone and takes one in sixteen.

A sampled place stands for the neighbouring strings that contain it. Their
suffixes are dealt to buckets by how they begin, and one bucket is sorted at a
time. Suffixes that begin alike are told apart by the rank of all their
neighbourhood; only where neighbourhoods differ are their strings looked at one
by one, in a second round of buckets. Texts are compressed before they are moved.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routebook.llm.common import compressed, numbers, packed, staged, table, text_pieces, unpacked

LENGTH = 50
GRAM = 20
BUCKET_BYTES = 3 << 20
HELD = 400_000
RUNS = 1000
_BYTES = np.random.default_rng(11).integers(0, 2**64, 256, dtype=np.uint64)
_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
_HIGH = ~np.uint64(0xFFFF)


def _join(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    x = left * _A + right * _B
    x ^= x >> np.uint64(31)
    return x


def string_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the GRAM and of the LENGTH bytes from each place; places too near the end have none."""
    doubled = {1: _BYTES[data]}
    for n in (1, 2, 4, 8, 16):
        doubled[2 * n] = _join(doubled[n][:-n], doubled[n][n:])
    both = lambda a, b, at, n: _join(a[:len(data) - n + 1], b[at:len(data) - n + 1 + at])
    gram = both(doubled[16], doubled[4], 16, GRAM)
    return gram, both(both(doubled[32], doubled[16], 32, 48), doubled[2], 48, LENGTH)


def neighbourhoods(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Sampled places of texts that lie end to end: (hash of the sample, hash of all strings around it, first string, number of strings)."""
    gram, whole = string_hashes(data)
    places = np.uint64((1 << max(24, len(data).bit_length())) - 1)
    low = (gram & ~places) | np.arange(len(gram), dtype=np.uint64)
    width = LENGTH - GRAM + 1
    n = 1
    while 2 * n <= width:
        low = np.minimum(low[:-n], low[n:])
        n *= 2
    low = np.minimum(low[:len(whole)], low[width - n:len(whole) + width - n]) & places
    starts = np.concatenate([[0], ends[:-1]])
    inside = np.zeros(len(data) + 1, np.int64)
    long = ends - starts >= LENGTH
    np.add.at(inside, starts[long], 1)
    np.add.at(inside, ends[long] - LENGTH + 1, -1)
    inside = np.cumsum(inside)[:len(whole)] > 0
    new = np.ones(len(whole), bool)
    new[1:] = (low[1:] != low[:-1]) | ~inside[:-1]
    new[starts[long]] = True
    breaks = np.flatnonzero(new | ~inside)
    sizes = np.diff(np.append(breaks, len(whole)))
    kept = inside[breaks]
    first, sizes = breaks[kept], sizes[kept]
    return gram[low[first].astype(np.int64)], _join(whole[first], whole[first + sizes - 1] + sizes.astype(np.uint64)), first, sizes


def _first_documents(begin: np.ndarray, around: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort suffixes by how they begin and resolve ties.

    Returns the order; for each place in it the smallest document with the same
    neighbourhood; and whether other neighbourhoods begin alike.
    """
    order = np.argsort(begin)
    ahead = begin[order]
    same = ahead[1:] == ahead[:-1]
    tied = np.flatnonzero(np.append(same, False) | np.append(False, same))
    first, mixed = doc[order], np.zeros(len(order), bool)
    if len(tied):
        own = order[tied]
        own = own[np.lexsort((doc[own], around[own], begin[own]))]
        order[tied] = own
        opens = np.append(True, begin[own[1:]] != begin[own[:-1]])
        new = opens | np.append(True, around[own[1:]] != around[own[:-1]])
        first[tied] = doc[own][new][np.cumsum(new) - 1]
        mixed[tied] = (np.add.reduceat(new.astype(np.int64), np.flatnonzero(opens)) > 1)[np.cumsum(opens) - 1]
    return order, first, mixed


def _dealt(parts: list[tuple[np.ndarray, ...]], buckets: int) -> Iterator[pd.DataFrame]:
    """One packed row for each bucket of a task's suffixes; some also carry runs that an earlier document of the task settles."""
    begin, around, doc, span = (np.concatenate(x) for x in zip(*parts))
    begin, around = begin & _HIGH, around & _HIGH
    order, first, _ = _first_documents(begin, around, doc)
    later = doc[order] > first
    settled = order[later]
    owner, starts, sizes = doc[settled], span[settled] >> 32, span[settled] & 0xFFFFFFFF
    runs = []
    if len(owner):
        line = np.lexsort((starts, owner))
        owner, starts, sizes = owner[line], starts[line], sizes[line]
        new = np.append(True, (owner[1:] != owner[:-1]) | (starts[1:] != starts[:-1] + sizes[:-1]))
        runs = list(zip(*(np.array_split(x, math.ceil(new.sum() / RUNS)) for x in (
            owner[new], starts[new] << 32 | np.add.reduceat(sizes, np.flatnonzero(new))))))
    order = order[~later]
    begin, around, doc, span = begin[order], around[order], doc[order], span[order]
    home = ((begin >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
    edges = np.flatnonzero(np.diff(home, prepend=-1))
    rows = [(int(home[a]), packed(begin[a:b], around[a:b], doc[a:b], span[a:b])) for a, b in zip(edges, np.append(edges[1:], len(home)))]
    # Any bucket can carry the runs; the first one starts elsewhere for each task, so that no bucket gets those of all.
    carried: list[list] = [[] for _ in rows]
    for i, run in enumerate(runs):
        carried[(int(runs[0][0][0]) + i) % len(rows)].append(run)
    yield pd.DataFrame({"bucket": [r[0] for r in rows], "data": [r[1] for r in rows],
                        "settled": [packed(*map(np.concatenate, zip(*c))) if c else None for c in carried]})


DEALT = "bucket long, data binary, settled binary"
FOUND = "doc_id long, span long, unsettled boolean"


def _settle(bucket: pd.DataFrame) -> pd.DataFrame:
    """Sort one bucket: spans that an earlier document has, and those that begin like others but in another neighbourhood."""
    begin, around, doc, span = (np.concatenate(x) for x in zip(*[unpacked(data, 4) for data in bucket["data"]]))
    doc, span = doc.view(np.int64), span.view(np.int64)
    order, first, mixed = _first_documents(begin, around, doc)
    later = doc[order] > first
    some = later | mixed
    known = [unpacked(runs, 2) for runs in bucket["settled"] if runs is not None]
    parts = [(doc[order[some]], span[order[some]], ~later[some])] + [(d.view(np.int64), s.view(np.int64), np.zeros(len(d), bool)) for d, s in known]
    return pd.DataFrame(dict(zip(("doc_id", "span", "unsettled"), (np.concatenate(x) for x in zip(*parts)))))


def _shared(dealt: DataFrame) -> DataFrame:
    """Spans from the rows of ``_dealt``, as FOUND."""
    return dealt.groupBy("bucket").applyInPandas(_settle, FOUND)


def repeated_strings(docs: DataFrame, buckets: int) -> DataFrame:
    """(doc_id, span) for strings of LENGTH bytes that also start in a document with a smaller id; a span holds start << 32 | number of starts."""

    def sample(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts, held = [], 0
        for rows, data, ends in text_pieces(batches):
            if len(data) < LENGTH:
                continue
            begin, around, first, sizes = neighbourhoods(data, ends)
            owner = np.searchsorted(ends, first, "right")
            at = first - np.concatenate([[0], ends])[owner]
            parts.append((begin, around, rows["doc_id"].to_numpy(np.int64)[owner], at << 32 | sizes))
            held += len(first)
            if held > HELD:
                yield from _dealt(parts, buckets)
                parts, held = [], 0
        if held:
            yield from _dealt(parts, buckets)

    def one_by_one(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts, held = [], 0
        for rows, data, ends in text_pieces(batches):
            if len(data) < LENGTH:
                continue
            lists = [np.asarray(x, np.int64) for x in rows["spans"]]
            counts = np.fromiter(map(len, lists), np.int64, len(lists))
            spans = np.concatenate(lists)
            starts, sizes = spans >> 32, spans & 0xFFFFFFFF
            # Only the bytes of these spans are looked at, each span on its own.
            regions = sizes + LENGTH - 1
            shift = np.repeat(np.concatenate([[0], ends[:-1]]), counts)
            _, whole = string_hashes(data[numbers(starts + shift, regions)])
            value = whole[numbers(np.cumsum(regions) - regions, sizes)]
            at, owner = numbers(starts, sizes), np.repeat(np.repeat(rows["doc_id"].to_numpy(np.int64), counts), sizes)
            # The whole hash decides: its high part deals and sorts, its low part follows as the neighbourhood.
            parts.append((value, value << np.uint64(16), owner, at << 32 | 1))
            held += len(at)
            if held > HELD:
                yield from _dealt(parts, buckets)
                parts, held = [], 0
        if held:
            yield from _dealt(parts, buckets)

    found = staged(_shared(docs.select("doc_id", "text").mapInPandas(sample, DEALT)), "suffixes")
    wanted = found.filter("unsettled").groupBy("doc_id").agg(F.collect_list("span").alias("spans"))
    texts = docs.select("doc_id", compressed("text").alias("text")).join(wanted, "doc_id")
    more = _shared(texts.mapInPandas(one_by_one, DEALT))
    return found.filter("NOT unsettled").unionByName(more.filter("NOT unsettled")).select("doc_id", "span")


def without_repeated_strings(docs: DataFrame) -> DataFrame:
    """For each document: doc_id, n_bytes, the (start, end) bytes deleted, and the bytes kept.

    Deleted are all bytes of strings of LENGTH bytes that also start in a
    document with a smaller id. Null counts as the empty text. Documents
    without an id have no order and stay whole; of several rows with one id
    only that with the smallest text hash takes part, the others stay whole.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = math.ceil(size / BUCKET_BYTES) + 8
    again = docs.groupBy("doc_id").agg(F.min(F.xxhash64("text")).alias("key"), F.count("*").alias("n")).filter("n > 1 AND doc_id IS NOT NULL")
    rows = docs.select("doc_id", "text").withColumn("own", F.col("doc_id"))
    if not again.isEmpty():
        rows = rows.join(again.drop("n"), "doc_id", "left").withColumn(
            "own", F.when(F.col("key").isNull() | (F.col("key") == F.xxhash64("text")), F.col("doc_id"))).drop("key")
    ordered = rows.filter("own IS NOT NULL").select("doc_id", "text")
    spans = repeated_strings(ordered, buckets).groupBy("doc_id").agg(F.collect_list("span").alias("spans")).withColumnRenamed("doc_id", "own")
    texts = rows.select("doc_id", "own", compressed("text").alias("text")).join(spans, "own", "left")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, data, ends in text_pieces(batches):
            starts = np.concatenate([[0], ends[:-1]])
            done = []
            for start, end, spans in zip(starts, ends, rows["spans"]):
                text = data[start:end]
                edge = np.zeros(len(text) + 1, np.int64)
                if spans is not None:
                    spans = np.asarray(spans, np.int64)
                    np.add.at(edge, spans >> 32, 1)
                    np.add.at(edge, (spans >> 32) + (spans & 0xFFFFFFFF) + LENGTH - 1, -1)
                gone = np.cumsum(edge)[:-1] > 0
                turns = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]])))
                done.append((len(text), turns.reshape(-1, 2).tolist(), text[~gone].tobytes()))
            yield pd.DataFrame(done, columns=["n_bytes", "deleted", "kept"]).assign(doc_id=rows["doc_id"].astype("Int64").to_numpy())[["doc_id", "n_bytes", "deleted", "kept"]]

    return texts.select("doc_id", "text", "spans").mapInPandas(cut, "doc_id long, n_bytes long, deleted array<array<int>>, kept binary")


def document_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and runs deleted from every document as copies of earlier ones, and a checksum of what is left."""
    return without_repeated_strings(table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("deleted").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
