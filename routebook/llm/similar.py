"""Join documents with alike word n-grams: MinHash values are compared in steps, and hopeless pairs dropped on the way.

Documents that agree on a band of MinHash values are candidates; linked bands
make candidate groups. In a group, more and more values of each pair are
compared. After each step a pair goes if the probability that its Jaccard
similarity reaches the threshold, given the matches so far and no prior
knowledge, is below a tolerance. The n-grams of the pairs that stay are compared
in full. Pairs are counted where they are found and never become rows; a large
group is cut into blocks, and each pair of blocks is a piece of work of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from math import comb

import numpy as np
import pandas as pd
import re
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routebook.llm.common import SLICE_CHARS, compressed, staged, table
from routebook.operators.components import bipartite_components

WORD = re.compile(r"\w+")
NGRAM = 5
THRESHOLD = 0.8
BANDS, ROWS = 30, 5
STEP = 15
TOLERANCE = 1e-7
_random = np.random.default_rng(7)
FACTORS = _random.integers(0, 2**31, BANDS * ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
OFFSETS = _random.integers(0, 2**32, BANDS * ROWS, dtype=np.uint32)


class WordHashes(dict):
    def __missing__(self, word: str) -> int:
        if len(self) > 500_000:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    return x ^ (x >> np.uint64(29))


def ngrams(texts: list[str], hashes: WordHashes, n: int = NGRAM) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the word n-grams of all texts, and how many each has. A text of fewer words has one; one without words none."""
    words = [WORD.findall(t.lower()) for t in texts]
    sizes = np.fromiter(map(len, words), int, len(words))
    # Blank places after each text keep n-grams from running into the next one.
    flat = np.zeros(sizes.sum() + n * len(texts), np.uint64)
    starts = np.cumsum(sizes + n) - sizes - n
    for start, own in zip(starts, words):
        flat[start:start + len(own)] = np.fromiter(map(hashes.__getitem__, own), np.uint64, len(own))
    counts = np.where(sizes > 0, np.maximum(sizes - n + 1, 1), 0)
    at = np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
    value = np.zeros(len(at), np.uint64)
    for k in range(n):
        value = _mix(value + flat[at + k])
    return value, counts


def signatures(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """MinHash values, one row for each set of n-grams; no set may be empty."""
    low = (values >> np.uint64(32)).astype(np.uint32)
    starts = np.cumsum(counts) - counts
    return np.stack([np.minimum.reduceat(low * a + b, starts) for a, b in zip(FACTORS, OFFSETS)], 1)


def least_matches(steps: int, threshold: float, tolerance: float) -> list[int]:
    """After each step, the fewest matches that leave a pair's chance of reaching the threshold at ``tolerance`` or above.

    With every similarity as likely before, the chance after m matches of n is
    that of at most m successes in n + 1 draws at the threshold.
    """
    least = []
    for step in range(1, steps + 1):
        n, chance, m = step * STEP, 0.0, -1
        while chance < tolerance:
            m += 1
            chance += comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        least.append(m)
    return least


def linked(sets: list[np.ndarray], sides: np.ndarray, threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of sets with a Jaccard similarity of at least ``threshold``. With two sides, only pairs across them."""
    sizes = np.array([len(s) for s in sets])
    marks = signatures(np.concatenate(sets), sizes)
    left, right = np.flatnonzero(sides == sides.min()), np.flatnonzero(sides == sides.max())
    steps = marks.shape[1] // STEP
    least = least_matches(steps, threshold, tolerance)
    same = np.zeros((len(left), len(right)), np.int16)
    for k in range(STEP):
        same += marks[left, k][:, None] == marks[right, k][None]
    i, j = np.nonzero(same >= least[0])
    matches, i, j = same[i, j], left[i], right[j]
    if sides.min() == sides.max():
        matches, i, j = matches[i < j], i[i < j], j[i < j]
    for step in range(1, steps):
        columns = slice(step * STEP, (step + 1) * STEP)
        matches = matches + (marks[i, columns] == marks[j, columns]).sum(1)
        stay = matches >= least[step]
        matches, i, j = matches[stay], i[stay], j[stay]
    common = _common(sets, i, j)
    alike = common >= threshold * (sizes[i] + sizes[j] - common) - 1e-9
    return i[alike], j[alike]


def _common(sets: list[np.ndarray], i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Number of common elements of each pair, from one bit for each set and element."""
    common = np.zeros(len(i), np.int64)
    if not len(i):
        return common
    used, place = np.unique(np.concatenate([i, j]), return_inverse=True)
    i, j = place[:len(i)], place[len(i):]
    values = np.concatenate([sets[u] for u in used])
    owner = np.repeat(np.arange(len(used)), [len(sets[u]) for u in used])
    _, column, count = np.unique(values, return_inverse=True, return_counts=True)
    shared = count > 1
    column, owner = (np.cumsum(shared) - 1)[column[shared[column]]], owner[shared[column]]
    width = 1 << 14
    for first in range(0, int(shared.sum()), width):
        bits = np.zeros((len(used), width), bool)
        here = (column >= first) & (column < first + width)
        bits[owner[here], column[here] - first] = True
        packed = np.packbits(bits, axis=1).view(np.uint64)
        for part in range(0, len(i), 4096):
            rows = slice(part, part + 4096)
            common[rows] += np.bitwise_count(packed[i[rows]] & packed[j[rows]]).sum(1, dtype=np.int64)
    return common


def _candidate_groups(docs: DataFrame) -> DataFrame:
    """(text_key, group_id) of texts that agree with another on a band of MinHash values."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in batches:
            for _, piece in batch.groupby(batch["text"].str.len().cumsum() // SLICE_CHARS):
                values, counts = ngrams(list(piece["text"]), hashes)
                some = counts > 0
                if some.any():
                    marks = signatures(values, counts[some]).reshape(-1, BANDS, ROWS).astype(np.uint64)
                    band = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), marks.shape[:2])
                    for k in range(ROWS):
                        band = _mix(band + marks[:, :, k] + np.uint64(k << 40))
                    yield pd.DataFrame({"text_key": piece["text_key"][some], "bands": list(band.view(np.int64))})

    keyed = docs.filter("text IS NOT NULL").select("text", F.xxhash64("text").alias("text_key"))
    bands = staged(keyed.select("text_key", "text").mapInPandas(run, "text_key long, bands array<long>"), "bands")
    single = bands.select("text_key", F.explode("bands").alias("band"))
    # One row for each band and the smallest text in it: as many links as members, however large the band.
    roots = single.groupBy("band").agg(F.min("text_key").alias("root"), F.max("text_key").alias("last")).filter("root != last")
    links = single.join(roots, "band").select("text_key", "root")
    return bipartite_components(links, "text_key", "root")[0]


def placed_texts(docs: DataFrame, placed: DataFrame) -> DataFrame:
    """The rows of ``placed`` with the text of their text_key, packed.

    All texts move for this, so they move compressed. The join is always a
    shuffled one: the candidates grow with the documents, and a late switch to a
    broadcast comes after the texts have been written anyway.
    """
    texts = docs.filter("text IS NOT NULL").select(F.xxhash64("text").alias("text_key"), compressed("text").alias("text"))
    return texts.join(placed.hint("merge"), "text_key").groupBy(*placed.columns).agg(F.first("text").alias("text"))


def similar_texts(docs: DataFrame) -> DataFrame:
    """Texts linked to a different one: text_key, n_links (different texts alike) and cluster (the same for all that links connect)."""
    groups = _candidate_groups(docs)
    sizes = groups.groupBy("group_id").agg(F.count("*").alias("n"))
    # About the root of the group's size in blocks balances copies sent against the work of a task.
    placed = groups.join(sizes, "group_id").withColumn("blocks", F.ceil(F.sqrt(F.col("n") / 8)).cast("int")).withColumn(
        "block", F.pmod(F.xxhash64("text_key"), F.col("blocks")).cast("int"))
    texts = placed_texts(docs, placed.select("text_key", "group_id", "blocks", "block"))

    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes, unpack = WordHashes(), zstandard.ZstdDecompressor()
        for batch in batches:
            batch["text"] = [unpack.decompress(t).decode() for t in batch["text"]]
            for _, piece in batch.groupby(batch["text"].str.len().cumsum() // SLICE_CHARS):
                values, counts = ngrams(list(piece["text"]), hashes)
                own = np.split(values, np.cumsum(counts)[:-1])
                yield piece.drop(columns="text").assign(grams=[np.unique(x).tobytes() for x in own])

    grams = texts.select("text_key", "group_id", "blocks", "block", "text").mapInPandas(
        sets, "text_key long, group_id long, blocks int, block int, grams binary")
    work = grams.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "group_id", F.least("block", "other").alias("a"), F.greatest("block", "other").alias("b"), "block", "text_key", "grams")
    pieces = ["group_id", "a", "b"]

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in batch.itertuples(index=False, name=None))
        done: list[pd.DataFrame] = []
        for (_, a, b), piece in groupby(rows, key=lambda r: r[:3]):
            _, _, _, blocks, keys, grams = zip(*piece)
            sides = np.array(blocks)
            if len(keys) < 2 or a != b and sides.min() == sides.max():
                continue
            i, j = linked([np.frombuffer(g, np.uint64) for g in grams], sides)
            if len(i):
                count = np.bincount(np.concatenate([i, j]), minlength=len(keys))
                label, before = np.arange(len(keys)), None
                while before is None or (label != before).any():
                    before = label.copy()
                    low = np.minimum(label[i], label[j])
                    np.minimum.at(label, i, low)
                    np.minimum.at(label, j, low)
                keys, some = np.array(keys), count > 0
                done.append(pd.DataFrame({"text_key": keys[some], "n": count[some], "root": keys[label[some]]}))
            if len(done) > 1000:
                yield pd.concat(done)
                done = []
        if done:
            yield pd.concat(done)

    found = staged(work.repartition(F.xxhash64(*pieces)).sortWithinPartitions(*pieces).mapInPandas(compare, "text_key long, n long, root long"), "links")
    clusters = bipartite_components(found, "text_key", "root")[0].withColumnRenamed("group_id", "cluster")
    return found.groupBy("text_key").agg(F.sum("n").alias("n_links")).join(clusters, "text_key")


def similarity_classes(docs: DataFrame) -> DataFrame:
    """For each document (doc_id, text_key): class_id, n_links and n_copies.

    A class holds equal texts and all that chains of links connect; its id is
    its smallest doc_id. ``n_links`` counts the different texts alike, and
    ``n_copies`` the documents with the same text, itself included. Documents
    without words, null texts too, are alone in their class.
    """
    ids = docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.coalesce(F.col("text").rlike(r"[\p{L}\p{N}_]"), F.lit(False)).alias("words"))
    texts = ids.filter("words").groupBy("text_key").agg(F.min("doc_id").alias("first"), F.count("*").alias("n_copies"))
    known = texts.join(similar_texts(docs), "text_key", "left").withColumn("cluster", F.coalesce("cluster", "text_key"))
    firsts = known.groupBy("cluster").agg(F.min("first").alias("class_id"))
    result = known.join(firsts, "cluster").select("text_key", "class_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), "n_copies")
    alone = ids.filter("NOT words").select("doc_id", "text_key", F.col("doc_id").alias("class_id"), F.lit(0).cast("long").alias("n_links"), F.lit(1).cast("long").alias("n_copies"))
    return ids.filter("words").join(result, "text_key").select("doc_id", "text_key", "class_id", "n_links", "n_copies").unionByName(alone)


def drop_similar(docs: DataFrame) -> DataFrame:
    """One document of each class, that with the smallest doc_id, with its columns as they were. Equal rows are one document."""
    stay = similarity_classes(docs).filter("doc_id <=> class_id").select(F.col("doc_id").alias("id"), F.col("text_key").alias("key")).distinct()
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("key"))
    kept = rows.join(stay, rows["id"].eqNullSafe(stay["id"]) & (rows["key"] == stay["key"]), "left_semi")
    return kept.groupBy("id", "key").agg(F.first("row").alias("row")).select("row.*")


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    return similarity_classes(table(spark, folder, "documents")).drop("text_key")
