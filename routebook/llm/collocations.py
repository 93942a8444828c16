"""Find phrases whose words go together, by set-oriented mining of where frequent phrases occur.

The occurrences of frequent words form a relation sorted by document and
position. Merging it with itself, each occurrence meets the one at the next
position; the pairs are grouped and counted, and the occurrences of frequent
pairs form the relation of the next length. So every length extends only phrases
whose beginning and end are both frequent, and nothing is compared but
neighbours. Punctuation takes a position of its own, which keeps pieces apart.

The relation is worked out again from the texts for each length, a few megabytes
of text at a time, and is never stored or sent. Most phrases are rare, so they are
first counted by a short hash, packed to some three bytes each. The frequent hashes
make a bitmap of fixed size, by which tasks know frequent phrases. It may take a
rare phrase for a frequent one, but never the other way round; at last all phrases
that it lets through are counted by their words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import groupby
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from routebook.llm.common import packed, staged, table, unpacked

LEAST_COUNT = 30
LONGEST = 4
COVERED_PERCENT = 80
TOP = 2000
# The bitmap of frequent phrases has 2 ** SLOT_BITS bits: 16 MB.
SLOT_BITS = 27
# Phrases are counted by hashes of this many bits, in this many groups, each of which one task holds at a time.
HASH_BITS = 40
GROUPS = 512
# Hashes that a task gathers before it sends them.
GATHERED = 2_000_000
# Characters of text that a task looks at together.
SLICE_CHARS = 2_000_000
ENDS = ".,;:!?\n\x0b\x0c\r"
PLAIN = bytes.maketrans((ascii_uppercase + ENDS + "\t").encode(), (ascii_lowercase + "\n" * len(ENDS) + " ").encode())


class Occurrences:
    """Where phrases of one length occur in some texts: ``ids`` has a phrase's number at each position, or -1.

    ``firsts`` is where each phrase occurs first.
    """

    def __init__(self, texts: list[str]):
        data = "\n".join(texts).encode().translate(PLAIN).replace(b"\n", b" \n ")
        words = pc.split_pattern(pa.array([data], pa.binary()), b" ").flatten()
        coded = words.filter(pc.greater(pc.binary_length(words), 0)).dictionary_encode()
        self.length, self.words, self.codes = 1, coded.dictionary, coded.indices.to_numpy()
        self._number(np.where(self.codes == self.words.index(b"\n").as_py(), -1, self.codes).astype(np.int64))

    def _number(self, keys: np.ndarray) -> None:
        """Number equal keys alike; negative ones are no phrases."""
        places = np.flatnonzero(keys >= 0)
        numbers, found = pd.factorize(keys[places])
        self.ids = np.full(len(keys), -1)
        self.ids[places] = numbers
        self.firsts = np.empty(len(found), np.int64)
        self.firsts[numbers[::-1]] = places[::-1]

    def hashes(self) -> np.ndarray:
        """A hash of each phrase; its first SLOT_BITS bits are the phrase's place in the bitmap."""
        words = pd.util.hash_array(self.words.to_numpy(zero_copy_only=False), categorize=False)
        mixed = np.zeros(len(self.firsts), np.uint64)
        for n in range(self.length):
            mixed = (mixed ^ words[self.codes[self.firsts + n]]) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(32)
        return (mixed >> np.uint64(64 - HASH_BITS)).astype(np.int64)

    def keep(self, frequent: np.ndarray) -> None:
        """Forget the occurrences of phrases whose bit isn't set."""
        slots = self.hashes() >> HASH_BITS - SLOT_BITS
        kept = frequent[slots >> 6] >> (slots & 63) & 1 == 1
        # The last entry is for -1.
        self.ids = np.where(np.append(kept, False)[self.ids], self.ids, -1)

    def lengthen(self) -> None:
        """Merge the relation with itself: neighbours make the phrases with one word more."""
        head, tail = self.ids[:-1], self.ids[1:]
        self.length += 1
        self._number(np.where((head >= 0) & (tail >= 0), head * len(self.firsts) + tail, -1))

    def counts(self) -> np.ndarray:
        """How often each phrase occurs."""
        return np.bincount(self.ids[self.ids >= 0], minlength=len(self.firsts))

    def phrases(self, which: np.ndarray) -> pa.Array:
        words = [self.words.take(pa.array(self.codes[self.firsts[which] + n])) for n in range(self.length)]
        return pc.binary_join_element_wise(*words, b" ").cast(pa.string())


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[str]]]:
    """Texts of one language, about SLICE_CHARS characters at a time."""
    for batch in batches:
        rows = batch.to_pandas()
        for lang, texts in rows.groupby("lang", sort=False)["text"]:
            for _, some in texts.groupby(texts.str.len().cumsum() // SLICE_CHARS, sort=False):
                yield lang, list(some)


def _frequent_hashes(texts: DataFrame, length: int, least_count: int, frequent: Broadcast) -> np.ndarray:
    """The bitmap of phrases of ``length`` words that occur often enough, given that of shorter ones."""

    def sent(gathered: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        hashes, counts = map(np.concatenate, zip(*gathered))
        order = np.argsort(hashes)
        hashes, counts = hashes[order], counts[order]
        first = np.flatnonzero(np.diff(hashes, prepend=-1))
        hashes, counts = hashes[first], np.add.reduceat(counts, first) if len(first) else counts
        ends = np.searchsorted(hashes, np.arange(GROUPS + 1) * ((1 << HASH_BITS) // GROUPS))
        full = np.flatnonzero(np.diff(ends))
        blocks = [packed(np.diff(hashes[ends[g]:ends[g + 1]], prepend=0), counts[ends[g]:ends[g + 1]]) for g in full]
        return pa.RecordBatch.from_arrays([pa.array(full, pa.int32()), pa.array(blocks, pa.binary())], ["part", "block"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered, size = [], 0
        for _, some in _slices(batches):
            found = Occurrences(some)
            while found.length < length:
                found.keep(frequent.value)
                found.lengthen()
            gathered.append((found.hashes(), found.counts()))
            size += len(found.firsts)
            if size >= GATHERED:
                yield sent(gathered)
                gathered, size = [], 0
        if gathered:
            yield sent(gathered)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        for _, blocks in groupby(rows, lambda row: row[0]):
            steps, counts = zip(*(unpacked(block, 2) for _, block in blocks))
            hashes, at = np.unique(np.concatenate([np.cumsum(x) for x in steps]), return_inverse=True)
            often = hashes[np.bincount(at, np.concatenate(counts)) >= least_count].astype(np.int64)
            slots = np.unique(often >> HASH_BITS - SLOT_BITS)
            words, first = np.unique(slots >> 6, return_index=True)
            bits = np.bitwise_or.reduceat(np.left_shift(1, slots & 63), first) if len(slots) else slots
            yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(bits)], ["at", "bits"])

    blocks = texts.mapInArrow(count, "part int, block binary")
    # At most 2 ** SLOT_BITS / 64 rows come back, however many phrases there are.
    found = blocks.repartition("part").sortWithinPartitions("part").mapInArrow(add, "at long, bits long").toArrow()
    bits = np.zeros(1 << SLOT_BITS - 6, np.int64)
    bits[found["at"].to_numpy()] = found["bits"].to_numpy()
    return bits


def _counted(texts: DataFrame, longest: int, frequent: Broadcast) -> DataFrame:
    """Phrases that the bitmap lets through, as (lang, length, phrase, a). Length 0 counts all words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, some in _slices(batches):
            found = Occurrences(some)
            parts = [(0, pa.array([""]), np.array([found.counts().sum()]))]
            while True:
                found.keep(frequent.value)
                counts = found.counts()
                kept = np.flatnonzero(counts)
                parts.append((found.length, found.phrases(kept), counts[kept]))
                if found.length == longest:
                    break
                found.lengthen()
            for length, phrases, counts in parts:
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(counts), pa.string()), pa.array([length] * len(counts), pa.int32()), phrases, pa.array(counts, pa.int64())],
                    ["lang", "length", "phrase", "a"])

    return texts.mapInArrow(run, "lang string, length int, phrase string, a long").groupBy("lang", "length", "phrase").agg(F.sum("a").alias("a"))


def frequent_phrases(docs: DataFrame, least_count: int = LEAST_COUNT, longest: int = LONGEST) -> tuple[DataFrame, DataFrame]:
    """Phrases of one to ``longest`` words that occur often enough, and the number of words of each language.

    ``counts_before[i]`` and ``counts_after[i]`` count the first and the last
    i + 1 words of a phrase; ``longer`` is the highest count of a phrase with one
    word more around it.
    """
    texts = docs.filter("text IS NOT NULL").select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    send = docs.sparkSession.sparkContext.broadcast
    bits = np.zeros(1 << SLOT_BITS - 6, np.int64)
    for length in range(1, longest + 1):
        bits = bits | _frequent_hashes(texts, length, least_count, send(bits))
    counted = staged(_counted(texts, longest, send(bits)).filter((F.col("a") >= least_count) | (F.col("length") == 0)), "phrases")
    found = [counted.filter("length = 1").withColumns({"counts_before": F.array("a"), "counts_after": F.array("a")})]
    sides = ("head", "tail")
    for length in range(2, longest + 1):
        often = counted.filter(F.col("length") == length).withColumns({
            "head": F.substring_index("phrase", " ", length - 1), "tail": F.substring_index("phrase", " ", 1 - length)})
        begin = found[-1].select("lang", F.col("phrase").alias("head"), "counts_before")
        end = found[-1].select("lang", F.col("phrase").alias("tail"), "counts_after")
        found.append(staged(often.join(begin, ["lang", "head"]).join(end, ["lang", "tail"]).withColumns({
            "counts_before": F.concat("counts_before", F.array("a")), "counts_after": F.concat("counts_after", F.array("a"))}), f"phrases-{length}"))
    longer = reduce(DataFrame.unionByName, [phrases.select("lang", F.col(side).alias("phrase"), "a") for phrases in found[1:] for side in sides])
    longer = longer.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    every = reduce(DataFrame.unionByName, [phrases.drop(*sides) for phrases in found]).join(longer, ["lang", "phrase"], "left")
    return every, counted.filter("length = 0").select("lang", F.col("a").alias("n"))


def collocations(docs: DataFrame, least_count: int = LEAST_COUNT, longest: int = LONGEST, top: int = TOP) -> DataFrame:
    """The phrases of each language that hold together best, as (lang, rank, phrase, a, l, r, n, score).

    A phrase with count a is cut where 2,000,000 * a / (l + r) is lowest, l and r
    being the counts of its two parts; that is its score. A phrase goes if a
    longer one around it has COVERED_PERCENT of its count. ``docs`` has ``text``
    and ``lang``; null texts have no words, and a null language is ``und``.
    Repeated rows count again. Without frequent phrases there are no rows.
    """
    phrases, totals = frequent_phrases(docs, least_count, longest)
    free = phrases.filter("length > 1").filter(F.col("longer").isNull() | (100 * F.col("longer") < COVERED_PERCENT * F.col("a")))
    # The product may pass 64 bits, a decimal holds it.
    cuts = """array_min(transform(sequence(1, length - 1), k -> struct(
        CAST(a AS DECIMAL(20, 0)) * 2000000 DIV (CAST(counts_before[k - 1] AS DECIMAL(20, 0)) + counts_after[length - k - 1]) AS score,
        k, counts_before[k - 1] AS l, counts_after[length - k - 1] AS r)))"""
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (free.withColumn("cut", F.expr(cuts)).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
            .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top).join(totals, "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The best collocations of every language of the corpus."""
    return collocations(table(spark, folder, "documents"))
