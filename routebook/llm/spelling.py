"""Group words with their spelling variants: words that differ by one letter, found in a trie of letter counts.

A word stands in the trie under how often it has letters of the first group, of
the second and so on. One letter more, less or replaced raises at most one count
by one and lowers at most one by one. The search for a word goes down the trie
depth first with that budget, and checks the words at the leaves it reaches.

The first levels of the trie deal the words to tasks; a word also visits the
parts that its budget lets it reach. Of each two parts only one visits the other,
so every pair is found once.
"""

from __future__ import annotations

from os.path import commonprefix
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routebook.llm.common import staged

LETTER = "[A-Za-zÀ-ÿ]"
LEAST_LENGTH = 7
LEAST_COUNT = 2
DOMINANCE = 10
# Letters outside these groups form one more group.
GROUPS = ("et", "an", "io", "sr", "hd", "lu", "cmfy")
# Words that a part of the trie may hold before its next level is dealt out too.
PART_WORDS = 120_000
LEAF_WORDS = 64
# Longer words are compared one by one instead of side by side.
WIDE = 64

_GROUP_OF = np.full(256, len(GROUPS))
for _i, _letters in enumerate(GROUPS):
    _GROUP_OF[list(_letters.encode())] = _i
_MASK_OF = np.uint64(1) << (np.arange(256, dtype=np.uint64) % np.uint64(61))


def word_counts(docs: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT) -> DataFrame:
    """Words of enough letters that occur often enough in all texts, in lower case (A-Z only), as (word, n)."""
    long = F.lit(f"{LETTER}{{{least_length},}}")
    words = docs.select(F.explode(F.regexp_extract_all("text", long, F.lit(0))).alias("word"))
    written = words.groupBy("word").agg(F.count("*").alias("n"))
    return (written.groupBy(F.translate("word", ascii_uppercase, ascii_lowercase).alias("word")).agg(F.sum("n").alias("n"))
            .filter(F.col("n") >= least_count))


def _differ_by_one(a: str, b: str) -> bool:
    same = len(commonprefix([a, b]))
    return a != b and (a[same + 1:] == b[same + 1:] or a[same:] == b[same + 1:] or a[same + 1:] == b[same:])


class _Words:
    """Words side by side in arrays, forwards and backwards."""

    def __init__(self, words: list[str]):
        self.words = words
        data = [w.encode("latin-1") for w in words]
        self.sizes = np.array([len(w) for w in data])
        letters = np.frombuffer(b"".join(data), np.uint8)
        owner = np.repeat(np.arange(len(words)), self.sizes)
        groups = len(GROUPS) + 1
        self.counts = np.bincount(owner * groups + _GROUP_OF[letters], minlength=len(words) * groups).reshape(-1, groups)
        # One bit for each letter that occurs an odd number of times.
        self.odd = np.bitwise_xor.reduceat(_MASK_OF[letters], np.cumsum(self.sizes) - self.sizes)
        self.width = min(int(self.sizes.max()), WIDE)
        rows = lambda texts: np.frombuffer(b"".join(t[:self.width].ljust(self.width, b"\0") for t in texts), np.uint8).reshape(len(words), -1)
        self.ahead, self.back = rows(data), rows([w[::-1] for w in data])

    def near(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Which pairs differ by exactly one letter."""
        longest = np.maximum(self.sizes[a], self.sizes[b])
        start = self.ahead[a] != self.ahead[b]
        end = self.back[a] != self.back[b]
        near = start.any(1) & (np.abs(self.sizes[a] - self.sizes[b]) <= 1) & (start.argmax(1) + end.argmax(1) >= longest - 1)
        for i in np.flatnonzero(longest > WIDE):
            near[i] = _differ_by_one(self.words[a[i]], self.words[b[i]])
        return near


def near_pairs(words: list[str], home: np.ndarray, more: np.ndarray, less: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of words that differ by one letter, as two arrays of places in ``words``.

    Words at ``home`` form the trie from ``level`` on and look for each other,
    the rest only look for them. ``more`` and ``less`` say by how much a count
    of the word found may still exceed or fall short of the one that looks.
    """
    w = _Words(words)
    trie = np.flatnonzero(home)
    trie = trie[np.lexsort(w.counts[trie, level:].T[::-1])]
    found = [(np.empty(0, int), np.empty(0, int))]
    nodes = [(level, trie, np.arange(len(words)), more, less)]
    while nodes:
        level, inside, seekers, more, less = nodes.pop()
        if len(inside) <= LEAF_WORDS or level == w.counts.shape[1]:
            step = max(1, 2_000_000 // len(inside))
            for at in range(0, len(seekers), step):
                some = seekers[at:at + step]
                a, b = np.nonzero(np.bitwise_count(w.odd[some][:, None] ^ w.odd[inside]) <= 2)
                a, b = some[a], inside[b]
                keep = ~home[a] | (a < b)
                a, b = a[keep], b[keep]
                for i in range(0, len(a), 200_000):
                    x, y = a[i:i + 200_000], b[i:i + 200_000]
                    near = w.near(x, y)
                    found.append((x[near], y[near]))
            continue
        column = w.counts[inside, level]
        edges = np.flatnonzero(np.diff(column, prepend=-1))
        wanted = w.counts[seekers, level]
        for start, end in zip(edges, np.append(edges[1:], len(inside))):
            step = column[start] - wanted
            reach = (step <= more) & (-step <= less)
            if reach.any():
                up, down = np.maximum(step[reach], 0), np.maximum(-step[reach], 0)
                nodes.append((level + 1, inside[start:end], seekers[reach], more[reach] - up, less[reach] - down))
    return tuple(np.concatenate(x) for x in zip(*found))


def _letters(group: int) -> Column:
    return F.length("word") - F.length(F.translate("word", GROUPS[group], ""))


def _near_words(words: DataFrame) -> DataFrame:
    """For every word with near words: how many it has, and the most frequent, as (word, n_near, best)."""
    depth = 1
    part = lambda depth: F.array(*[_letters(g) for g in range(depth)])
    while depth < len(GROUPS) and (words.groupBy(part(depth)).count().agg(F.max("count")).first()[0] or 0) > PART_WORDS:
        depth += 1
    steps = [(0,) * depth] + [tuple(int(g == i) - int(g == j) for g in range(depth)) for i in range(depth) for j in range(i + 1, depth + 1)]
    visits = F.explode(F.array(*[F.array(*[F.lit(x) for x in step]) for step in steps])).alias("step")
    placed = words.select("word", "n", part(depth).alias("own"), visits).select(
        "word", "n", F.zip_with("own", "step", lambda a, b: a + b).alias("part"),
        (~F.exists("step", lambda x: x != 0)).alias("home"), F.exists("step", lambda x: x > 0).cast("int").alias("more"),
        F.exists("step", lambda x: x < 0).cast("int").alias("less"))

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        home = rows["home"].to_numpy(bool)
        if not home.any():
            return pd.DataFrame(columns=["word", "n_near", "form_n", "form"], dtype=object)
        words, n = rows["word"].to_numpy(object), rows["n"].to_numpy(np.int64)
        a, b = near_pairs(list(words), home, 1 - rows["more"].to_numpy(), 1 - rows["less"].to_numpy(), depth)
        a, b = np.concatenate([a, b]), np.concatenate([b, a])
        place = np.empty(len(words), np.int64)
        place[np.argsort(words)] = np.arange(len(words))
        order = np.lexsort((place[b], -n[b], a))
        a, b = a[order], b[order]
        first = np.flatnonzero(np.diff(a, prepend=-1))
        return pd.DataFrame({"word": pd.Series(words[a[first]], dtype=object), "n_near": np.diff(np.append(first, len(a))), "form_n": n[b[first]],
                             "form": pd.Series(words[b[first]], dtype=object)})

    found = placed.groupBy("part").applyInPandas(search, "word string, n_near long, form_n long, form string")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("order"), "form")).alias("best"))


def spelling_variants(words: DataFrame, dominance: int = DOMINANCE) -> DataFrame:
    """Every word with the form it is a variant of: (word, form, root, n, n_near, form_n).

    ``words`` has distinct words of Latin-1 letters and their counts ``n``. Near
    words differ by exactly one letter. The form is the most frequent near word,
    the first in order among equals, if it occurs ``dominance`` times as often;
    else null. The root is where following forms ends. No words give no rows.
    """
    words = staged(words, "words")
    joined = words.join(_near_words(words), "word", "left")
    form_n = -F.col("best.order")
    is_form = form_n >= dominance * F.col("n")
    known = staged(joined.select("word", F.when(is_form, F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                                 F.when(is_form, form_n).alias("form_n")), "forms")
    # Each round doubles how far a root is ahead; counts grow tenfold on the way, so few are needed.
    ahead = known.filter("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        onward = ahead.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = staged(ahead.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "roots")
        ahead = moved.select("word", "root")
        if moved.filter("moved").isEmpty():
            break
    return known.join(ahead, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
