"""Byte-pair encoding and decoding by a depth-first walk over a trie of words.

The encoding of a word's prefix is fixed by its last token and the encoding of
what stands before that token. So the walk keeps the last token of every
prefix on its path, and words that begin alike share that work. Sorted words
come in the trie's depth-first order; no nodes are built. A token can follow
another if merging the bytes of both leaves exactly these two.
"""

from __future__ import annotations

import json
import math
import os
import re
from array import array
from collections.abc import Callable, Iterator

import pandas as pd
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from routebook.llm.common import per_text, table

# How this kind of vocabulary cuts text into words before merging: English contractions, letters, digits, other signs, blanks.
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Text between blanks, with one blank before it. No word reaches over its ends, and most texts consist of few different ones.
_BLANK = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
CHUNK = re.compile(f" ?[^{_BLANK}]+|[{_BLANK}]+(?![^{_BLANK}])|[{_BLANK}]+")
CACHED_WORDS = 400_000
CACHED_PAIRS = 600_000


def byte_letters() -> dict[str, int]:
    """The letters in which vocabulary files write bytes: printable ones stand for themselves, the others follow from 256."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Vocabulary:
    """Tokens and merges of a byte-level vocabulary file (JSON, as the tokenizers library writes it)."""

    def __init__(self, text: str):
        data = json.loads(text)
        letters = byte_letters()
        ids = data["model"]["vocab"]
        self.pieces = {i: bytes(letters[c] for c in token) for token, i in ids.items()}
        self.ids = {piece: i for i, piece in self.pieces.items()}
        self.openings = {piece[:n] for piece in self.ids for n in range(len(piece) + 1)}
        self.ranks: dict[tuple[int, int], int] = {}
        made: dict[int, tuple[int, int, int]] = {}
        for rank, merge in enumerate(data["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair = ids[left], ids[right]
            if any(x in made and made[x][0] > rank for x in pair) or ids[left + right] in made:
                raise ValueError(f"merge {rank} comes before its parts or makes a token again")
            self.ranks[pair] = rank
            made[ids[left + right]] = (rank, *pair)
        self.made = made
        self.special = {x["content"]: x["id"] for x in data["added_tokens"]}
        self.pieces |= {i: text.encode() for text, i in self.special.items()}
        self.sizes = {i: len(piece) for i, piece in self.pieces.items()}

    def decode(self, ids: bytes) -> str:
        return b"".join(map(self.pieces.__getitem__, memoryview(ids).cast("I"))).decode("utf-8", "replace")

    def edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """What stands at the left (0) or right (1) edge of a token while it is merged, each with the rank that ends it."""
        steps, end = [], math.inf
        while True:
            steps.append((token, end))
            if token not in self.made:
                return steps[::-1]
            end, token = self.made[token][0], self.made[token][1 + side]

    def adjacent(self, left: int, right: int) -> bool:
        """Whether merging the bytes of both tokens leaves the two as they are."""
        ends, begins = self.edge(left, 1), self.edge(right, 0)
        i = j = 0
        while True:
            (x, x_end), (y, y_end) = ends[i], begins[j]
            rank = self.ranks.get((x, y))
            # Of equal merges the one further left comes first.
            if rank is not None and rank < x_end and rank <= y_end:
                return False
            if x_end == y_end == math.inf:
                return True
            if x_end <= y_end:
                i += 1
            else:
                j += 1


class Endings(dict):
    """Steps of an automaton over bytes: its state is the longest end of the text so far that opens some token.

    The key is the number of a state and the next byte, state << 8 | byte; the
    value the next state and every token that ends there: its length, itself and
    which tokens can stand before it, as far as known.
    """

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.v, self.numbers, self.states = vocabulary, {b"": 0}, [b""]
        self.before: dict[int, dict[int, bool]] = {}

    def __missing__(self, key: int) -> tuple[int, list[tuple[int, int, dict[int, bool]]]]:
        kept = self.states[key >> 8] + bytes([key & 255])
        while kept not in self.v.openings:
            kept = kept[1:]
        if kept not in self.numbers:
            self.numbers[kept] = len(self.states)
            self.states.append(kept)
        tokens = [(len(kept) - i, token := self.v.ids[kept[i:]], self.before.setdefault(token, {})) for i in range(len(kept)) if kept[i:] in self.v.ids]
        self[key] = self.numbers[kept], tokens
        return self[key]


class Encoder:
    """Encodes texts; ids are packed as little-endian unsigned 32-bit integers."""

    def __init__(self, vocabulary: Vocabulary):
        self.v, self.endings = vocabulary, Endings(vocabulary)
        self.words: dict[str, bytes] = {}
        self.chunks: dict[str, bytes] = {}
        self.special = {text: array("I", [i]).tobytes() for text, i in vocabulary.special.items()}
        longest_first = sorted(map(re.escape, self.special), key=len, reverse=True)
        self.cut = re.compile(f"({'|'.join(longest_first)})") if longest_first else None

    def learn(self, words: set[str]) -> None:
        """Encode words in the order of a trie's depth-first walk.

        ``last[n]`` is the last token of the path's first n bytes, or -1 until it is asked for.
        """
        endings, adjacent, sizes = self.endings, self.v.adjacent, self.v.sizes
        longest = max(map(len, words), default=0) * 4 + 1
        last, states, tokens = [0] * longest, [0] * longest, [[]] * longest

        def last_token(end: int) -> int:
            for size, token, known in tokens[end]:
                if size == end:
                    break
                left = last[end - size]
                if left < 0:
                    left = last_token(end - size)
                fits = known.get(left)
                if fits is None:
                    fits = known[left] = adjacent(left, token)
                if fits:
                    break
            last[end] = token
            return token

        path = b""
        for data, word in sorted([(w.encode(), w) for w in words]):
            end, most = 0, min(len(path), len(data))
            while end < most and path[end] == data[end]:
                end += 1
            state = states[end]
            for byte in data[end:]:
                end += 1
                state, tokens[end] = endings[state << 8 | byte]
                states[end] = state
                last[end] = -1
                if not end & 63:  # so that very long words don't recurse deeply
                    last_token(end)
            found = []
            while end:
                token = last[end]
                if token < 0:
                    token = last_token(end)
                found.append(token)
                end -= sizes[token]
            found.reverse()
            self.words[word] = array("I", found).tobytes()
            path = data
        if sum(map(len, endings.before.values())) > CACHED_PAIRS:
            for known in endings.before.values():
                known.clear()

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text."""
        if len(self.chunks) > CACHED_WORDS:
            self.chunks = {}
        if len(self.words) > CACHED_WORDS:
            self.words = {}
        self.chunks.update(self.special)
        parts = []
        for text in texts:
            if self.cut and self.cut.search(text):
                parts.append([c for part in self.cut.split(text) for c in ([part] if part in self.special else CHUNK.findall(part))])
            else:
                parts.append(CHUNK.findall(text))
        # Letters after one blank or none are a single word.
        new = {chunk: [chunk] if chunk.removeprefix(" ").isalpha() else WORD.findall(chunk)
               for chunk in set().union(*parts).difference(self.chunks)}
        self.learn({word for words in new.values() for word in words if word not in self.words})
        ids = self.words
        for chunk, words in new.items():
            self.chunks[chunk] = ids[words[0]] if len(words) == 1 else b"".join([ids[w] for w in words])
        return [b"".join(map(self.chunks.__getitem__, found)) for found in parts]


_held: Encoder | None = None


def held_encoder(vocabulary: Vocabulary) -> Encoder:
    """The Python process's one encoder, so that a task finds the words of the last one. Another vocabulary replaces it."""
    global _held
    if _held is None or _held.v is not vocabulary:
        _held = None
        _held = Encoder(vocabulary)
    return _held


def read_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """Read a byte-level vocabulary file and send it to the tasks."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(Vocabulary(file.read()))


def encoder(vocabulary: Broadcast, hold: bool = False) -> Callable[[Column], Column]:
    """A column function from a text to (ids, decoded).

    ``ids`` are the text's tokens, packed as little-endian unsigned 32-bit
    integers, and ``decoded`` is what they turn back into. Null and the empty
    text give no ids. Special tokens written out in a text count as such. With
    ``hold``, encoded words stay in the workers' memory between tasks: faster,
    if nothing else needs that memory later.
    """

    def begin() -> Callable[[list[str]], pd.DataFrame]:
        own = held_encoder(vocabulary.value) if hold else Encoder(vocabulary.value)

        def work(texts: list[str]) -> pd.DataFrame:
            ids = own.encode(texts)
            return pd.DataFrame({"ids": ids, "decoded": list(map(own.v.decode, ids))}, dtype=object)

        return work

    return per_text("ids binary, decoded string", begin)


def decoder(vocabulary: Broadcast) -> Callable[[Column], Column]:
    """A column function from packed ids to text. Bytes that aren't valid UTF-8 become U+FFFD; null gives the empty text."""

    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([vocabulary.value.decode(ids or b"") for ids in batch], dtype=object)

    return F.pandas_udf(decode, "string").asNondeterministic()


def encode_documents(docs: DataFrame, path: str) -> DataFrame:
    """Add ``token_ids`` (packed), or replace it, for every document."""
    return docs.withColumn("token_ids", encoder(read_vocabulary(docs.sparkSession, path))("text")["ids"])


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_tokens(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Number of tokens of every document, and checksums of its ids and of the text decoded from them."""
    encode = encoder(read_vocabulary(spark, path or default_vocabulary()), hold=True)
    return table(spark, folder, "documents").select("doc_id", encode("text").alias("t")).select(
        "doc_id", F.expr("octet_length(t.ids) div 4").alias("n_tokens"), F.sha2("t.ids", 256).alias("ids_sha256"),
        F.sha2(F.col("t.decoded").cast("binary"), 256).alias("decoded_sha256"))
