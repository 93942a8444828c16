"""Passage deletion against a brute-force version on small made-up texts."""

import random
import re

import pytest

from routebook.llm import passages

WORDS = ["ab", "cd", "é", "x", "longer-word", "Z.", " y"]


def brute_force(rows, size):
    owners = {}
    for doc, text, *_ in rows:
        words = re.findall("[^\x20\x09-\x0d]+", text or "")
        for i in range(len(words) - size + 1):
            if doc is not None:
                key = tuple(words[i:i + size])
                owners[key] = min(owners.get(key, doc), doc)
    out = []
    for doc, text, *_ in rows:
        words = re.findall("[^\x20\x09-\x0d]+", text or "")
        gone = set()
        for i in range(len(words) - size + 1):
            if doc is not None and owners[tuple(words[i:i + size])] < doc:
                gone |= set(range(i, i + size))
        out.append((doc, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return sorted(out, key=repr)


def result(frame):
    return sorted(((r["doc_id"], r["n_words"], sum(b - a for a, b in r["deleted"]), r["kept"]) for r in frame.collect()), key=repr)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)
    blank = lambda: rng.choice([" ", "  ", "\n", "\t ", "\r\n"])
    text = lambda n: "".join(rng.choice(WORDS) + blank() for _ in range(n))
    shared = text(40)
    texts = [text(rng.randint(0, 60)) for _ in range(40)] + [shared, shared, text(9) + shared + text(9), shared[30:150]]
    texts += [None, "", " \n", "x " * 3000, "x " * 40, "\x0b".join(["é"] * 14), "a" * 5000]
    rows = [(i * 7 % 101, t, "place", 1) for i, t in enumerate(texts)]
    return rows + [(None, shared, None, None), rows[41], (rows[3][0], shared, "twin", 2), (rows[5][0], None, None, None)]


@pytest.mark.parametrize("size", [2, 5, 13])
def test_passages_match_brute_force(spark, rows, size, monkeypatch):
    monkeypatch.setattr(passages, "HELD", 500)
    docs = spark.createDataFrame(rows, "doc_id long, text string, place string, twin int")
    assert result(passages.without_repeated_passages(docs, size)) == brute_force(rows, size)


def test_no_documents_give_no_rows(spark):
    assert passages.without_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).isEmpty()
