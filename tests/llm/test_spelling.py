"""Spelling variants against a brute-force version on small made-up words."""

import random

import pytest

from routebook.llm import spelling

LETTERS = "abenrtshxé"


def differ_by_one(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def brute_force(counts):
    forms = {}
    for word, n in counts.items():
        near = sorted((-m, other) for other, m in counts.items() if differ_by_one(word, other))
        top = near[0] if near and -near[0][0] >= 10 * n else None
        forms[word] = (top and top[1], n, len(near), top and -top[0])
    out = []
    for word, (form, n, near, form_n) in forms.items():
        root = word
        while forms[root][0]:
            root = forms[root][0]
        out.append((word, form, root, n, near, form_n))
    return sorted(out)


@pytest.mark.parametrize("part,leaf", [(120_000, 64), (15, 2)])
def test_variants_match_brute_force(spark, part, leaf, monkeypatch):
    monkeypatch.setattr(spelling, "PART_WORDS", part)
    monkeypatch.setattr(spelling, "LEAF_WORDS", leaf)
    rng = random.Random(6)
    counts = {}
    for _ in range(60):
        word = "".join(rng.choice(LETTERS) for _ in range(rng.randint(7, 10)))
        for n in (5000, 500, 50, 5, 50):
            counts.setdefault(word, n + rng.randint(0, 1))
            i = rng.randrange(len(word))
            word = word[:i] + rng.choice(["", rng.choice(LETTERS), rng.choice(LETTERS) + word[i]]) + word[i + 1:]
    long = "an" * 60
    counts |= {long: 900, long[:50] + "x" + long[51:]: 3, long[:-1]: 80, long + "zz": 2, "x" * 5000: 100, "x" * 4999: 4}
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    got = [tuple(r) for r in spelling.spelling_variants(words).collect()]
    assert sorted(got) == brute_force(counts)


def test_words_are_counted_in_whole_texts(spark):
    texts = ["Letters, LETTERS letters2letters", "École école éCOLEs-École", None, "", "short short", "alonewrd"]
    docs = spark.createDataFrame([(t, "w", 1) for t in texts], "text string, word string, n int")
    got = {r["word"]: r["n"] for r in spelling.word_counts(docs, 5, 2).collect()}
    assert got == {"letters": 4, "École": 2, "short": 2}
    assert spelling.spelling_variants(spelling.word_counts(docs.limit(0))).isEmpty()
