"""Collocations against a brute-force version on small made-up texts."""

import random
import re
from collections import Counter, defaultdict
from pathlib import Path

import pytest

from routebook.llm import collocations
from routebook.session import checkpoint_root

WORDS = ["New", "york", "times", "the", "a", "of", "É", "x-ray"]


def brute_force(rows, least, top):
    counts, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            for n in range(1, 5):
                for i in range(len(words) - n + 1):
                    counts[lang][tuple(words[i:i + n])] += 1
    out = []
    for lang, f in counts.items():
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        best = []
        for p, a in often.items():
            inside = lambda q: any(q[i:i + len(p)] == p for i in range(len(q) - len(p) + 1))
            if not any(len(q) > len(p) and inside(q) and 100 * b >= 80 * a for q, b in often.items()):
                score, k = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                best.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(best)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("least,top", [(3, 1000), (12, 7)])
def test_collocations_match_brute_force(spark, least, top):
    rng = random.Random(4)
    gap = lambda: rng.choice([" ", " ", " ", " ", "\t ", ". ", "?!", "\n \n", " , "])
    rows = []
    for i in range(60):
        words = [rng.choice(WORDS) if rng.random() < 0.7 else "New York Times" for _ in range(rng.randint(0, 40))]
        rows.append(("".join(w + gap() for w in words), rng.choice(["en", "en", "fr", None])))
    rows += [(None, "en"), ("", None), (".,\n", "de"), ("solo", "es"), ("the " * 500, "en"), rows[0]]
    docs = spark.createDataFrame([(*r, 1, "w") for r in rows], "text string, lang string, row int, word string")
    got = collocations.collocations(docs, least, top=top)
    assert sorted(tuple(r) for r in got.collect()) == brute_force(rows, least, top)


def test_no_documents_give_no_phrases(spark):
    assert collocations.collocations(spark.createDataFrame([], "text string, lang string")).isEmpty()


def test_what_is_stored_does_not_grow_with_repeated_texts(spark):
    root = Path(checkpoint_root(spark))
    stored = lambda: sum(f.stat().st_size for f in root.rglob("*.parquet") if f.is_file())
    rng = random.Random(5)
    texts = [(" ".join(rng.choices(WORDS, k=300)), "en") for _ in range(20)]
    grown = []
    for times in (1, 40):
        before = stored()
        collocations.collocations(spark.createDataFrame(texts * times, "text string, lang string").coalesce(2), 30 * times).collect()
        grown.append(stored() - before)
    assert grown[1] < 1.5 * grown[0]
