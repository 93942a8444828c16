"""Each text operator against a brute-force version, an exact round trip or held-out labels, on small made-up rows."""

import base64
import hashlib
import os
import random
import re

import numpy as np
import pytest
import zstandard
from pyspark.sql import functions as F

from routebook.llm import arc, bpe, decontaminate, lines, nearest, quality, shards, similar, substrings, toxicity
from routebook.llm.common import staged

WORDS = [a + b for a in ("ka", "lo", "mi", "ne", "ru", "so", "ti", "vu") for b in ("b", "d", "f", "g", "l", "m", "r", "s")]
DOCS = "doc_id long, text string, lang string, n_chars long, score double, row string"


def prose(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Plain texts, exact and near copies, a shared passage, and odd rows: null, empty, long, repeated, without id."""
    rng = random.Random(3)
    texts = ["\n".join(prose(rng, rng.randint(1, 40)) for _ in range(rng.randint(1, 6))) for _ in range(30)]
    base = prose(rng, 200)
    texts += [base, base, base + " end", "start " + base, prose(rng, 20) + base[300:700] + prose(rng, 20)]
    texts += [None, "", " \n\n", "ä" * 60, "x " * 5000, "ä" * 70, "word", "Word"]
    out = [(i, t, "en", None if t is None else len(t), 0.5, "r") for i, t in enumerate(texts)]
    return out + [(None, texts[0], None, None, None, None), out[3], (5, "another text of document five", "en", 1, 1.0, "r")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return staged(spark.createDataFrame(rows, DOCS), "test-docs")


def firsts(rows):
    """One text for each id, as the operators that need an order define it."""
    return sorted({r[0]: r[1] for r in rows if r[0] is not None and r[0] != 5}.items())


def test_similar_texts_match_all_pairs(docs, rows):
    grams = {}
    for _, text, *_ in rows:
        words = re.findall(r"\w+", (text or "").lower())
        if words:
            grams[text] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))}
    links = {a: sum(a != b and len(x & y) >= 0.8 * len(x | y) for b, y in grams.items()) for a, x in grams.items()}
    got = similar.similarity_classes(docs).collect()
    assert len(got) == len(rows)
    by_id = dict(firsts(rows))
    assert all(r["n_links"] == links.get(by_id[r["doc_id"]], 0) for r in got if r["doc_id"] in by_id)
    classes = {r["doc_id"]: r["class_id"] for r in got}
    assert classes[30] == classes[31] == classes[32] == classes[33] == 30
    kept = similar.drop_similar(docs)
    assert kept.columns == docs.columns
    assert {30}.isdisjoint({31, 32, 33} & {r["doc_id"] for r in kept.collect()}) and kept.filter("doc_id IN (31, 32, 33)").isEmpty()


def test_texts_of_candidates_move_packed(spark, docs, rows):
    """However few the candidates, their texts come by a shuffled join and compressed."""
    ids = docs.filter("doc_id IN (30, 34)").select(F.xxhash64("text").alias("text_key"), F.lit(7).alias("group_id"))
    found = similar.placed_texts(docs, ids)
    texts = dict(firsts(rows))
    assert {zstandard.decompress(r["text"]).decode() for r in found.collect()} == {texts[30], texts[34]}
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_repeated_line_runs_match_brute_force(spark):
    rng = random.Random(5)
    parts = ["a" * 5, "b" * 30, "c" * 90, "d" * 170, "", "e" * 60]
    rows = [(i, "\n".join(rng.choice(parts) for _ in range(rng.randint(0, 9)))) for i in range(25)] + [(90, None), (91, "")]
    seen, want = set(), {90: None}
    for i, text in rows:
        if text is None:
            continue
        own, gone, part = set(), set(), text.split("\n")
        for a in range(len(part)):
            for b in range(a + 1, len(part) + 1):
                run = tuple(part[a:b])
                if sum(max(len(x), 8) for x in run) >= 160:
                    gone |= set(range(a, b)) if run in seen or run in own else set()
                    own.add(run)
        seen |= own
        want[i] = "\n".join(x for k, x in enumerate(part) if k not in gone)
    got = lines.without_repeats(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r["row"]["doc_id"]: r["kept_text"] for r in got.collect()} == want


def test_benchmark_hits_match_brute_force(spark):
    rng = random.Random(1)
    items = [(i, prose(rng, n)) for i, n in enumerate([40, 14, 13, 12, 5, 2, 1])] + [(8, None), (9, "..."), (0, prose(rng, 15)), (None, "kab lod")]
    texts = [prose(rng, 100) + " " + text.upper() + ", " + prose(rng, 30) for _, text in items if text] + [None, "", "kab"]
    want = {}
    for i, text in enumerate(texts):
        words, hit, found = decontaminate.words_of(text), set(), set()
        for item, passage in items:
            own = decontaminate.words_of(passage)
            for s in range(max(len(own) - 13, 0) + 1 if own else 0):
                window = own[s:s + 13]
                for at in range(len(words) - len(window) + 1):
                    if words[at:at + len(window)] == window:
                        hit |= set(range(at, at + len(window)))
                        found |= {str(item)} if item is not None else set()
        want[i] = len(words), len(hit), sorted(found)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for block in (10**6, 300):  # in one pass and in several
        got = decontaminate.benchmark_hits(docs, benchmark, block).select("doc_id", "hits", F.expr(decontaminate.N_HIT).alias("n")).collect()
        assert {r["doc_id"]: (r["hits"]["n_words"], r["n"], sorted(r["hits"]["items"])) for r in got} == want


def test_archives_convert_and_read_back(spark, tmp_path):
    page = lambda n, body: f"HTTP/1.1 200 OK\r\nX-Page-Id: {n}\r\n\r\n".encode() + body
    old = b"filedesc://a 0.0.0.0 20200101000000 text/plain 4\n1 0\n\n"
    new = old.replace(b"1 0\n", b"2 0\n")
    one = b"".join(b"http://x/a b 1.2.3.4 2020 text/html %d\n%s\n" % (len(p), p) for p in (page(7, b"same"), page(8, b"\xff\n\r\n"), page(9, b"")))
    two = b"".join(b"http://y/ 1.2.3.4 20200102030405 text/html 200 - - 0 a %d\n%s\n" % (len(p), p) for p in (page(3, b"same"), page(4, b"")))
    files = spark.createDataFrame([("a", old + one), ("b", new + b"no header\n" + two), ("c", b""), ("d", None)], "name string, content binary")
    got = {r["page_id"]: tuple(r)[1:] for r in arc.convert_archives(files).collect()}
    code = lambda b: base64.b32encode(hashlib.sha1(b).digest()).decode()
    assert got == {3: (4, code(b"same"), "response", None), 7: (4, code(b"same"), "revisit", 3), 8: (4, code(b"\xff\n\r\n"), "response", None),
                   4: (0, code(b""), "response", None), 9: (0, code(b""), "revisit", 4)}


def test_shards_hold_every_row_once(docs, rows):
    got = shards.shuffled_shards(docs, 4, bucket_bytes=2000).select("row.*", "shard", "slot").collect()
    assert sorted(map(repr, (tuple(r)[:6] for r in got))) == sorted(map(repr, rows))
    for shard in range(4):
        own = sorted(r["slot"] for r in got if r["shard"] == shard)
        assert own == list(range(len(own)))
    moved = docs.select(shards.shard_of(F.col("doc_id"), 4).alias("a"), shards.shard_of(F.col("doc_id"), 5).alias("b")).collect()
    assert all(r["b"] in (r["a"], 4) for r in moved)


def test_repeated_strings_match_brute_force(docs, rows):
    seen, want = set(), {}
    for i, text in sorted({r[0]: r[1] for r in rows[:-1] if r[0] is not None}.items()):
        data = (text or "").encode()
        starts = [data[s:s + 50] for s in range(len(data) - 49)]
        gone = {s + k for s, x in enumerate(starts) if x in seen for k in range(50)}
        seen |= set(starts)
        want[i] = bytes(b for k, b in enumerate(data) if k not in gone)
    got = substrings.without_repeated_strings(docs.filter("doc_id != 5 OR text NOT LIKE 'another%' OR doc_id IS NULL")).collect()
    assert len(got) == len(rows) - 1
    assert all(bytes(r["kept"]) == want[r["doc_id"]] for r in got if r["doc_id"] is not None)
    assert len(substrings.without_repeated_strings(docs).collect()) == len(rows)


def test_top_products_match_all_pairs(spark):
    rng = np.random.default_rng(2)
    points = np.concatenate([rng.normal(c, 0.05, (60, 6)) for c in (-1, 0, 2)] + [np.ones((20, 6))])
    rows = [(i, [float(x) for x in p]) for i, p in enumerate(points)] + [(900, None), (901, [1.0, None]), (902, [float("nan")] * 6), (None, [1.0] * 6)]
    vectors = nearest.whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    got = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in nearest.top_products(vectors, vectors.filter("vec_id % 10 = 0"), 5, block=7).collect()}
    whole = np.floor(points * 1024).astype(np.int64)
    want = {}
    for q in range(0, len(points), 10):
        order = sorted((-int(whole[q] @ x), i) for i, x in enumerate(whole) if i != q)[:5]
        want |= {(q, k + 1): (i, -s) for k, (s, i) in enumerate(order)}
    assert got == want


def test_tokens_equal_the_library_and_decode_back(docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library, own = Tokenizer.from_file(path), bpe.Encoder(bpe.Vocabulary(open(path, encoding="utf-8").read()))
    rng = random.Random(4)
    signs = ["a", "aa", "the", " ", "\n", "\t", "é", "日本", "😀", "12", "'s", "...", "\x1c", "　", "<|endoftext|>", "²", "tion"]
    texts = ["".join(rng.choice(signs) for _ in range(rng.randint(0, 30))) for _ in range(2000)] + ["a" * 5000]
    for text, ids in zip(texts, own.encode(texts)):
        assert list(memoryview(ids).cast("I")) == library.encode(text, add_special_tokens=False).ids
        assert own.v.decode(ids) == text
    encoded = bpe.encode_documents(docs, path)
    decode = bpe.decoder(bpe.read_vocabulary(docs.sparkSession, path))
    assert encoded.filter(decode("token_ids") != F.coalesce("text", F.lit(""))).isEmpty()


def test_toxic_words_are_found(spark, docs):
    import pandas as pd

    rng = random.Random(6)
    texts = [prose(rng, 80) for _ in range(400)]
    labels = [int(i % 4 == 0) for i in range(400)]
    texts = [t[:100] + " grumpf " + t[100:200] + " grumpfel " + t[200:] if x else t for t, x in zip(texts, labels)]
    model = toxicity.fit_toxicity(pd.DataFrame({"text": texts[:300], "label": labels[:300], "weight": 1.0}))
    held = spark.createDataFrame(list(zip(texts[300:], labels[300:])), "text string, label int")
    got = held.select("text", "label", toxicity.toxicity_of(spark, model)("text").alias("t")).collect()
    assert all((r["t"]["score"] >= 0.3) == bool(r["label"]) for r in got)
    assert {r["text"][s["start"]:s["end"]] for r in got for s in r["t"]["spans"]} == {"grumpf", "grumpfel"}
    assert toxicity.drop_toxic(docs, model).count() == docs.count()
    nothing = toxicity.fit_toxicity(pd.DataFrame({"text": [], "label": [], "weight": []}))
    assert docs.filter(toxicity.toxicity_of(spark, nothing)("text")["score"].isNull()).isEmpty()


def test_bad_lines_lower_quality(spark, docs):
    import pandas as pd

    rng = random.Random(7)
    good = ["\n".join(prose(rng, 20).capitalize() + "." for _ in range(4)) for _ in range(150)]
    bad = [g[:150] + "\n" + "\n".join(prose(rng, 20).upper().replace(" ", "!! ") for _ in range(4)) for g in good]
    frame = pd.DataFrame({"text": good[:100] + bad[:100], "label": [1] * 100 + [0] * 100, "weight": 1.0})
    judge = quality.quality_of(spark, quality.fit_quality(frame))
    held = spark.createDataFrame([(t, x) for x, part in ((1, good), (0, bad)) for t in part[100:]], "text string, label int")
    assert held.filter((judge("text")["score"] >= 0.3) != (F.col("label") == 1)).isEmpty()
    assert docs.filter(judge("text")["score"].isNull()).isEmpty()
    nothing = quality.fit_quality(pd.DataFrame({"text": [], "label": [], "weight": []}))
    assert docs.filter(quality.quality_of(spark, nothing)("text")["score"].isNull()).isEmpty()


def test_empty_tables_give_empty_results(spark, docs):
    none = docs.limit(0)
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert similar.drop_similar(none).isEmpty()
    assert lines.deduplicate_lines(none).isEmpty()
    assert shards.shuffled_shards(none).isEmpty()
    assert substrings.without_repeated_strings(none).isEmpty()
    assert decontaminate.drop_contaminated(docs, benchmark).count() == docs.count()
    assert arc.convert_archives(spark.createDataFrame([], "name string, content binary")).isEmpty()
    vectors = nearest.whole_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>"))
    assert nearest.top_products(vectors, vectors, 3).isEmpty()
