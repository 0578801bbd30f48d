"""Collocations against a plain count of every phrase."""

import random
import re
from collections import Counter, defaultdict
from unittest.mock import patch

import numpy as np
import pyarrow as pa

from seatwise.llm import collocations as c
from tests.llm.corpus import odd_texts

SCHEMA = "doc_id long, lang string, text string, a long, phrase string, n long"


def plainly(rows, least, most_words, share, top):
    counts, total, out = defaultdict(Counter), Counter(), []
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = [w for w in re.split("[ \t]+", piece) if w]
            total[lang] += len(words)
            for k in range(1, most_words + 1):
                counts[lang].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        covered = {p[i:j] for p, a in found.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                   if j - i < len(p) and 100 * a >= share * f[p[i:j]]}
        kept = []
        for p, a in found.items():
            if p not in covered:
                score, cut = min((10 ** 6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                kept.append((-score, -a, " ".join(p).encode(), f[p[:cut]], f[p[cut:]]))
        out += [(lang, i + 1, p.decode(), -a, l, r, total[lang], -s)
                for i, (s, a, p, l, r) in enumerate(sorted(kept)[:top])]
    return sorted(out)


def invented(n):
    """Texts with common and rare words, fixed phrases and all piece ends."""
    r = random.Random(8)
    words = ["the", "bus", "Bus", "นั่ง", "é", "É", "seat", "late", "a\x1cb"] + [f"w{i}" for i in range(60)]
    texts = odd_texts()
    for _ in range(n):
        parts = []
        for _ in range(r.randint(0, 80)):
            word = words[min(int(r.expovariate(0.12)), len(words) - 1)]
            parts.append(r.choice([word] * 6 + ["night bus to", "New  York\tCity"]) + r.choice([" "] * 9 + list(".,;:!?\n\r\x0b\x0c")))
        texts.append("".join(parts))
    return [(r.choice(["en", "en", "th", None, "und"]), t) for t in texts]


def test_equals_a_plain_count(spark):
    rows = invented(300)
    docs = spark.createDataFrame([(i, lang, t, 1, "x", 2) for i, (lang, t) in enumerate(rows)], SCHEMA).repartition(5)
    for settings in ((10, 3, 50, 2000), (4, 4, 60, 30), (3, 2, 50, 5)):
        got = sorted(tuple(r) for r in c.collocations(docs, *settings).collect())
        assert len(got) > 10
        assert got == plainly(rows, *settings)


def batches(rows):
    yield pa.RecordBatch.from_pydict({"lang": [r[0] or "und" for r in rows], "text": [(r[1] or "").encode() for r in rows]})


def test_cutting_long_texts_keeps_all_pieces():
    rows = [("en", "one two. three, four five! " * 50 + "no end " * 40), ("th", ""), ("en", "...")]
    words = []
    with patch.object(c, "BLOCK_BYTES", 40), patch.object(c, "block_numbers", lambda: iter(range(10 ** 6))):
        for b in c.word_blocks(batches(rows)):
            names = b.column("words")[0].as_py()
            words += ["." if k < 0 else names[k] for k in np.frombuffer(b.column("stream")[0].as_py(), np.int32)]
    text = rows[0][1]
    assert [w for w in words if w != "."] == re.findall("[a-z]+", text)
    assert [p.split() for p in " ".join(words).split(".") if p.strip()] == [p.split() for p in re.split("[.,!]", text) if p.strip()]


def test_dense_and_sparse_tiles_count_alike():
    r = np.random.default_rng(1)
    left, right = (np.minimum(r.pareto(0.3, 900_000) * 50, 2 ** 31 - 1).astype(np.int64) for _ in range(2))
    got = c.count_tiles(left, right)
    code, n = np.unique(left << 31 | right, return_counts=True)
    order = np.argsort(got[0])
    assert (got[0][order] == code).all() and (got[1][order] == n).all()


def test_no_frequent_phrases(spark):
    docs = spark.createDataFrame([(1, "en", "a b", 1, "x", 2), (None, None, None, None, None, None)], SCHEMA)
    assert c.collocations(docs).count() == c.collocations(docs.limit(0)).count() == 0
