import random
import re

import numpy as np
import pytest
import xxhash

from seatwise.llm import simhash
from seatwise.llm.simhash import GrayIndex, fingerprint, gray_rank, near_duplicates
from tests.llm.corpus import frame, odd_texts


def plain_fingerprint(text, n=4):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    shingles = [" ".join(words[i:i + n]) for i in range(len(words) - n + 1)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, distance):
    group = {i: i for i in prints}

    def top(i):
        while group[i] != i:
            i = group[i]
        return i
    ids = sorted(prints)
    for a in ids:
        for b in ids:
            if a < b and (prints[a] ^ prints[b]).bit_count() <= distance and top(a) != top(b):
                group[max(top(a), top(b))] = min(top(a), top(b))
    return {i: top(i) for i in ids}


def test_fingerprint_follows_its_definition():
    for text in odd_texts():
        assert fingerprint(text or "") == plain_fingerprint(text)


def test_gray_rank_inverts_the_gray_code():
    n = np.arange(1000, dtype=np.uint64)
    assert (gray_rank(n ^ (n >> np.uint64(1))) == n).all()


def test_index_finds_exactly_the_close_pairs_of_each_file():
    r = np.random.default_rng(3)
    centre = r.integers(0, 2 ** 63, 20, dtype=np.uint64)
    flips = np.bitwise_or.reduce(np.uint64(1) << r.integers(0, 64, (600, 4), dtype=np.uint64), axis=1)
    prints, file = centre[r.integers(0, 20, 600)] ^ flips, r.integers(0, 5, 600)
    got = {tuple(sorted(p)) for i, j in GrayIndex(file, prints).links(4) for p in zip(i.tolist(), j.tolist())}
    want = {(a, b) for a in range(600) for b in range(a + 1, 600)
            if file[a] == file[b] and int(prints[a] ^ prints[b]).bit_count() <= 4}
    assert got == want and want


@pytest.mark.parametrize("hot", [8192, 8])
def test_groups_match_comparing_all(spark, monkeypatch, hot):
    monkeypatch.setattr(simhash, "HOT_FILE", hot)
    r = random.Random(2)
    texts = odd_texts()
    for base in [t for t in texts if t and len(t.split()) > 60][:6]:
        for _ in range(8):
            words = base.split(" ")
            words[r.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
    docs = frame(spark, texts).selectExpr("*", "1 AS print", "2 AS node", "3 AS component")
    got = {r["doc_id"]: (r["print"] % 2 ** 64, r["component_id"]) for r in near_duplicates(docs).collect()}
    prints = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    groups = plain_groups(prints, 4)
    assert got == {i: (prints[i], groups[i]) for i in prints}


def test_null_ids_repeated_rows_and_empty_table(spark):
    docs = frame(spark, ["a b", "a b", "a b", None], [5, 5, None, None])
    got = sorted((str(r["doc_id"]), str(r["component_id"])) for r in near_duplicates(docs).collect())
    assert got == [("5", "5"), ("5", "5"), ("None", "None"), ("None", "None")]
    assert near_duplicates(docs.limit(0)).count() == 0
