import random
from collections import Counter

import numpy as np
import pytest

from seatwise.llm import substring_dedup
from seatwise.llm.substring_dedup import Anchors, drop_repeated_passages, front_code, front_decode, merge_runs
from tests.llm.corpus import frame, odd_texts


def expected(texts, window):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + window] for d in data for i in range(len(d) - window + 1))
    out = []
    for d in data:
        gone = np.zeros(len(d) + 1, bool)
        for i in range(len(d) - window + 1):
            if seen[d[i:i + window]] > 1:
                gone[i:i + window] = True
        spans = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        out.append((len(d), int(gone.sum()), spans, bytes(b for b, g in zip(d, gone) if not g)))
    return out


def mixed_texts():
    """Invented texts: shared passages at every offset, edited copies, periodic text."""
    r = random.Random(9)
    word = lambda: "".join(r.choice("aeiouklmnstüé ") for _ in range(r.randint(1, 9)))
    prose = lambda n: " ".join(word() for _ in range(n))
    shared = [prose(14), prose(9), prose(40)]
    texts = odd_texts()[:60]
    for k in range(150):
        parts = [prose(r.randint(0, 30)), r.choice(shared)[r.randint(0, 9):], prose(r.randint(0, 12))]
        texts.append("".join(parts))
    for base in texts[70:85]:
        at = r.randrange(len(base))
        texts.append(base[:at] + "#" + base[at + 1:])
    return texts + ["ab" * 60, "ab" * 45 + "c", "x" * 100, shared[2] * 3]


@pytest.mark.parametrize("window, run_bytes, rows", [(40, 48_000_000, 20000), (25, 4000, 50)])
def test_matches_comparing_every_string(spark, monkeypatch, window, run_bytes, rows):
    monkeypatch.setattr(substring_dedup, "RUN_BYTES", run_bytes)
    monkeypatch.setattr(substring_dedup, "MERGE_ROWS", rows)
    texts = mixed_texts()
    docs = frame(spark, texts).selectExpr("*", "'x' AS kept", "1 AS row_id", "2 AS ranges")
    got = {r["doc"]["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"]))
           for r in drop_repeated_passages(docs, window).collect()}
    assert got == dict(enumerate(expected(texts, window)))


def test_anchors_depend_on_the_window_alone():
    data = mixed_texts()[64].encode() * 2
    a = Anchors(data, 40)
    assert a.first[0] == 0 and a.last[-1] == len(data) - 40 and (a.first[1:] == a.last[:-1] + 1).all()
    for k, (first, last) in enumerate(zip(a.first, a.last)):
        for x in (int(first), int(last)):
            assert Anchors(data[x:x + 40], 40).at[0] + x == a.at[k]


def test_runs_merge_in_order_with_true_common_prefixes():
    r = random.Random(3)
    runs = [sorted(bytes(r.choices(b"ab", k=r.randint(0, 12))) for _ in range(n)) for n in (0, 1, 50, 70, 3)]
    got = list(merge_runs([front_decode(*front_code(run)) for run in runs]))
    strings = [s for _, _, s in got]
    assert strings == sorted(s for run in runs for s in run)
    for before, (_, shared, s) in zip(strings, got[1:]):
        assert s[:shared] == before[:shared] and (shared == min(len(s), len(before)) or s[shared] != before[shared])


def test_repeated_rows_null_ids_and_empty_table(spark):
    text = "It is the same long sentence again, word for word."
    docs = frame(spark, [text, text, text, None, "short"], [1, 1, None, None, 2])
    assert sorted(r["n_removed"] for r in drop_repeated_passages(docs, 30).collect()) == [0, 0, 50, 50, 50]
    assert drop_repeated_passages(docs.limit(0), 30).count() == 0
