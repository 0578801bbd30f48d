import math
from collections import Counter, defaultdict

import pytest

from seatwise.llm.mixing import draw_mix, mix_documents, source_weights
from tests.llm.corpus import frame, odd_texts


def weights(spark, tokens, **options):
    totals = spark.createDataFrame(list(tokens.items()), "source string, tokens long")
    return {r["source"]: (r["weight"], r["repeats"]) for r in source_weights(totals, **options).collect()}


def test_repetition_limit_is_met_by_the_flattest_mix(spark):
    got = weights(spark, {"a": 9000, "b": 900, "c": 100}, max_repeats=3)
    assert got["a"][1] == pytest.approx(1) and got["c"][1] == pytest.approx(3, rel=1e-3)
    assert sum(w for w, _ in got.values()) == pytest.approx(1)
    exponent = 1 - math.log(3) / math.log(90)
    assert got["a"][0] / got["b"][0] == pytest.approx(10 ** exponent, rel=1e-3)
    assert weights(spark, {"a": 90, "b": 60}, max_repeats=3)["b"][0] == pytest.approx(0.5)


def test_target_entropy_is_met(spark):
    for part in (0.7, 0.95):
        got = weights(spark, {"a": 9000, "b": 900, "c": 100}, target_entropy=part)
        assert -sum(w * math.log(w) for w, _ in got.values()) == pytest.approx(part * math.log(3), abs=1e-3)


def test_blocks_have_the_target_weights_and_budgets_are_exact(spark):
    texts = [f"{k} " + "w " * (k % 20) for k in range(6000)]
    sources = [["big", "big", "big", "big", "small", None][k % 6] for k in range(6000)]
    docs = frame(spark, texts, sources=sources).selectExpr("*", "1 AS pass", "2 AS cell", "3 AS tokens")
    rows = draw_mix(docs, max_repeats=2.5, block_tokens=10000).collect()
    drawn, once = Counter(), Counter()
    for r in rows:
        drawn[r["source"]] += r["tokens"]
        once[r["source"]] += r["tokens"] if r["pass"] == 0 else 0
    assert {r["row_id"] for r in rows if r["pass"] == 0} == set(range(6000))
    weight = {r["source"]: r["weight"] for r in rows}
    for s, n in drawn.items():
        assert n / sum(drawn.values()) == pytest.approx(weight[s], abs=0.002)
        assert n / once[s] <= 2.5 + 30 / once[s]
    blocks = defaultdict(Counter)
    slots = defaultdict(list)
    for r in rows:
        blocks[r["block"]][r["source"]] += r["tokens"]
        slots[r["block"]].append(r["slot"])
    assert len(blocks) > 5
    assert all(b[s] / sum(b.values()) == pytest.approx(weight[s], abs=0.02) for b in blocks.values() for s in weight)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_text_without_spaces_counts_by_its_length(spark):
    docs = frame(spark, ["ที่นั่ง" * 700, "a b"], sources=["th", "en"])
    tokens = {r["source"]: r["tokens"] for r in draw_mix(docs).collect()}
    assert tokens["th"] > 1000 and tokens["en"] == 2


def test_documents_come_as_often_as_drawn(spark):
    texts = odd_texts()
    docs = frame(spark, texts, sources=["a" if k % 5 else None for k in range(len(texts))])
    got = Counter(r["doc"]["doc_id"] for r in mix_documents(docs).collect())
    want = Counter(r["row_id"] for r in draw_mix(docs).collect())
    assert got == want and set(got) == set(range(len(texts)))


def test_repeated_rows_null_ids_and_empty_table(spark):
    docs = frame(spark, ["a b", "a b", None], [1, 1, None])
    assert sorted(str(r["doc"]["doc_id"]) for r in mix_documents(docs).collect()) == ["1", "1", "None"]
    assert draw_mix(docs.limit(0)).count() == 0
