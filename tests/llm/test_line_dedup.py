import string
from collections import Counter

from pyspark.sql import functions as F

from seatwise.llm.line_dedup import LineRuns, drop_common_lines
from tests.llm.corpus import frame, odd_texts

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def key(line):
    return line.strip(" \t\n\x0b\x0c\r").translate(LOWER)


def expected(texts, min_docs):
    seen = Counter(k for t in texts for k in {key(x) for x in (t or "").split("\n")} if k)
    out = []
    for t in texts:
        lines = (t or "").split("\n")
        kept = [x for x in lines if not (key(x) and seen[key(x)] >= min_docs)]
        out.append((len(lines), len(lines) - len(kept), "\n".join(kept)))
    return out


def test_matches_counting_every_line(spark):
    texts = odd_texts()
    docs = frame(spark, texts).selectExpr("*", "'x' AS kept", "'y' AS lines", "0 AS k1", "0 AS row_id")
    for batches in (1, 5):
        got = drop_common_lines(docs, min_docs=10, batches=batches).collect()
        assert ({r["doc"]["doc_id"]: (r["n_lines"], r["n_dropped"], r["kept"]) for r in got}
                == dict(enumerate(expected(texts, 10))))
    assert any(n for _, n, _ in expected(texts, 10))


def test_repeated_rows_are_one_document(spark):
    docs = frame(spark, ["same\nx", "same\nx", "same\ny", None], [1, 1, 2, None])
    got = drop_common_lines(docs, min_docs=2, batches=2).collect()
    assert sorted((r["kept"], r["n_dropped"]) for r in got) == [("", 0), ("x", 1), ("x", 1), ("y", 1)]
    assert drop_common_lines(docs.limit(0)).count() == 0


def test_copies_can_count_once(spark):
    docs = frame(spark, ["own line\nshared"] * 12 + ["other\nshared", None])
    kept = lambda **how: sorted(r["kept"] for r in drop_common_lines(docs, min_docs=2, **how).collect())
    assert kept() == [""] * 13 + ["other"]
    assert kept(copies_count_once=True) == ["", "other"] + ["own line"] * 12


def test_runs_are_compacted_and_settled_lines_are_not_added_again(spark):
    runs = LineRuns(min_docs=2, fan_in=2)
    batch = lambda ids: spark.createDataFrame([(7, 7, i, i) for i in ids] + [(i, i, i, i) for i in ids],
                                              "k1 long, k2 long, row_id long, row_hash long")
    for ids in ([1, 2], [3, 4], [5, 6]):
        runs.add(batch(ids))
    assert [len(level) for level in runs.levels] == [1, 1]
    assert runs.levels[0][0].where(F.col("k1") == 7).count() == 0
    assert [r["k1"] for r in runs.frequent().collect()] == [7]
