import hashlib
from collections import defaultdict

from pyspark.sql import functions as F

from seatwise.llm.exact_dedup import absorb_documents, deduplicate, read_state
from tests.llm.corpus import odd_texts, written


def expected(texts):
    groups = defaultdict(list)
    for i, t in enumerate(texts):
        groups[t or ""].append(i)
    return {i: (max(ids), len(ids), i == max(ids), hashlib.sha256(t.encode()).hexdigest())
            for t, ids in groups.items() for i in ids}


def as_dict(df):
    return {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"], r["text_sha256"]) for r in df.collect()}


def test_matches_grouping_by_text(spark, tmp_path):
    texts = odd_texts()
    folder = written(tmp_path / "in", texts, files=3)
    got = deduplicate(spark, f"{folder}/documents.parquet", str(tmp_path / "state"), files_per_batch=1)
    assert as_dict(got) == expected(texts)


def test_a_column_may_be_named_like_file_details(spark, tmp_path):
    docs = spark.createDataFrame([(1, "a", "x"), (2, "a", None)], "doc_id long, text string, _metadata string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    got = deduplicate(spark, f"{tmp_path}/documents.parquet", str(tmp_path / "state"))
    assert {k: v[:3] for k, v in as_dict(got).items()} == {1: (2, 2, False), 2: (2, 2, True)}


def test_texts_with_one_digest_are_told_apart(spark, tmp_path):
    texts = odd_texts()
    folder = written(tmp_path / "in", texts, files=2)
    weak = lambda text: F.length(text).cast("string")
    got = deduplicate(spark, f"{folder}/documents.parquet", str(tmp_path / "state"), digest=weak)
    assert as_dict(got) == expected(texts)


def test_state_survives_a_restart_and_takes_new_files_only(spark, tmp_path):
    folder = written(tmp_path / "in", ["a", "b", "a"])
    source, state = f"{folder}/documents.parquet", str(tmp_path / "state")
    absorb_documents(spark, source, state)
    more = written(tmp_path / "more", ["b", "c"], ids=[10, 11])
    (tmp_path / "in/documents.parquet/later.parquet").write_bytes(
        (tmp_path / "more/documents.parquet/part-00000.parquet").read_bytes())
    absorb_documents(spark, source, state)
    got = {(r["keeper"]["doc_id"], r["copies"]) for r in read_state(spark, state).collect()}
    assert more and got == {(2, 2), (10, 2), (11, 1)}


def test_repeated_rows_null_ids_and_empty_table(spark, tmp_path):
    folder = written(tmp_path / "in", ["a", "a", "a", "b"], ids=[7, 7, None, None])
    got = deduplicate(spark, f"{folder}/documents.parquet", str(tmp_path / "state")).collect()
    assert sorted((str(r["doc_id"]), str(r["keep_id"]), r["group_size"]) for r in got) == [
        ("7", "7", 3), ("7", "7", 3), ("None", "7", 3), ("None", "None", 1)]
    assert sum(r["kept"] for r in got) == 2
    none = written(tmp_path / "none", [])
    assert deduplicate(spark, f"{none}/documents.parquet", str(tmp_path / "s2")).count() == 0
