"""Consecutive id assignment equals numbering the whole log in order."""

import random

from pyspark.sql import functions as F

from seatwise.operators.ids import assign_ids, running_count


def test_running_count_matches_a_serial_count(spark):
    rng = random.Random(3)
    # sparse, clustered seqs: most values packed in a narrow range, a few far away
    seqs = sorted(set([rng.randrange(1000, 1400) for _ in range(300)]
                      + [rng.randrange(10 ** 12, 10 ** 12 + 50) for _ in range(20)] + [5]))
    rows = [(s, rng.random() < 0.4) for s in seqs]
    df = spark.createDataFrame(rows, "seq long, ok boolean")
    got = {r.seq: r.n_upto for r in running_count(df, F.col("ok"), buckets=16).collect()}
    n, want = 0, {}
    for s, ok in rows:
        n += ok
        want[s] = n
    assert got == want


def test_assign_ids_skips_refused_rows(spark):
    df = spark.createDataFrame([(1, True), (2, False), (3, True), (7, True)], "seq long, ok boolean")
    got = {r.seq: r.new_id for r in assign_ids(df, F.col("ok"), 100).collect()}
    assert got == {1: 101, 2: None, 3: 102, 7: 103}


def test_empty_log(spark):
    df = spark.createDataFrame([], "seq long, ok boolean")
    assert running_count(df, F.col("ok")).count() == 0
