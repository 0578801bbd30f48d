"""Asking for a few keys gives the same rows as filtering the full result."""

import pytest

from seatwise.operators import integrity
from seatwise.sources.tables import load_tables
from tests.compare import rows_of_spark
from tests.conftest import sf_dir


def test_dependents_of_a_few_parents(spark):
    t = load_tables(spark, sf_dir("odd"))
    ids = spark.createDataFrame([(1,), (2,)], "route_id bigint")
    want = integrity.dependent_counts(t).where("parent_table = 'routes' AND parent_id IN (1, 2)")
    got = integrity.dependent_counts(t, "routes", ids)
    assert sorted(rows_of_spark(got)) == sorted(rows_of_spark(want)) != []
