"""Route merging and timetable extension against SQL, and that a second run finds nothing."""

import pytest

from seatwise.operators import timetable as TT
from seatwise.sources.tables import load_tables
from tests.compare import assert_same_rows
from tests.conftest import duck_for, sf_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("run,sql", [(TT.run_merge_duplicate_routes, TT.MERGE_DUPLICATE_ROUTES_SQL),
                                     (TT.run_extend_timetable, TT.EXTEND_TIMETABLE_SQL)], ids=["merge", "extend"])
def test_timetable_matches_sql(spark, folder, run, sql):
    assert_same_rows(run(spark, sf_dir(folder)), duck_for(sf_dir(folder)), sql)


def test_second_runs_change_nothing(spark):
    t = load_tables(spark, sf_dir("sf0.01"))
    merged, _ = TT.merge_duplicate_routes(t)
    assert TT.merge_duplicate_routes(merged)[1].where("size(merged_ids) > 0").count() == 0
    longer, new = TT.extend_timetable(t)
    assert new.count() > 0 and TT.extend_timetable(longer)[1].count() == 0
