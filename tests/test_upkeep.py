import pytest

from convoy.plans import trip_tables, upkeep
from convoy.sources.dumps import load_dump
from convoy.sources.tables import SCHEMAS
from tests.conftest import assert_same_rows, data_dir

CASES = [
    (upkeep.maintenance_backlog_job, upkeep.MAINTENANCE_BACKLOG_SQL),
    (upkeep.repeat_repairs_job, upkeep.REPEAT_REPAIRS_SQL),
    (upkeep.distance_since_service_job, upkeep.DISTANCE_SINCE_SERVICE_SQL),
    (trip_tables.build_trip_mart_job, trip_tables.BUILD_TRIP_MART_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb_sql(spark, duck, sf, job, sql):
    base = data_dir(sf)
    assert_same_rows(job(spark, base), duck(base), sql)


def test_dump_lines_that_do_not_fit_are_set_aside(spark, tmp_path):
    # Made-up lines, some damaged on purpose.
    lines = ["1\t2\t2024-01-02 03:04:05.000006\t7.50\ta\\\\tb\\tc\\n é", "2\t\\N\t\\N\t\\N\t\\N", "3\t2\t2024-01-01\t1.00\t",
             "x\t2\t2024-01-01\t1.00\tbad key", "5\t2\t2024-02-30\t1.00\tbad day", "6\t2\t2024-01-01\t1.00"]
    (tmp_path / "dump.txt").write_text("\n".join(lines) + "\n", encoding="utf-8")
    rows = load_dump(spark, str(tmp_path / "dump.txt"), SCHEMAS["maintenance"], str(tmp_path / "out")).collect()
    assert [r.problem for r in rows] == [None, None, None, "maintenance_id", "maintenance_date", "description"]
    assert [r.description for r in rows] == ["a\\tb\tc\n é", None, "", "bad key", "bad day", None]
    assert rows[0].maintenance_date.microsecond == 6 and rows[4].maintenance_date is None
    assert spark.read.parquet(str(tmp_path / "out/rows")).count() == 3
    assert sorted(r.value for r in spark.read.text(str(tmp_path / "out/damaged")).collect()) == sorted(lines[3:])
