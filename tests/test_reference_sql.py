"""Each query against its reference SQL, run by DuckDB over the same feeds.

Both the clean small data set and the one seeded with nulls, repeats and repeated
keys are checked.
"""

from __future__ import annotations

from pathlib import Path

import pytest

from fieldforce.plans import jobs
from tests.conftest import assert_rows_equal, data_root, duck_views

LIBRARY = Path(jobs.__file__).resolve().parents[1]
# Every query with reference SQL: the SQL file lives beside the query's code.
SQL_FILES = {p.stem: p for p in sorted((LIBRARY / "operators").glob("*.sql"))}
for folder, names in {
    "plans": ("upsert_prescriptions", "prepare_commercial_tables", "publish_results", "refresh_dashboard_tables"),
    "sources": ("load_raw_feeds", "replace_named_table"),
}.items():
    for name in names:
        SQL_FILES[name] = LIBRARY / folder / f"{name}.sql"
SQL_FILES["run_sql_file"] = LIBRARY / "plans" / "territory_specialty_revenue.sql"
NAMES = sorted(SQL_FILES)
DATASETS = ("sf0.001", "odd")


@pytest.fixture(scope="module", params=DATASETS)
def dataset(request):
    folder = data_root() / request.param
    if not folder.exists():
        pytest.skip(f"{folder} is missing")
    return folder, duck_views(folder)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, dataset, name):
    folder, con = dataset
    df = getattr(jobs, name)(spark, str(folder))
    sql = SQL_FILES[name].read_text()
    cursor = con.execute(sql)
    expected_cols = [d[0] for d in cursor.description]
    expected = cursor.fetchall()
    assert df.columns == expected_cols
    assert_rows_equal(df.collect(), expected, df.columns)
