import pytest

from cardstream.plans import landing, streams
from tests.duck import same_rows

LANDING = [
    ("record_numbering", landing.RECORD_NUMBERING_SQL),
    ("dedupe_csv_lines", landing.DEDUPE_CSV_LINES_SQL),
    ("validate_csv_rows", landing.VALIDATE_CSV_ROWS_SQL),
]


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("name,sql", LANDING, ids=[c[0] for c in LANDING])
def test_landing_job_matches_duckdb_sql(spark, request, which, name, sql):
    data_dir = request.getfixturevalue(which)
    same_rows(getattr(landing, name)(spark, data_dir), data_dir, sql)
