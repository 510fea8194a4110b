"""Every job with reference SQL returns the same rows as that SQL, on real and on odd tables."""

from __future__ import annotations

import pytest

from compare import diff, duck, duck_rows, spark_rows
from loglens.plans.catalog import JOBS
from loglens.plans.reference_sql import reference_sql

SQL = reference_sql()
FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, data_dir, folder, name):
    root = data_dir / folder
    if not root.exists():
        pytest.skip(f"no {folder} tables")
    df = JOBS[name](spark, str(root))
    cols, expected = duck_rows(duck(str(root)), SQL[name], name)
    got = spark_rows(df, name)
    assert df.columns == cols
    assert got == expected, diff(got, expected)


def test_every_reference_sql_names_a_job():
    assert set(SQL) <= set(JOBS)
