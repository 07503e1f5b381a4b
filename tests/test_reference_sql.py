"""Every job with reference SQL returns the same rows as DuckDB over the same tables."""

import os

import pytest

from tests.compare import compare, duck
from trustlens import jobs
from trustlens.reference_sql import ORACLE_SQL

CASES = sorted(ORACLE_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_job_matches_reference_sql(spark, data_root, name, folder):
    data_dir = os.path.join(data_root, folder) if folder != "odd" else os.path.join(
        os.path.dirname(data_root.rstrip("/")), "odd") if not os.path.isdir(os.path.join(data_root, "odd")) \
        else os.path.join(data_root, "odd")
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} tables")
    df = getattr(jobs, name)(spark, data_dir)
    problems = compare(df, duck(data_dir), ORACLE_SQL[name])
    assert not problems, "\n".join(problems)
