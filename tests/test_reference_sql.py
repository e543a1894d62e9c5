"""Every job with reference SQL gives the same rows as that SQL run by DuckDB on the same tables."""

import pytest

from compare import diff, duck_connection
from conftest import data_dir
from dealflow.operators.reference_sql import available, reference_sql
from dealflow.plans import jobs

NAMES = [n for n in available() if hasattr(jobs, f"run_{n}")]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, scale, name):
    source = data_dir(scale)
    df = getattr(jobs, f"run_{name}")(spark, source)
    cols = [c for c in df.columns if c != "loaded_at"]
    con = duck_connection(source)
    sql = reference_sql(name)
    ref_cols = [c for c in con.sql(sql).columns if c != "loaded_at"]
    assert cols == ref_cols
    quoted = ", ".join(f'"{c}"' for c in ref_cols)
    expected = con.sql(f"SELECT {quoted} FROM ({sql})").fetchall()
    problem = diff(df.select(*cols).collect(), expected)
    assert not problem, problem
