"""Every query with reference SQL matches it, on the small scale and on the odd tables."""

from __future__ import annotations

import pytest

import support
from brume import runs
from brume.oracles import ORACLE_SQL

# The correlation is accepted within 0.001 of the exactly rounded value.
TOLERANCE = {"pm_correlation": 0.0011}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_query_matches_reference_sql(spark, name, scale):
    folder = support.data_dir(scale)
    got = support.rows_of_spark(getattr(runs, name)(spark, folder))
    want = support.rows_of_duck(support.duck(folder), ORACLE_SQL[name])
    problems = support.compare(got, want, tol=TOLERANCE.get(name, 1e-9))
    assert not problems, "\n".join(problems)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_readings_per_city_within_five_percent(spark, scale):
    from brume.operators.readings import FLATTEN_READINGS_SQL

    folder = support.data_dir(scale)
    got = {r["abbr"]: r["n_times"] for r in runs.approx_readings_per_city(spark, folder).collect()}
    exact = dict(support.duck(folder).sql(
        f"SELECT abbr, count(DISTINCT timestamp_utc) FROM ({FLATTEN_READINGS_SQL}) GROUP BY abbr").fetchall())
    assert set(got) == set(exact)
    assert all(abs(got[a] - exact[a]) <= 0.05 * exact[a] for a in exact)
