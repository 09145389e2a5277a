"""Every query with reference SQL returns the same rows as that SQL run in DuckDB.

The reference SQL is written with plain range joins and band self-joins, so
this checks the tiled joins, offset scatters and distributed ranking.  The
odd tables add NULLs, repeated rows and repeated keys.
"""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from geoheat import jobs
from geoheat.plans.reference_sql import REFERENCE_SQL

TABLES = ("taxi_trips", "zone_rects", "trip_files", "study_windows")


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return v.isoformat().replace("T", " ")
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def _same(a, b):
    if len(a) != len(b):
        return False
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, float):
                if abs(x - y) > 1e-6 * max(1.0, abs(x), abs(y)):
                    return False
            elif x != y:
                return False
    return True


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_dir):
    folder = os.path.join(data_dir, request.param)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return folder, con


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_query_matches_reference(spark, tables, name):
    folder, con = tables
    df = getattr(jobs, name)(spark, folder)
    result = con.execute(REFERENCE_SQL[name])
    assert df.columns == [d[0] for d in result.description]
    assert _same(_rows(df.collect()), _rows(result.fetchall()))
