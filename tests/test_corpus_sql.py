"""Corpus profiling jobs against their expected-result SQL, run by DuckDB on the same Parquet."""

from __future__ import annotations

import os

import duckdb
import pytest

from goaltag.plans import corpus


def _rows(rows):
    return sorted((tuple(r) for r in rows),
                  key=lambda t: tuple((v is None, v if v is not None else 0) for v in t))


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("job,sql", [
    (corpus.duplicate_publications, corpus.DUPLICATE_PUBLICATIONS_SQL),
    (corpus.corpus_quality_by_year, corpus.CORPUS_QUALITY_BY_YEAR_SQL),
], ids=["duplicate_publications", "corpus_quality_by_year"])
def test_matches_expected_sql(spark, data_root, folder, job, sql):
    data_dir = os.path.join(data_root, folder)
    got = _rows(job(spark, data_dir).collect())
    con = duckdb.connect()
    con.execute(f"CREATE VIEW patents AS SELECT * FROM read_parquet("
                f"'{os.path.join(data_dir, 'patents.parquet')}')")
    want = _rows(con.execute(sql).fetchall())
    assert got == want and want
