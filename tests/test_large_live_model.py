"""Tests that adding 60,000 unused terms to the live model does not change query results."""

import shutil

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from clickstat.jobs.refresh import refresh_history, refresh_model
from clickstat.learning.descent import DescentSettings
from clickstat.plans import scoring, scoring_sql, streams, streams_sql
from clickstat.plans.inputs import read_impressions, load_live_model
from clickstat.sources.tables import SCHEMAS, read_table
from tests.helpers import assert_same_rows


@pytest.fixture(scope="module")
def large_dir(spark, awkward_dir, tmp_path_factory):
    """Copy the edge-case tables and pad the live model with tokens absent from the data."""
    tables_dir = tmp_path_factory.mktemp("large") / "tables"
    shutil.copytree(awkward_dir, tables_dir)
    terms = pq.read_table(tables_dir / "model_terms.parquet")
    unused = [
        ("live", f"c{n % 26}", f"unused{n}", 0.0, 0.0, 1.0, 0.0) for n in range(60_000)
    ]
    extra_terms = pa.table(list(zip(*unused)), schema=terms.schema)
    pq.write_table(
        pa.concat_tables([terms, extra_terms]), tables_dir / "model_terms.parquet"
    )
    assert not load_live_model(spark, str(tables_dir)).is_inline
    return str(tables_dir)


STATEMENTS = {
    scoring.feature_withholding: scoring_sql.FEATURE_ABLATION,
    streams.stream_scoring: streams_sql.LIVE_SCORES,
    streams.stream_feed_health: streams_sql.FEED_HEALTH,
    streams.stream_model_monitor: streams_sql.MODEL_MONITOR,
}


@pytest.mark.parametrize("query", STATEMENTS, ids=lambda query: query.__name__)
def test_scoring_queries_match_reference_sql(spark, awkward_dir, large_dir, query):
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.read_parquet(f"{awkward_dir}/{name}.parquet").create_view(name)
        assert_same_rows(query(spark, large_dir), conn.sql(STATEMENTS[query]))


def test_refresh_history_matches_small_model(spark, awkward_dir, large_dir, tmp_path):
    def run_refresh(input_dir, output_dir):
        df = read_impressions(spark, input_dir).filter("date(shown_at) < '2025-03-09'")
        terms = read_table(spark, input_dir, "model_terms")
        refresh_model(df, terms, "live", output_dir, DescentSettings(steps=2))
        return refresh_history(spark, output_dir)

    expected = run_refresh(awkward_dir, str(tmp_path / "small"))
    assert_same_rows(run_refresh(large_dir, str(tmp_path / "large")), expected)


def test_online_training_matches_small_model(spark, awkward_dir, large_dir):
    large, small = (
        streams.stream_online_training(spark, d) for d in (large_dir, awkward_dir)
    )
    assert large.count() == small.count() + 60_000
    assert_same_rows(large.filter("token IS NULL OR token NOT LIKE 'unused%'"), small)
