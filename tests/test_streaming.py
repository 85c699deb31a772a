"""Tests for streaming jobs with late data, label corrections and batch replay after a failure."""

from dataclasses import replace
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from clickstat.operators.evaluation import loss_report
from clickstat.operators.scoring import Scorer, score
from clickstat.plans import streams
from clickstat.roles import CLICK_LOG, ColumnRoles
from clickstat.sources.files import Folder
from clickstat.sources.tables import SCHEMAS, read_table
from clickstat.sources.versions import Version, VersionedFolder
from clickstat.streaming.attribution import ClickAttribution
from clickstat.streaming.inputs import read_log_stream, read_parquet_stream
from clickstat.streaming.monitor import ModelMonitor
from clickstat.streaming.replay import StreamReplay
from clickstat.streaming.traffic import (
    HourlyClickRate,
    LiveScoring,
    LogIngest,
    TopCategories,
)
from clickstat.streaming.training import OnlineTraining
from tests.brute_force import sigmoid
from tests.helpers import assert_same_rows, collect_tuples

ROLES = replace(CLICK_LOG, numeric=(), categorical=("site",))
MODEL_TERMS = [
    ("m", "bias", None, 1.0, 0.0, 1.0, -1.0),
    ("m", "site", "a", 0.0, 0.0, 1.0, 2.0),
]
FEED_SCHEMA = (
    "impression_id bigint, request_id bigint, shown_at timestamp_ntz, site string"
)
LATE_NIGHT_TIMESTAMP = datetime(2025, 3, 10, 23, 30)


@pytest.fixture
def inbox(spark, table, tmp_path):
    """Return a factory that creates a Parquet stream and a function to append rows to it."""

    def create_stream(name, schema):
        source_dir = tmp_path / name
        source_dir.mkdir()

        def add_rows(*rows):
            table(rows, schema).write.mode("append").parquet(str(source_dir))

        return read_parquet_stream(spark, str(source_dir), schema), add_rows

    return create_stream


@pytest.fixture
def terms(table):
    return table(MODEL_TERMS, SCHEMAS["model_terms"])


@pytest.fixture
def stored_reads(monkeypatch):
    """Record the DataFrame from every full or partial table read through Version.read_paths."""
    captured_dfs = []
    original_read_paths = Version.read_paths

    def spy_read_paths(*args):
        captured_dfs.append(original_read_paths(*args))
        return captured_dfs[-1]

    monkeypatch.setattr(Version, "read_paths", spy_read_paths)
    return captured_dfs


def remove_checkpoint_commit(output, batch_id):
    """Delete a batch's checkpoint commit to simulate a crash just after the sink write."""
    for path in Path(output, "checkpoint", "commits").glob(f"*{batch_id}*"):
        path.unlink()


def test_log_files_are_ingested_exactly_once_across_restarts(spark, tmp_path, output):
    log_dir = tmp_path / "logs"
    log_dir.mkdir()

    def run_ingest():
        job = LogIngest(read_log_stream(spark, str(log_dir)), output, ROLES)
        job.catch_up()
        return job.result()

    (log_dir / "b.tsv").write_text("1\tx\n1\tx\n\n")
    run_ingest()
    remove_checkpoint_commit(output, 0)
    (log_dir / "a.tsv").write_text("0\n")
    assert_same_rows(
        run_ingest(), [("a.tsv", 0, None), ("b.tsv", 1, "x"), ("b.tsv", 1, "x")]
    )


@pytest.mark.parametrize("horizon", [None, "1 day"])
def test_live_scoring_deduplicates_across_restarts(inbox, terms, output, horizon):
    feed_df, add_rows = inbox("feed", FEED_SCHEMA)
    add_rows(*[(1, None, None, "a")] * 50)
    LiveScoring(feed_df, Scorer(terms, ROLES), output, horizon).catch_up()
    add_rows((1, None, None, "a"), (2, 7, LATE_NIGHT_TIMESTAMP, None))
    job = LiveScoring(feed_df, Scorer(terms, ROLES), output, horizon)
    job.catch_up()
    assert_same_rows(job.result(), [(1, None, sigmoid(1), 1), (2, 7, sigmoid(-1), 0)])


def test_late_rows_update_hourly_rate_exactly_once_despite_failures(
    inbox, output, monkeypatch
):
    def simulate_crash(*_):
        raise InterruptedError

    stream_df, add_rows = inbox("impressions", "shown_at timestamp_ntz, label int")
    job = HourlyClickRate(stream_df, output)
    hour = LATE_NIGHT_TIMESTAMP.replace(minute=0)
    later_hour = datetime(2026, 1, 1)
    add_rows((LATE_NIGHT_TIMESTAMP, 1), (later_hour, None))
    job.catch_up()
    remove_checkpoint_commit(output, 0)
    add_rows((hour, 0))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Folder, "write_json", simulate_crash)
        job.catch_up()
    assert_same_rows(job.result(), [(hour, 1, 1, 1, 1.0), (later_hour, 1, 0, 0, None)])
    job.catch_up()
    assert_same_rows(job.result(), [(hour, 2, 2, 1, 0.5), (later_hour, 1, 0, 0, None)])


def test_top_categories_retains_counts_for_tokens_outside_top_k(inbox, output):
    feed_df, add_rows = inbox("feed", "impression_id bigint, site string")
    job = TopCategories(feed_df, output, places=2, roles=ROLES)
    add_rows(*enumerate("aaaabbc"))
    job.catch_up()
    assert_same_rows(job.result(), [("site", 1, "a", 4), ("site", 2, "b", 2)])
    add_rows((4, "b"), (5, "b"), (7, "c"), (8, "c"))
    job.catch_up()
    assert_same_rows(job.result(), [("site", 1, "a", 4), ("site", 2, "c", 3)])


def test_deduplication_state_expires_after_replay_horizon_but_counts_persist(
    inbox, output
):
    feed_df, add_rows = inbox("feed", "impression_id bigint, site string")
    job = TopCategories(feed_df, output, roles=ROLES, replay_horizon="1 millisecond")
    for row in (1, "a"), (2, "b"), (1, "a"):
        add_rows(row)
        job.catch_up()
    assert_same_rows(job.result(), [("site", 1, "a", 2), ("site", 2, "b", 1)])


def test_clicks_are_attributed_in_any_arrival_order_and_across_midnight(inbox, output):
    feed_df, add_impressions = inbox("feed", FEED_SCHEMA)
    reports_df, add_reports = inbox("reports", SCHEMAS["label_reports"])
    job = ClickAttribution(feed_df, reports_df, output, roles=ROLES)
    window_end = LATE_NIGHT_TIMESTAMP + timedelta(hours=1)

    def run_attribution():
        job.catch_up()
        return job.result().drop("shown_at")

    add_reports((1, 1, window_end, 1))
    assert_same_rows(run_attribution(), [])
    add_impressions(
        (1, 0, LATE_NIGHT_TIMESTAMP, "a"),
        (2, 0, LATE_NIGHT_TIMESTAMP, "b"),
        (3, 0, None, "c"),
    )
    assert_same_rows(
        run_attribution(), [(1, "a", 1, 1, window_end), (2, "b", 0, 0, None)]
    )
    add_reports(
        (1, 1, window_end, 1),
        (2, 2, window_end, 1),
        (3, 2, window_end + timedelta(seconds=1), 1),
    )
    assert_same_rows(
        run_attribution(), [(1, "a", 1, 1, window_end), (2, "b", 1, 1, window_end)]
    )


def test_small_batch_updates_stored_labels_without_full_scan(
    spark, inbox, output, stored_reads
):
    feed_df, add_impressions = inbox("feed", FEED_SCHEMA)
    reports_df, add_reports = inbox("reports", SCHEMAS["label_reports"])
    impressions = [
        (key, 0, LATE_NIGHT_TIMESTAMP - timedelta(minutes=3 * key), "a")
        for key in range(240)
    ]
    add_impressions(*impressions)
    add_reports((1, 7, impressions[7][2], 1))
    ClickAttribution(feed_df, reports_df, output, roles=ROLES, buckets=2).catch_up()

    remove_checkpoint_commit(output, 0)
    stored_reads.clear()
    add_impressions(impressions[7], impressions[7])
    add_reports((2, 200, impressions[200][2], 1))
    ClickAttribution(feed_df, reports_df, output, roles=ROLES, buckets=5).catch_up()
    assert 0 < sum(df.count() for df in stored_reads) < len(impressions) / 4
    expected = [
        (key, shown_at, site, *((1, 1, shown_at) if key in (7, 200) else (0, 0, None)))
        for key, _, shown_at, site in impressions
    ]
    assert_same_rows(VersionedFolder(spark, output).read("labelled"), expected)


def test_label_correction_updates_confusion_matrix(inbox, terms, output, stored_reads):
    feed_df, add_impressions = inbox("feed", FEED_SCHEMA)
    reports_df, add_reports = inbox("reports", SCHEMAS["label_reports"])
    job = ModelMonitor(feed_df, reports_df, Scorer(terms, ROLES), output)
    next_day = LATE_NIGHT_TIMESTAMP + timedelta(days=1)

    def refresh_counts():
        job.catch_up()
        return [row[1:-1] for row in sorted(collect_tuples(job.result()))]

    add_reports((1, 1, LATE_NIGHT_TIMESTAMP, 1))
    assert refresh_counts() == []
    add_impressions(
        (1, 0, LATE_NIGHT_TIMESTAMP, "a"),
        (2, 0, LATE_NIGHT_TIMESTAMP, "b"),
        (3, 0, next_day, "b"),
    )
    assert refresh_counts() == [(1, 1, 0, 0, 0), (1, 0, 0, 0, 0)]
    add_reports(
        (0, 1, next_day, 0), (9, 1, LATE_NIGHT_TIMESTAMP, 1), (10, 2, next_day, -1)
    )
    add_impressions((1, 0, LATE_NIGHT_TIMESTAMP, "a"))
    remove_checkpoint_commit(output, 1)
    assert refresh_counts() == [(1, 0, 0, 1, 0), (1, 0, 0, 0, 0)]
    assert not any("impression_id" in df.columns for df in stored_reads)


def test_online_training_takes_one_step_per_batch(inbox, terms, output, any_model_size):
    stream_df, add_rows = inbox("impressions", "label int, site string")
    batches = [
        [(1, "a"), (0, "b"), (2, "a")],
        [(None, "a")],
        [(0, "a"), (0, None), (1, "a")],
    ]
    weights = np.array([term[-1] for term in MODEL_TERMS])
    for batch_id, batch in enumerate(batches):
        add_rows(*batch)
        job = OnlineTraining(
            stream_df, terms, "m", output, learning_rate=0.5, roles=ROLES
        )
        job.catch_up()
        remove_checkpoint_commit(output, batch_id)
        if valid_rows := [
            (label, 1, site == "a") for label, site in batch if label in (0, 1)
        ]:
            y = np.array(valid_rows)[:, 0]
            x = np.array(valid_rows)[:, 1:]
            weights = weights - 0.5 * x.T @ (sigmoid(x @ weights) - y) / len(y)
        published_terms = job.result().sort("feature").collect()
        assert [row.weight for row in published_terms] == pytest.approx(weights)
    assert [row[:2] for row in collect_tuples(job.progress())] == [
        (0, 2),
        (1, 0),
        (2, 3),
    ]


def test_numeric_outlier_does_not_dominate_online_update(
    inbox, table, output, any_model_size
):
    stream_df, add_rows = inbox("impressions", "label int, visits int")
    add_rows((1, 2**31 - 1), *[(0, 3), (0, 5), (1, 4)] * 20)
    terms = [
        ("m", "bias", None, 1.0, 0.0, 1.0, 0.0),
        ("m", "visits", None, 4.0, 4.0, 1.0, -0.1),
    ]
    roles = ColumnRoles("label", numeric=("visits",))
    job = OnlineTraining(
        stream_df, table(terms, SCHEMAS["model_terms"]), "m", output, roles=roles
    )
    job.catch_up()
    bias, slope = (row.weight for row in job.result().sort("feature").collect())
    assert job.progress().first().learning_rate == 0.1
    assert bias < -0.01 and slope == pytest.approx(-0.1, abs=1e-6)


def test_online_training_reduces_live_model_loss(spark, data_dir):
    impressions_df, terms_df = (
        read_table(spark, data_dir, name) for name in ("impressions", "model_terms")
    )
    loss_before, loss_after = (
        loss_report(score(impressions_df, model_df, CLICK_LOG, "live"), "label")
        .first()
        .mean_loss
        for model_df in (terms_df, streams.stream_online_training(spark, data_dir))
    )
    assert loss_after < loss_before


def test_replaying_empty_table_returns_empty_result(spark, table):
    replay = StreamReplay(spark)
    stream_df = replay.rows(table([], "shown_at timestamp_ntz, label int"))
    assert (
        collect_tuples(replay.through(HourlyClickRate(stream_df, replay.output))) == []
    )


def test_streaming_job_preserves_session_config_and_stops_queries(spark, inbox, output):
    stream_df, add_rows = inbox("impressions", "shown_at timestamp_ntz, label int")
    add_rows((LATE_NIGHT_TIMESTAMP, 1))
    original_conf = spark.conf.getAll
    HourlyClickRate(stream_df, output).catch_up()
    assert spark.conf.getAll == original_conf and not spark.streams.active
