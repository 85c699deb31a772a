"""Tests for batch job outputs and recovery after an interruption."""

import math
from collections import Counter
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from clickstat.jobs.evaluation import promote_model
from clickstat.jobs.features import build_feature_table, build_sparse_vectors
from clickstat.jobs.history import build_click_history
from clickstat.jobs.ingestion import validate_log
from clickstat.jobs.labels import merge_labels
from clickstat.jobs.profiling import profile_sample
from clickstat.jobs.refresh import refresh_history, refresh_model
from clickstat.jobs.resumable import ResumableTraining
from clickstat.jobs.statistics import TokenCounts
from clickstat.learning.descent import DescentSettings
from clickstat.operators.evaluation import loss_report
from clickstat.operators.scoring import score
from clickstat.operators.split import is_training, with_split
from clickstat.plans import logs, logs_sql
from clickstat.roles import CLICK_LOG
from clickstat.sources.archive import restore_log_files
from clickstat.sources.click_log import read_click_log, read_lines
from clickstat.sources.models import load_encoding, read_terms
from clickstat.sources.tables import SCHEMAS, read_table
from clickstat.sources.versions import Version, VersionedFolder
from tests.helpers import assert_same_rows, collect_tuples

SUBSET_ROLES = replace(CLICK_LOG, numeric=("i1", "i4"), categorical=("c1", "c22"))
RIDGE_SETTINGS = DescentSettings(steps=4, penalty="ridge", strength=0.001)


@pytest.fixture(scope="module")
def stored(spark, awkward_dir):
    return lambda name: read_table(spark, awkward_dir, name)


@pytest.fixture(scope="module")
def log(stored):
    return with_split(stored("impressions"), CLICK_LOG.key)


@pytest.fixture
def crash(monkeypatch):
    """Inject a failure into the n-th subsequent `Version.write`, after its files are written."""

    def fail_on_write(call_number):
        original_write, calls = Version.write, []

        def failing_write(self, name, rows):
            original_write(self, name, rows)
            calls.append(name)
            if len(calls) == call_number:
                raise InterruptedError

        monkeypatch.setattr(Version, "write", failing_write)

    return fail_on_write


def get_file_mtimes(directory):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def test_validation_quarantines_lines_unchanged(spark, stored, output):
    lines = stored("log_lines").select("file_name", "line")
    validate_log(lines, output)
    accepted, quarantine = (
        spark.read.parquet(f"{output}/{t}") for t in ("accepted", "quarantine")
    )
    assert accepted.columns == ["file_name", *CLICK_LOG.columns]
    assert (
        accepted.where("label IN (0, 1)").count() + quarantine.count() == lines.count()
    )
    assert quarantine.drop("line_class").exceptAll(lines).isEmpty()
    assert quarantine.select("line_class").distinct().count() == 5


def test_profile_sample_writes_raw_lines_and_all_reports(spark, stored, output):
    log_dir = restore_log_files(stored("log_lines"))
    comparison = profile_sample(spark, log_dir, output)
    full, sample = (
        Counter(
            line
            for _, line in collect_tuples(read_lines(spark, path))
            if line.strip(" \t")
        )
        for path in (log_dir, f"{output}/lines")
    )
    assert sample < full
    row_counts = comparison.select("full_rows", "sample_rows").distinct()
    assert collect_tuples(row_counts) == [(full.total(), sample.total())]
    means = read_click_log(spark, f"{output}/lines").toPandas().mean(numeric_only=True)
    actual = comparison.select("column_name", "sample_mean").dropna()
    assert_same_rows(actual, list(means.items()))

    def read_report(name):
        return spark.read.parquet(f"{output}/{name}")

    assert read_report("labels").agg(F.sum("row_count")).first()[0] == sample.total()
    assert read_report("histograms").agg(F.max("bin")).first()[0] == 30
    assert read_report("top_values").select("feature").distinct().count() == 11
    expected_counts = {
        "columns": 40,
        "top_counts": 3,
        "correlations": 91,
        "complete_cases": 1,
    }
    assert {
        name: read_report(name).count() for name in expected_counts
    } == expected_counts


def test_archive_sample_is_representative_of_full_log(spark, data_dir, duck):
    parsed = duck.sql(logs_sql.LOAD_CLICK_LOG).df()
    actual = collect_tuples(logs.sample_profile_job(spark, data_dir))
    assert sorted(row[0] for row in actual) == sorted(CLICK_LOG.columns)
    for (
        name,
        full_rows,
        full_missing,
        full_mean,
        sample_rows,
        sample_missing,
        _,
    ) in actual:
        assert (full_rows, full_missing) == (len(parsed), parsed[name].isna().sum())
        is_categorical = name in CLICK_LOG.categorical
        assert full_mean == (
            None if is_categorical else pytest.approx(parsed[name].mean())
        )
        for full_count, sample_count in (full_rows, sample_rows), (
            full_missing,
            sample_missing,
        ):
            assert (
                abs(sample_count - 0.05 * full_count)
                <= 5 * math.sqrt(0.0475 * full_count) + 3
            )


def test_saved_encoding_reproduces_feature_table(spark, log, output):
    expected = build_feature_table(log, SUBSET_ROLES, output)
    assert_same_rows(
        load_encoding(spark, output).encode(log).select(expected.columns), expected
    )


def test_saved_vocabulary_decodes_sparse_vectors(spark, log, output):
    vectors = dict(
        collect_tuples(
            build_sparse_vectors(log, SUBSET_ROLES, output).select(
                SUBSET_ROLES.key, "positions"
            )
        )
    )
    tokens = dict(
        collect_tuples(
            spark.read.parquet(f"{output}/vocabulary").select("position", "token")
        )
    )
    for key, *values in collect_tuples(
        log.where(is_training()).select(SUBSET_ROLES.key, *SUBSET_ROLES.categorical)
    ):
        decoded = [tokens[position] for position in vectors[key]]
        assert decoded == [value for value in values if value is not None]


def compute_holdout_loss(log, terms):
    scored = score(log.where(~is_training()), terms, SUBSET_ROLES)
    return loss_report(scored, SUBSET_ROLES.label).first().mean_loss


def test_promotes_challenger_only_when_clearly_better(table, output):
    roles = replace(CLICK_LOG, numeric=(), categorical=())
    biases = {"live": 0.0, "b": 2.0, "a": 2.0, "fair": 1.0, "bad": -1.0}
    models = [
        (name, "bias", None, 1.0, 0.0, 1.0, bias) for name, bias in biases.items()
    ]
    terms = table(models, SCHEMAS["model_terms"])
    requests = [(1, 7), (2, 7), (3, None), (3, None), (4, None)]
    feed = table(requests, "impression_id bigint, request_id bigint")
    reports = table(
        [(n, n, datetime(2025, 3, 1), 1) for n in (1, 2, 3)], SCHEMAS["label_reports"]
    )

    def run_promotion(label_reports):
        version = promote_model(feed, label_reports, terms, "live", output, roles)
        (chosen,) = version.read("comparison").where("is_chosen").collect()
        assert_same_rows(
            version.read("terms"), terms.where(col("model_name") == chosen[0])
        )
        return chosen[:3]

    assert run_promotion(reports) == ("a", 3, 2)
    assert run_promotion(reports.where("impression_id < 3")) == ("live", 2, 1)
    assert run_promotion(reports.limit(0)) == ("live", 0, 0)
    with pytest.raises(ValueError, match="Unknown model"):
        promote_model(feed, reports, terms, "Live", output, roles)


def test_click_history_uses_only_prior_days(spark, table, output):
    day1 = datetime(2025, 3, 1, 23)
    day2 = datetime(2025, 3, 2)
    cases = [
        (day1, 1, None),
        (day1, 0, ""),
        (day1, 2, ""),
        (None, 1, ""),
        (day2, 1, None),
    ]
    schema = "impression_id long, shown_at timestamp_ntz, label int, c1 string"
    df = table([(key, *case) for key, case in enumerate(cases)], schema)
    history = build_click_history(
        df, replace(SUBSET_ROLES, categorical=("c1",)), output
    ).drop("label")
    cold_start_rows = [(key, 0.25, [0], [0.25]) for key in range(4)]
    assert_same_rows(history, [*cold_start_rows, (4, 0.5, [1], [11 / 21])])
    assert_same_rows(
        spark.read.parquet(f"{output}/tokens"), [("c1", None, 2, 2), ("c1", "", 1, 0)]
    )


def test_training_resumes_only_with_original_settings_and_weights(
    spark, table, log, output
):
    training = ResumableTraining(spark, output, SUBSET_ROLES)
    with pytest.raises(FileNotFoundError):
        training.run(log)
    training.prepare(log, RIDGE_SETTINGS)
    training.run(log, stop_after=1)
    with pytest.raises(ValueError, match="other settings"):
        training.prepare(log, replace(RIDGE_SETTINGS, learning_rate=0.2))
    with pytest.raises(ValueError, match="other starting weights"):
        training.prepare(
            log, RIDGE_SETTINGS, table([(0, 1.0)], "slot bigint, weight double")
        )

    # Refitting would fail on this empty input, and a partially written commit must be ignored.
    training.prepare(log.limit(0), RIDGE_SETTINGS)
    Path(output, "commits", "000002.json.1234.draft").write_text("{")
    training.run(log)
    assert collect_tuples(training.history().select("step", "attempt")) == [
        (1, 1),
        (2, 2),
        (3, 2),
        (4, 2),
    ]
    final_mtimes = get_file_mtimes(output)
    training.run(log)
    assert get_file_mtimes(output) == final_mtimes


def test_interrupted_refresh_resumes_from_last_committed_day(
    spark, stored, tmp_path, crash
):
    def run_refresh(subdir):
        args = (
            stored("impressions"),
            stored("model_terms"),
            "live",
            str(tmp_path / subdir),
        )
        refresh_model(*args, DescentSettings(steps=1), SUBSET_ROLES)
        return refresh_history(spark, str(tmp_path / subdir))

    uninterrupted = collect_tuples(run_refresh("whole"))
    crash(3)
    with pytest.raises(InterruptedError):
        run_refresh("stopped")
    assert_same_rows(
        refresh_history(spark, str(tmp_path / "stopped")), uninterrupted[:2]
    )
    assert_same_rows(run_refresh("stopped"), uninterrupted)
    assert_same_rows(run_refresh("stopped"), uninterrupted)
    assert (
        read_terms(spark, str(tmp_path / "stopped")).dtypes
        == stored("model_terms").dtypes
    )


def test_label_merge_is_invariant_to_batching_replays_and_failures(
    spark, stored, tmp_path, crash
):
    impressions, feed, reports = map(
        stored, ("impressions", "impression_feed", "label_reports")
    )
    single_batch = merge_labels(impressions, feed, reports, str(tmp_path / "whole"))
    unapplied = single_batch.read("set_aside")
    unmatched = unapplied.where("reason = 'unmatched'")
    assert {row.impression_id for row in unmatched.collect()} == {-999}
    invalid = reports.where(
        "impression_id IS NULL OR label IS NULL OR label = -1"
    ).distinct()
    assert_same_rows(unapplied.where("reason = 'ignored'").drop("reason"), invalid)

    # Deliver out of order: the later reports arrive first, before their matching impressions.
    output_dir = str(tmp_path / "batches")
    is_late = col("report_id") >= 200
    first_version = merge_labels(
        impressions, feed.limit(0), reports.where(is_late), output_dir
    )
    crash(1)
    with pytest.raises(InterruptedError):
        merge_labels(impressions, feed, reports.where(~is_late), output_dir)
    assert_same_rows(
        VersionedFolder(spark, output_dir).read("impressions"),
        first_version.read("impressions"),
    )
    for batch in reports.where(~is_late), reports:
        merged = merge_labels(impressions, feed, batch, output_dir)
        assert_same_rows(merged.read("impressions"), single_batch.read("impressions"))
        assert_same_rows(merged.read("set_aside"), unapplied)


def test_late_correction_rewrites_only_affected_partition(stored, table, output):
    impressions = stored("impressions")
    feed = stored("impression_feed")
    reports = table([(1, -43, datetime(2025, 4, 1), 1)], SCHEMAS["label_reports"])
    before = merge_labels(impressions, feed, reports.limit(0), output).read(
        "impressions"
    )
    after = merge_labels(impressions, feed, reports, output).read("impressions")
    assert collect_tuples(after.exceptAll(before).select("impression_id", "label")) == [
        (-43, 1)
    ]
    assert after.count() == impressions.count()
    new_files = set(after.inputFiles()) - set(before.inputFiles())
    assert {Path(name).parent.name for name in new_files} == {"of_day=2025-03-07"}


def test_incremental_merge_writes_only_tokens_from_new_day(spark, stored, output):
    counts = TokenCounts(spark, output, SUBSET_ROLES)
    counts.start(stored("impressions"))
    before = set(counts.read().inputFiles())
    counts.merge(stored("impression_feed").where("impression_id = -50"))
    after = set(counts.read().inputFiles())
    assert before < after and spark.read.parquet(*after - before).count() == len(
        SUBSET_ROLES.categorical
    )
