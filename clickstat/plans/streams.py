"""Queries that replay the stored tables through a streaming job, including job restarts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickstat.plans.inputs import LIVE_MODEL, feed, read_impressions, load_live_model
from clickstat.roles import CLICK_LOG
from clickstat.sources.tables import read_table
from clickstat.streaming import traffic
from clickstat.streaming.attribution import ClickAttribution
from clickstat.streaming.monitor import ModelMonitor
from clickstat.streaming.replay import StreamReplay
from clickstat.streaming.training import OnlineTraining


def stream_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream log files into a table and return its row, label and null counts per file."""
    replay = StreamReplay(spark, deliveries=3)
    line_stream = replay.log_files(read_table(spark, data_dir, "log_lines"))
    job = traffic.LogIngest(line_stream, replay.output)
    replay.through(job)
    return job.summary()


def stream_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the feed stream with the live model and return one row per impression."""
    replay = StreamReplay(spark)
    feed_stream = replay.rows(feed(spark, data_dir))
    return replay.through(
        traffic.LiveScoring(
            feed_stream, load_live_model(spark, data_dir), replay.output
        )
    )


def stream_hourly_click_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly click rate by event time over a stream of labelled impressions."""
    replay = StreamReplay(spark)
    labels = read_impressions(spark, data_dir).select("shown_at", CLICK_LOG.label)
    return replay.through(traffic.HourlyClickRate(replay.rows(labels), replay.output))


def stream_top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the three most frequent values of each categorical feature in the feed stream."""
    replay = StreamReplay(spark)
    tokens = feed(spark, data_dir).select(CLICK_LOG.key, *CLICK_LOG.categorical)
    return replay.through(traffic.TopCategories(replay.rows(tokens), replay.output))


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track duplicates, late records, nulls and unknown tokens per hour in the feed stream."""
    replay = StreamReplay(spark)
    feed_stream = replay.rows(feed(spark, data_dir))
    return replay.through(
        traffic.FeedHealth(feed_stream, load_live_model(spark, data_dir), replay.output)
    )


def stream_click_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label streamed impressions from click reports, using a one-hour attribution window."""
    replay = StreamReplay(spark)
    feed_stream = replay.rows(feed(spark, data_dir))
    report_stream = replay.rows(read_table(spark, data_dir, "label_reports"))
    labelled = replay.through(
        ClickAttribution(feed_stream, report_stream, replay.output)
    )
    return labelled.select(CLICK_LOG.key, "label", "click_reports", "first_click_at")


def stream_model_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the live model's daily confusion matrix and loss as label reports arrive."""
    replay = StreamReplay(spark)
    feed_stream = replay.rows(feed(spark, data_dir))
    report_stream = replay.rows(read_table(spark, data_dir, "label_reports"))
    model = load_live_model(spark, data_dir)
    return replay.through(
        ModelMonitor(feed_stream, report_stream, model, replay.output)
    )


def stream_online_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live model's published terms after one gradient step per labelled micro-batch."""
    replay = StreamReplay(spark, deliveries=3)
    log_stream = replay.rows(read_impressions(spark, data_dir), key=CLICK_LOG.key)
    terms = read_table(spark, data_dir, "model_terms")
    return replay.through(OnlineTraining(log_stream, terms, LIVE_MODEL, replay.output))
