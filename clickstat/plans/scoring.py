"""Queries that score rows with stored models and evaluate the scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickstat.jobs.evaluation import promote_model
from clickstat.jobs.scoring import recalibrate, score_feed
from clickstat.operators import evaluation, selection
from clickstat.operators.scoring import score, with_predictions
from clickstat.plans.inputs import (
    LIVE_MODEL,
    WIDE_MODEL,
    feed,
    read_impressions,
    load_live_model,
)
from clickstat.roles import CLICK_LOG
from clickstat.sources.tables import read_table
from clickstat.sources.workspace import new_output_path


def _score_log(
    spark: SparkSession, data_dir: str, model_name: str | None = None
) -> DataFrame:
    terms = read_table(spark, data_dir, "model_terms")
    return score(read_impressions(spark, data_dir), terms, CLICK_LOG, model_name)


def _score_feed(
    spark: SparkSession, data_dir: str, model_name: str | None = None
) -> DataFrame:
    """Compute margins for the feed, deduplicating after scoring to shuffle fewer columns."""
    terms = read_table(spark, data_dir, "model_terms")
    scored = score(feed(spark, data_dir), terms, CLICK_LOG, model_name)
    return scored.select(CLICK_LOG.key, "request_id", "model_name", "margin").distinct()


def score_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live model's margin, probability, prediction, loss and outcome per impression."""
    scores = with_predictions(_score_log(spark, data_dir, LIVE_MODEL), CLICK_LOG.label)
    return scores.select(
        CLICK_LOG.key, "margin", "probability", "prediction", "loss", "outcome"
    )


def batch_scoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the feed with the wide model and write the results partitioned by day."""
    terms = read_table(spark, data_dir, "model_terms")
    return score_feed(
        feed(spark, data_dir), terms, WIDE_MODEL, new_output_path(spark, "scores")
    )


def recalibration_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live model's probabilities for the feed, calibrated to the log's click rates."""
    log_df = read_impressions(spark, data_dir)
    feed_df = feed(spark, data_dir)
    output_path = new_output_path(spark, "recalibration")
    return recalibrate(
        log_df, feed_df, load_live_model(spark, data_dir), output_path
    ).read("scores")


def model_promotion_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each stored model with the live model on the feed.

    The best model with a statistically significant improvement, if any, is promoted.
    """
    reports, terms = (
        read_table(spark, data_dir, table) for table in ("label_reports", "model_terms")
    )
    output_path = new_output_path(spark, "promotion")
    published = promote_model(
        feed(spark, data_dir), reports, terms, LIVE_MODEL, output_path
    )
    return published.read("comparison")


def mean_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored model's log loss alongside a constant-prediction baseline."""
    return evaluation.loss_report(_score_log(spark, data_dir), CLICK_LOG.label)


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored model's confusion matrix, accuracy, precision, recall and F1."""
    return evaluation.classification_report(
        _score_log(spark, data_dir), CLICK_LOG.label
    )


def calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each stored model's predicted and observed click rates in 20 probability bins."""
    return evaluation.calibration(_score_log(spark, data_dir), CLICK_LOG.label)


def ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored model's exact AUC and average precision."""
    scored = _score_log(spark, data_dir)
    return evaluation.ranking_report(scored, CLICK_LOG.label, by=["model_name"])


def segment_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the live model's calibration, loss and AUC, grouped by categorical feature c1."""
    scored = _score_log(spark, data_dir, LIVE_MODEL)
    return evaluation.segment_report(scored, CLICK_LOG.label, "c1")


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the live model's precision, recall and F1 at each threshold from 1% to 99%."""
    scored = _score_log(spark, data_dir, LIVE_MODEL)
    return evaluation.metrics_by_threshold(scored, CLICK_LOG.label)


def lift_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute clicks and lift per decile of impressions, ranked by the live model's margin."""
    scored = _score_log(spark, data_dir, LIVE_MODEL)
    return evaluation.lift_by_decile(scored, CLICK_LOG.label, CLICK_LOG.key)


def feature_withholding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run feature ablation on the live model, scoring with one feature missing at a time."""
    return evaluation.feature_ablation_report(
        read_impressions(spark, data_dir), load_live_model(spark, data_dir)
    )


def best_ad_per_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the ad with the highest click probability for each request, using the live model."""
    scored = _score_feed(spark, data_dir, LIVE_MODEL).filter("request_id IS NOT NULL")
    best_ads = selection.best_per_group(scored, "request_id", CLICK_LOG.key)
    return best_ads.withColumnRenamed("row_count", "ads")


def approx_score_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each stored model's probability thresholds for the top 1% to 50% of the feed."""
    return selection.score_cutoffs(_score_feed(spark, data_dir), (1, 5, 10, 25, 50))
