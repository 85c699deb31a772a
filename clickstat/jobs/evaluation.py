"""Evaluate stored models on new data and promote the best one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count, expr, row_number, when

from clickstat.functions.logistic import log_loss
from clickstat.operators.evaluation import confusion_counts, with_metrics
from clickstat.operators.labels import get_latest_reports
from clickstat.operators.scoring import Scorer, with_predictions
from clickstat.roles import CLICK_LOG, ColumnRoles
from clickstat.runtime import persisted
from clickstat.sources.click_log import parse_lines, read_lines
from clickstat.sources.models import select_model
from clickstat.sources.tables import write_reports, write_table
from clickstat.sources.versions import Version, VersionedFolder

# A challenger must beat the live model by more than this many standard errors.
PROMOTION_Z_THRESHOLD = 1.96


def evaluate_log(
    spark: SparkSession,
    log_dir: str,
    terms_df: DataFrame,
    output: str,
    roles: ColumnRoles = CLICK_LOG,
) -> dict[str, DataFrame]:
    """Score raw log files with every model in ``terms_df``. No row key is required.

    Writes one row per line and model to ``scores``, and returns the written reports by name:
    ``files`` has each model's metrics per file, and ``models`` has them across all files.
    """
    parsed_df = parse_lines(
        read_lines(spark, log_dir), roles, keep=["file_name", "line"]
    )
    scorer = Scorer(terms_df, roles)
    scored_df = with_predictions(scorer.score(parsed_df), roles.label)
    columns = [
        "file_name",
        "line",
        "model_name",
        "probability",
        "prediction",
        "loss",
        "outcome",
    ]
    saved_scores_df = write_table(scored_df.select(*columns), f"{output}/scores")
    scorer.release()

    def aggregate_metrics(*keys: str) -> DataFrame:
        stats_df = saved_scores_df.groupBy(*keys).agg(
            count("*").alias("row_count"),
            F.sum("probability").alias("expected_clicks"),
            avg("loss").alias("mean_loss"),
            *confusion_counts(),
        )
        return with_metrics(stats_df)

    reports = {
        "files": aggregate_metrics("model_name", "file_name"),
        "models": aggregate_metrics("model_name"),
    }
    return write_reports(output, **reports)


def _gains_per_request(
    scored_df: DataFrame, reports_df: DataFrame, live_model_name: str
) -> DataFrame:
    """Aggregate labelled row count, loss and gain over the live model, per model and request."""
    key = "impression_id"
    labelled_df = scored_df.select(key, "request_id", "model_name", "margin").distinct()
    labelled_df = labelled_df.join(get_latest_reports(reports_df), key)
    loss = log_loss(col("margin"), col("verdict.label"))
    live_loss = F.max(when(col("model_name") == live_model_name, loss)).over(
        Window.partitionBy(key)
    )
    return (
        labelled_df.withColumns({"loss": loss, "gain": live_loss - loss})
        .groupBy("model_name", "request_id", when(col("request_id").isNull(), col(key)))
        .agg(
            count("*").alias("rows"),
            F.sum("loss").alias("loss"),
            F.sum("gain").alias("gain"),
        )
        .select("model_name", "rows", "loss", "gain")
    )


def _compare_models(
    requests_df: DataFrame, model_names_df: DataFrame, live_model_name: str
) -> DataFrame:
    """Return one row of comparison statistics per model, flagging the chosen model.

    Only ``requests_df`` is large. The other inputs and the unpartitioned window have one row
    per model.
    """
    mean_gains_df = requests_df.groupBy("model_name").agg(
        expr("sum(gain) / sum(rows) AS mean_gain")
    )
    variance_sql = (
        "try_divide(sum(pow(gain - rows * mean_gain, 2)) * count(*), count(*) - 1)"
    )
    stats_df = (
        requests_df.join(broadcast(mean_gains_df), "model_name")
        .groupBy("model_name")
        .agg(
            expr("sum(rows) AS row_count"),
            expr("count(*) AS requests"),
            expr("sum(loss) / sum(rows) AS mean_loss"),
            expr("max(mean_gain) AS mean_gain"),
            expr(f"sqrt({variance_sql}) / sum(rows) AS standard_error"),
        )
    )
    is_significant = col("mean_gain") > PROMOTION_Z_THRESHOLD * col("standard_error")
    ranking_window = Window.orderBy(
        when(is_significant, col("mean_gain")).desc_nulls_last(),
        col("model_name") != live_model_name,
        "model_name",
    )
    all_models_df = model_names_df.join(stats_df, "model_name", "left").fillna(
        0, ["row_count", "requests"]
    )
    return all_models_df.withColumn("is_chosen", row_number().over(ranking_window) == 1)


def promote_model(
    feed_df: DataFrame,
    reports_df: DataFrame,
    terms_df: DataFrame,
    live_model_name: str,
    output: str,
    roles: ColumnRoles = CLICK_LOG,
) -> Version:
    """Compare every model with the live one on the same new impressions, and publish the best.

    Ads in the same page view are not independent, so standard errors are clustered by request.
    The live model is retained unless a challenger has a significantly lower loss. The chosen
    model's ``terms`` and the ``comparison`` are published atomically as one version.
    """
    if select_model(terms_df, live_model_name).isEmpty():
        raise ValueError(f"Unknown model: {live_model_name!r}")
    scorer = Scorer(terms_df, roles)
    model_names_df = terms_df.select("model_name").distinct()
    with VersionedFolder(feed_df.sparkSession, output).publish() as version:
        with persisted(
            _gains_per_request(scorer.score(feed_df), reports_df, live_model_name)
        ) as requests_df:
            version.write(
                "comparison",
                _compare_models(requests_df, model_names_df, live_model_name),
            )
        scorer.release()
        chosen_model_name = (
            version.read("comparison").filter("is_chosen").first().model_name
        )
        version.notes["model_name"] = chosen_model_name
        version.write("terms", select_model(terms_df, chosen_model_name))
    return version
