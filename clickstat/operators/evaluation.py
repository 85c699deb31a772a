"""Model evaluation metrics.

The functions take scored rows, with ``model_name`` and ``margin``, and use those labelled 0 or 1.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    desc_nulls_last,
    expr,
    floor,
    least,
    lit,
    log,
    row_number,
    try_divide,
    when,
)

from clickstat.functions import logistic
from clickstat.functions.wide import name_at
from clickstat.operators.ordering import with_row_index, with_running_totals
from clickstat.operators.scoring import Scorer, with_predictions
from clickstat.runtime import persisted

OUTCOMES = ("tp", "fn", "fp", "tn")


def _with_evaluation_columns(scored_df: DataFrame, label_col: str) -> DataFrame:
    """Add the prediction columns and ``clicked``, which is the label if valid and null otherwise.

    Aggregates skip the nulls, so a model without any labelled rows still appears in a report.
    """
    clicked = logistic.label_or_null(col(label_col))
    return with_predictions(scored_df.withColumn("clicked", clicked), "clicked")


def _get_labelled_predictions(scored_df: DataFrame, label_col: str) -> DataFrame:
    return _with_evaluation_columns(
        scored_df.filter(logistic.is_valid_label(col(label_col))), label_col
    )


def confusion_counts() -> list[Column]:
    """Return aggregate expressions that count each value of the ``outcome`` column."""
    return [count_if(col("outcome") == name).alias(name) for name in OUTCOMES]


def with_metrics(confusion_df: DataFrame) -> DataFrame:
    """Add accuracy, precision, recall and F1 to confusion counts. Undefined ratios are null."""
    return confusion_df.selectExpr(
        "*",
        "try_divide(tp + tn, tp + fn + fp + tn) AS accuracy",
        "try_divide(tp, tp + fp) AS click_precision",
        "try_divide(tp, tp + fn) AS click_recall",
        "try_divide(2 * tp, 2 * tp + fp + fn) AS f1",
    )


def classification_report(scored_df: DataFrame, label_col: str) -> DataFrame:
    """Compute each model's confusion counts, metrics and always-negative baseline accuracy."""
    confusion_df = (
        _with_evaluation_columns(scored_df, label_col)
        .groupBy("model_name")
        .agg(*confusion_counts())
    )
    baseline = expr("try_divide(fp + tn, tp + fn + fp + tn)")
    return with_metrics(confusion_df).withColumn("baseline_accuracy", baseline)


def loss_report(scored_df: DataFrame, label_col: str) -> DataFrame:
    """Compute each model's log loss and the baseline loss of predicting the observed click rate.

    ``mean_loss_as_published`` puts the 0/1 label into the formula for -1/+1 labels, so every
    non-click adds ln 2. Use it only for comparisons with figures that were computed that way.
    """
    published_loss = logistic.signed_loss(col("margin"), col("clicked"))
    click_rate = avg("clicked")
    entropy = -click_rate * log(click_rate) - (1 - click_rate) * log(1 - click_rate)
    return (
        _with_evaluation_columns(scored_df, label_col)
        .groupBy("model_name")
        .agg(
            count("clicked").alias("row_count"),
            F.sum("loss").alias("total_loss"),
            avg("loss").alias("mean_loss"),
            avg(published_loss).alias("mean_loss_as_published"),
            when(click_rate.isin(0.0, 1.0), 0.0)
            .otherwise(entropy)
            .alias("baseline_loss"),
        )
    )


def calibration(scored_df: DataFrame, label_col: str, num_bins: int = 20) -> DataFrame:
    """Compute predicted and observed click rates in equal-width probability bins, per model."""
    bin_index = least(floor(col("probability") * num_bins) + 1, lit(num_bins)).cast(
        "int"
    )
    return (
        _get_labelled_predictions(scored_df, label_col)
        .groupBy("model_name", bin_index.alias("bin"))
        .agg(
            count("*").alias("row_count"),
            F.sum("clicked").alias("click_rows"),
            avg("probability").alias("mean_probability"),
            avg("clicked").alias("click_rate"),
        )
    )


def metrics_by_threshold(scored_df: DataFrame, label_col: str) -> DataFrame:
    """Compute one model's metrics at thresholds from 1% to 99% and flag the best F1.

    Each row is counted once, at the highest threshold it meets, so the windows cover only 101 rows.
    """
    nearest_pct = "int(rint(probability * 100))"
    max_threshold = expr(
        f"{nearest_pct} - int(probability < {nearest_pct} / 100) AS threshold_pct"
    )
    counts = (
        _get_labelled_predictions(scored_df, label_col)
        .groupBy(max_threshold)
        .agg(F.sum("clicked").alias("clicks"), expr("sum(1 - clicked) AS others"))
    )
    thresholds = scored_df.sparkSession.range(0, 101, 1, 1).selectExpr(
        "int(id) AS threshold_pct"
    )
    at_or_above_window = Window.orderBy(desc("threshold_pct"))
    below_window = at_or_above_window.rowsBetween(1, Window.unboundedFollowing)
    confusion_df = (
        thresholds.join(counts, "threshold_pct", "left")
        .fillna(0)
        .select(
            "threshold_pct",
            F.sum("clicks").over(at_or_above_window).alias("tp"),
            F.sum("clicks").over(below_window).alias("fn"),
            F.sum("others").over(at_or_above_window).alias("fp"),
            F.sum("others").over(below_window).alias("tn"),
        )
        .filter(col("threshold_pct").between(1, 99))
    )
    f1_window = Window.orderBy(desc_nulls_last("f1"), "threshold_pct")
    is_best = row_number().over(f1_window) == 1
    return with_metrics(confusion_df).drop("accuracy").withColumn("is_best", is_best)


def ranking_report(
    scored_df: DataFrame, label_col: str, by: Sequence[str], summed: Sequence[str] = ()
) -> DataFrame:
    """Compute exact AUC, average precision and the totals of the ``summed`` columns per group.

    Rows with equal margins are aggregated first. Running totals then give the number of clicks
    and non-clicks ranked below each margin, which avoids comparing rows pairwise.
    """
    sum_exprs = [F.sum(name).alias(name) for name in summed]
    margin_counts = (
        _with_evaluation_columns(scored_df, label_col)
        .groupBy(*by, logistic.margin_sort_key(col("margin")).alias("grade"))
        .agg(
            expr("count_if(clicked = 1) AS clicks"),
            expr("count_if(clicked = 0) AS others"),
            *sum_exprs,
        )
    )
    u_statistic = "sum(clicks * (others_before + others / 2))"
    true_positives = "clicks_total - clicks_before"
    predicted_positives = f"{true_positives} + others_total - others_before"
    precision = f"try_divide({true_positives}, {predicted_positives})"
    return (
        with_running_totals(margin_counts, by, "grade", ["clicks", "others"])
        .groupBy(*by)
        .agg(
            expr("sum(clicks) AS click_rows"),
            expr("sum(others) AS other_rows"),
            expr(
                f"try_divide({u_statistic}, double(sum(clicks)) * sum(others)) AS auc"
            ),
            expr(
                f"try_divide(sum(clicks * {precision}), sum(clicks)) AS average_precision"
            ),
            *sum_exprs,
        )
    )


def segment_report(scored_df: DataFrame, label_col: str, segment_col: str) -> DataFrame:
    """Compute one model's observed and expected clicks, mean loss and AUC per segment."""
    labelled_df = scored_df.filter(logistic.is_valid_label(col(label_col)))
    row_count = col("click_rows") + col("other_rows")
    return ranking_report(
        labelled_df, label_col, [segment_col], summed=["probability", "loss"]
    ).select(
        segment_col,
        row_count.alias("row_count"),
        "click_rows",
        col("probability").alias("expected_clicks"),
        (col("loss") / row_count).alias("mean_loss"),
        "auc",
    )


def lift_by_decile(scored_df: DataFrame, label_col: str, key_col: str) -> DataFrame:
    """Compute one model's lift per decile of descending margin, breaking ties by ``key_col``."""
    keyed_df = _get_labelled_predictions(scored_df, label_col).select(
        logistic.margin_sort_key(col("margin")).alias("grade"), key_col, "clicked"
    )
    # Cache so that sampling the range partition boundaries does not score every row a second time.
    with persisted(keyed_df):
        ranked_df, total = with_row_index(keyed_df, [desc("grade"), key_col])
    deciles = ranked_df.groupBy(
        expr(f"int(10 * position div {max(total, 1)}) + 1 AS decile")
    ).agg(
        count("*").alias("row_count"),
        F.sum("clicked").alias("click_rows"),
        avg("clicked").alias("click_rate"),
    )
    running_window = Window.orderBy("decile")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    total_clicks = F.sum("click_rows").over(full_window)
    return deciles.withColumns(
        {
            "lift": try_divide(col("click_rate") * total, total_clicks),
            "captured_share": try_divide(
                F.sum("click_rows").over(running_window), total_clicks
            ),
        }
    )


def feature_ablation_report(raw_df: DataFrame, model: Scorer) -> DataFrame:
    """Measure how loss and predictions on ``raw_df`` change as each feature is ablated in turn."""
    label = col(model.roles.label)
    full_margin = col("margin")
    ablated_margin = col("withheld")

    def predict(margin: Column) -> Column:
        return logistic.prediction(logistic.probability(margin))

    mean_change = F.round(
        avg(F.abs(ablated_margin - full_margin)), logistic.MARGIN_DECIMALS
    )
    report = (
        model.score_without_each_feature(raw_df.filter(logistic.is_valid_label(label)))
        .groupBy("ordinal")
        .agg(
            avg(logistic.log_loss(full_margin, label)).alias("full_loss"),
            avg(logistic.log_loss(ablated_margin, label)).alias("withheld_loss"),
            mean_change.alias("mean_margin_change"),
            count_if(predict(full_margin) != predict(ablated_margin)).alias(
                "flipped_rows"
            ),
        )
    )
    return report.select(
        name_at(model.roles.features).alias("feature"), *report.columns[1:]
    )
