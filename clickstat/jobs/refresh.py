"""Incrementally retrain a stored model on each new day of traffic."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from clickstat.functions.timestamps import day_of
from clickstat.learning.continuation import continued
from clickstat.learning.descent import DescentSettings
from clickstat.roles import CLICK_LOG, ColumnRoles
from clickstat.sources.tables import small_table
from clickstat.sources.versions import VersionedFolder
from clickstat.sources.workspace import new_output_path

DAILY_SETTINGS = DescentSettings(steps=5, learning_rate=0.1)


def refresh_model(
    df: DataFrame,
    terms_df: DataFrame,
    model_name: str,
    output: str,
    settings: DescentSettings = DAILY_SETTINGS,
    roles: ColumnRoles = CLICK_LOG,
) -> None:
    """Evaluate and then train a model on each new day, publishing one version per day.

    The terms stay fixed and only their weights are updated. If ``output`` already has versions, the
    job resumes from the latest version's weights and day. New rows are encoded and partitioned by
    day up front, so that a multi-day backfill reads each row once.
    """
    if settings.penalty != "none":
        raise ValueError(
            "Stored terms have no fixed bias slot, so a refresh takes no penalty"
        )
    spark = df.sparkSession
    store = VersionedFolder(spark, output)
    latest_version = store.latest()
    terms_df = latest_version.read("terms") if latest_version else terms_df

    shown_day = day_of("shown_at")
    is_new = (
        shown_day > latest_version.notes["shown_day"]
        if latest_version
        else shown_day.isNotNull()
    )
    with continued(
        terms_df, model_name, df.filter(is_new), roles, keep=["shown_at"]
    ) as model:
        with VersionedFolder(
            spark, new_output_path(spark, "refresh-days")
        ).publish() as staging_version:
            days = staging_version.write_days("examples", model.examples, shown_day)

        for day in sorted(days):
            examples_df = staging_version.read("examples", [day])
            train_stats = [stats for stats, _ in model.descend(examples_df, settings)]
            with store.publish() as version:
                version.write("terms", model.terms())
                (norm,) = (
                    version.read("terms")
                    .agg(expr("sqrt(sum(weight * weight))"))
                    .first()
                )
                version.notes.update(
                    shown_day=day,
                    row_count=train_stats[0].rows,
                    loss_before=train_stats[0].loss,
                    loss_after=train_stats[-1].loss,
                    weight_norm=norm,
                )


def refresh_history(spark: SparkSession, output: str) -> DataFrame:
    """Return each refreshed day's row count, loss before and after training, and L2 weight norm."""
    fields = ("row_count", "loss_before", "loss_after", "weight_norm")
    return small_table(
        spark,
        [
            (
                date.fromisoformat(version.notes["shown_day"]),
                *map(version.notes.get, fields),
            )
            for version in VersionedFolder(spark, output).history()
        ],
        "shown_day date, row_count bigint, loss_before double, loss_after double, "
        "weight_norm double",
    )
