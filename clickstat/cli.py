"""Command-line interface, run as ``python -m clickstat <command>`` or through ``spark-submit``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from clickstat.functions.timestamps import day_of
from clickstat.jobs.evaluation import evaluate_log
from clickstat.jobs.ingestion import load_log, validate_log
from clickstat.jobs.profiling import HISTOGRAM_BINS, profile_log, profile_sample
from clickstat.jobs.scoring import score_feed
from clickstat.jobs.training import CLICK_MODEL_SETTINGS, train_on_log
from clickstat.learning.descent import FORMULAS, PENALTIES, DescentSettings
from clickstat.operators.fitting import KEEP_COUNT
from clickstat.plans import (
    convergence,
    features,
    logs,
    maintenance,
    profiling,
    scoring,
    signed,
    streams,
    training,
)
from clickstat.runtime import build_session
from clickstat.sources.click_log import read_lines
from clickstat.sources.models import random_weights, read_terms
from clickstat.sources.tables import write_table

Query = Callable[[SparkSession, str], DataFrame]

MAX_DISPLAY_ROWS = 40
_PLAN_MODULES = (
    logs,
    profiling,
    features,
    scoring,
    signed,
    training,
    convergence,
    maintenance,
    streams,
)


def get_named_queries() -> dict[str, Query]:
    """Return the public functions of :mod:`clickstat.plans`, keyed by name."""
    return {
        name: member
        for module in _PLAN_MODULES
        for name, member in inspect.getmembers(module, inspect.isfunction)
        if member.__module__ == module.__name__ and not name.startswith("_")
    }


def _load(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Write log files as a typed table."""
    return load_log(spark, options.logs, options.output)


def _validate(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Load the sound lines of log files, and quarantine the others."""
    return validate_log(read_lines(spark, options.logs), options.output)


def _profile(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Describe the training lines of log files."""
    return profile_log(spark, options.logs, options.output, options.bins)["columns"]


def _sample(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Profile a sample of log files, and compare it with the full log."""
    return profile_sample(spark, options.logs, options.output)


def _train(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Train, evaluate and export a click model from log files."""
    settings = DescentSettings(
        options.steps,
        options.learning_rate,
        options.penalty,
        options.strength,
        options.formula,
    )
    start_weights_df = (
        None if options.seed is None else random_weights(spark, options.seed)
    )
    return train_on_log(
        spark,
        options.logs,
        options.output,
        settings,
        start_weights_df,
        options.keep_count,
        options.name,
    ).read("metrics")


def _score(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Score a Parquet feed with an exported model or a table of terms."""
    feed_df = spark.read.parquet(options.feed)
    if options.day:
        feed_df = feed_df.filter(day_of("shown_at") == options.day)
    return score_feed(
        feed_df, read_terms(spark, options.model), options.name, options.output
    )


def _evaluate(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Score raw log files with stored models, and report each model's loss and metrics."""
    terms_df = read_terms(spark, options.model)
    return evaluate_log(spark, options.logs, terms_df, options.output)["models"]


def _query(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a ready-made query on a folder of tables."""
    result_df = get_named_queries()[options.name](spark, options.data_dir)
    return write_table(result_df, options.output) if options.output else result_df


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Parsed options expose the subcommand's handler as ``run``."""
    parser = argparse.ArgumentParser(
        "clickstat", description="Click-through analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *path_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for path_arg in path_args:
            subparser.add_argument(path_arg)
        return subparser

    add_command("load", _load, "logs", "output")
    add_command("validate", _validate, "logs", "output")
    add_command("sample", _sample, "logs", "output")
    profile_parser = add_command("profile", _profile, "logs", "output")
    profile_parser.add_argument("--bins", type=int, default=HISTOGRAM_BINS)

    train_parser = add_command("train", _train, "logs", "output")
    train_parser.add_argument("--name", default="click_model")
    train_parser.add_argument("--steps", type=int, default=CLICK_MODEL_SETTINGS.steps)
    train_parser.add_argument(
        "--learning-rate", type=float, default=CLICK_MODEL_SETTINGS.learning_rate
    )
    train_parser.add_argument(
        "--penalty", choices=PENALTIES, default=CLICK_MODEL_SETTINGS.penalty
    )
    train_parser.add_argument(
        "--strength", type=float, default=CLICK_MODEL_SETTINGS.strength
    )
    train_parser.add_argument(
        "--formula", choices=FORMULAS, default=CLICK_MODEL_SETTINGS.formula
    )
    train_parser.add_argument("--keep-count", type=int, default=KEEP_COUNT)
    train_parser.add_argument(
        "--seed", type=int, help="start from normal weights instead of zeros"
    )

    score_parser = add_command("score", _score, "feed", "model", "output")
    score_parser.add_argument("--name", default="click_model")
    score_parser.add_argument(
        "--day", type=date.fromisoformat, help="score and replace only this day"
    )

    add_command("evaluate", _evaluate, "logs", "model", "output")

    query_parser = add_command("query", _query)
    query_parser.add_argument(
        "name", choices=sorted(get_named_queries()), metavar="name", help="%(choices)s"
    )
    query_parser.add_argument("data_dir")
    query_parser.add_argument(
        "--output", help="also write the result to this new Parquet table"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print the first rows of its result."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("clickstat").setLevel(logging.INFO)
    options.run(build_session(), options).show(MAX_DISPLAY_ROWS)
