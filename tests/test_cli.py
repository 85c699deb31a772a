"""End-to-end CLI tests, from input log files to written results."""

import pytest

from clickstat.cli import build_parser, main, get_named_queries
from clickstat.sources.archive import restore_log_files
from clickstat.sources.tables import read_table
from clickstat.sources.versions import VersionedFolder


@pytest.fixture(scope="module")
def logs(spark, awkward_dir):
    return restore_log_files(read_table(spark, awkward_dir, "log_lines"))


def test_train_score_and_evaluate_end_to_end(
    spark, logs, awkward_dir, tmp_path, output
):
    model_dir = str(tmp_path / "model")
    scores_dir = str(tmp_path / "scores")
    main(
        ["train", logs, model_dir, "--steps", "3", "--penalty", "lasso", "--seed", "4"]
    )
    assert (
        VersionedFolder(spark, model_dir).latest().notes["settings"]["penalty"]
        == "lasso"
    )
    main(
        [
            "score",
            f"{awkward_dir}/impression_feed.parquet",
            model_dir,
            scores_dir,
            "--day",
            "2025-03-11",
        ]
    )
    days_df = (
        VersionedFolder(spark, scores_dir).read("scores").select("shown_day").distinct()
    )
    assert [str(row.shown_day) for row in days_df.collect()] == ["2025-03-11"]

    main(["evaluate", logs, model_dir, output])
    fit_metrics = VersionedFolder(spark, model_dir).read("metrics").first()
    (eval_metrics,) = spark.read.parquet(f"{output}/models").collect()
    total_loss = (
        fit_metrics.train_rows * fit_metrics.train_loss
        + fit_metrics.test_rows * fit_metrics.test_loss
    )
    assert eval_metrics.mean_loss == pytest.approx(
        total_loss / (fit_metrics.train_rows + fit_metrics.test_rows)
    )
    assert spark.read.parquet(f"{output}/scores").count() == eval_metrics.row_count


@pytest.mark.parametrize(
    ("command", "shown"),
    [("load", "c25"), ("validate", "bad_label"), ("profile", "median")],
)
def test_log_commands_print_results(spark, logs, output, capsys, command, shown):
    main([command, logs, output])
    assert shown in capsys.readouterr().out


def test_queries_run_by_name(spark, awkward_dir, output):
    main(["query", "label_distribution", awkward_dir, "--output", output])
    assert "label_share" in spark.read.parquet(output).columns
    assert all(query.__doc__ for query in get_named_queries().values())
    with pytest.raises(SystemExit):
        build_parser().parse_args(["query", "no_such_query", awkward_dir])
