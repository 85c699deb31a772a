"""Tests for log file sources, versioned folders and the shared workspace."""

import gzip
from collections import Counter
from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col

from clickstat.operators.split import sample_values
from clickstat.roles import ColumnRoles
from clickstat.sources.archive import restore_named_log_files
from clickstat.sources.click_log import classify_lines, read_click_log, read_lines
from clickstat.sources.models import load_start_weights, random_weights
from clickstat.sources.tables import write_table
from clickstat.sources.versions import UNDATED, VersionedFolder
from clickstat.sources.workspace import ScratchSpace, new_output_path, shared_folder
from tests.helpers import assert_same_rows, collect_tuples

NARROW_ROLES = ColumnRoles(
    "clicked", numeric=("visits",), categorical=("site", "browser")
)


def test_malformed_lines_are_loaded_with_nulls(spark, tmp_path):
    # The malformed lines are synthetic test data.
    text = '1\t5\ta\tb\r\n0\tx\t\tNULL\n\n \t \n1\t1.5\n0\t 7 \t"q\t c \textra\rlabel\tvisits'
    (tmp_path / "plain.tsv").write_text(text, newline="")
    (tmp_path / "later").mkdir()
    (tmp_path / "later" / "packed.tsv.gz").write_bytes(gzip.compress(b"1\t5\ta\tb\n"))
    log_df = read_click_log(spark, str(tmp_path), NARROW_ROLES)
    assert log_df.columns == ["clicked", "visits", "site", "browser"]
    expected = [(1, 5, "a", "b")] * 2 + [(0, None, None, "NULL"), (1, None, None, None)]
    assert_same_rows(log_df, [*expected, (0, 7, '"q', " c "), (None, None, None, None)])


def test_read_lines_includes_source_file_name(spark, tmp_path):
    (tmp_path / "a b+c%41.tsv").write_text("1\n")
    assert collect_tuples(read_lines(spark, str(tmp_path))) == [("a b+c%41.tsv", "1")]


def test_same_named_files_are_distinguished_by_relative_path(spark, tmp_path):
    log_dir = tmp_path / "my logs"
    for day in ("d1", "d 2"):
        (log_dir / day).mkdir(parents=True)
        (log_dir / day / "part-0.tsv").write_text(day)
    expected = [("d1/part-0.tsv", "d1"), ("d 2/part-0.tsv", "d 2")]
    for path in (str(log_dir), f"file://{log_dir}/", f"{log_dir}/d*/*.tsv"):
        assert_same_rows(read_lines(spark, path), expected)
    assert collect_tuples(read_lines(spark, f"{log_dir}/d1/part-0.tsv")) == [
        ("part-0.tsv", "d1")
    ]


def test_restored_logs_preserve_invalid_file_names(spark, table):
    lines = [
        (name, "1") for name in ("", "_hidden", "漢" * 28 + ".tsv", "a/b", "x" * 5000)
    ]
    folder = restore_named_log_files(table(lines, "file_name string, line string"))
    assert_same_rows(read_lines(spark, folder), lines)


def test_sampling_is_independent_of_input_partitioning(spark, setting, tmp_path):
    (tmp_path / "log").write_text(
        "".join(f"line {n}\ntwice {n // 2}\nhot\n" for n in range(10**4))
    )
    samples = []
    for max_partition_bytes in ("128m", "20k"):
        setting("spark.sql.files.maxPartitionBytes", max_partition_bytes)
        lines_df = read_lines(spark, str(tmp_path))
        sampled_df = sample_values(lines_df, "line", 0.05, ScratchSpace(spark, "test"))
        samples.append(sorted(line for (line,) in collect_tuples(sampled_df)))
    assert samples[0] == samples[1]
    prefix_counts = Counter(line.split()[0] for line in samples[0])
    assert all(
        abs(prefix_counts[prefix] - 500) < 90 for prefix in ("line", "twice", "hot")
    )


def test_classify_lines_uses_first_matching_rule(table):
    # The malformed lines are synthetic test data.
    cases = {
        "\t\t\t": "blank",
        "2\tx": "too_short",
        "1\t5\ta\tb\t": "too_long",
        "2\tx\ta\tb": "bad_label",
        "\t5\ta\tb": "bad_label",
        "1\t \ta\tb": "bad_number",
        " +1\t\t\t": "accepted",
    }
    lines_df = table([(line,) for line in cases], "line string")
    assert dict(collect_tuples(classify_lines(lines_df, NARROW_ROLES))) == cases


def test_column_roles_reject_overlapping_columns():
    with pytest.raises(ValueError, match="visits"):
        ColumnRoles("clicked", numeric=("visits",), categorical=("visits",))


def test_write_table_does_not_overwrite_existing_table(spark, output):
    write_table(spark.range(3), output)
    with pytest.raises(AnalysisException):
        write_table(spark.range(5), output)
    assert spark.read.parquet(output).count() == 3


def test_uncommitted_version_is_not_visible_to_readers(spark, output):
    folder = VersionedFolder(spark, output)
    with pytest.raises(FileNotFoundError):
        folder.read("rows")
    with folder.publish() as version:
        version.write("rows", spark.range(1))
        version.write("other", spark.range(7))
    with pytest.raises(InterruptedError), folder.publish() as version:
        version.write("rows", spark.range(2))
        raise InterruptedError
    assert folder.read("rows").count() == 1

    with folder.publish() as version:
        version.write("rows", spark.range(3))
    assert [version.read("rows").count() for version in folder.history()] == [1, 3]
    assert folder.read("other").count() == 7


def test_concurrent_publish_rejects_second_commit(spark, output):
    folder = VersionedFolder(spark, output)
    with pytest.raises(FileExistsError), folder.publish() as slow_version:
        slow_version.notes["by"] = "slow"
        with folder.publish() as quick_version:
            quick_version.notes["by"] = "quick"
    assert folder.latest().notes == {"by": "quick"}


def test_daily_partitions_are_overwritten_or_appended_independently(
    spark, table, output
):
    day1, day2 = date(2025, 3, 1), date(2025, 3, 2)
    folder = VersionedFolder(spark, output)

    def write_partitions(rows, append=False):
        with folder.publish() as version:
            return version.write_days(
                "t", table(rows, "day date, n int"), col("day"), append
            )

    assert write_partitions([(day1, 1), (day2, 2), (None, 3)]) == [
        "2025-03-01",
        "2025-03-02",
        UNDATED,
    ]
    write_partitions([(day1, 4)])
    write_partitions([(day2, 5)], append=True)
    assert write_partitions([]) == []
    assert_same_rows(folder.read("t"), [(day1, 4), (day2, 2), (day2, 5), (None, 3)])
    assert_same_rows(
        folder.latest().read("t", ["2025-03-01", "2030-01-01"]), [(day1, 4)]
    )
    assert_same_rows(folder.latest().read("t", []), [])


def make_fake_session(master, settings):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=settings, sparkContext=context)


def test_output_paths_are_unique_and_under_checkpoint_dir():
    session = make_fake_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
    assert new_output_path(session, "scores").startswith(
        "hdfs:///shared/clickstat/scores-"
    )
    assert new_output_path(session, "scores") != new_output_path(session, "scores")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(make_fake_session(master, {}))


def test_start_weights_support_zero_stored_and_seeded_initialisation(spark, table):
    assert load_start_weights(None, 2).tolist() == [0, 0]
    weights_df = table([(-1, 9.0), (1, 0.5), (3, 9.0)], "slot bigint, weight double")
    assert load_start_weights(weights_df, 3).tolist() == [0, 0.5, 0]
    samples = [
        load_start_weights(random_weights(spark, seed), 5).tolist()
        for seed in (1, 1, 2)
    ]
    assert samples[0] == samples[1] != samples[2]
    weights = load_start_weights(random_weights(spark, 1), 60_000)
    assert weights[:5].tolist() == samples[0] and weights[
        50_000:
    ].std() == pytest.approx(1, abs=0.05)
