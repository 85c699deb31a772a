"""Wide feature vectors are written to their split's partition without a sort."""

from pathlib import Path

from pyspark.sql.functions import col, lit

from clickstat.jobs import features
from clickstat.operators.split import with_split
from clickstat.roles import ColumnRoles

ROLES = ColumnRoles("y", numeric=("price",), key="id")


def test_vectors_are_partitioned_by_split_without_sorting(spark, output, monkeypatch):
    original_write_table = features.write_table
    plans = []

    def write_and_capture_plan(df, path, partition_by):
        result = original_write_table(df, path, partition_by)
        spark.read.parquet(path).createOrReplaceTempView("written_vectors")
        explain_sql = "EXPLAIN INSERT INTO written_vectors BY NAME SELECT * FROM {rows}"
        plans.append(spark.sql(explain_sql, rows=df).first().plan)
        spark.catalog.dropTempView("written_vectors")
        return result

    monkeypatch.setattr(features, "write_table", write_and_capture_plan)
    input_df = spark.range(50).withColumns({"y": lit(1), "price": col("id") % 7})
    assert (
        features.build_feature_table(with_split(input_df, "id"), ROLES, output).count()
        == 50
    )
    (plan,) = plans
    assert "WriteFiles" in plan and "Sort" not in plan
    assert len(list(Path(output, "vectors").glob("split=*"))) == 2
