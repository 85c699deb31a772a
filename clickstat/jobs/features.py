"""Build feature vectors and save the fitted encoding or vocabulary that produced them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from clickstat.operators.fitting import KEEP_COUNT, fit_encoding
from clickstat.operators.sparse import (
    indicator_entries,
    build_indexed_vocabulary,
    with_positions,
)
from clickstat.operators.split import is_training
from clickstat.roles import ColumnRoles
from clickstat.runtime import repartition_small_input, session_setting
from clickstat.sources.models import save_encoding
from clickstat.sources.tables import write_table

MAX_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
# Higher than the number of splits, so tasks can skip the sort before the partitioned write.
MAX_CONCURRENT_WRITERS = 4


def build_feature_table(
    rows: DataFrame, roles: ColumnRoles, output: str, keep_count: int = KEEP_COUNT
) -> DataFrame:
    """Fit an encoding on the training split and write standardised vectors for both splits.

    The encoding is saved in ``output`` for :func:`load_encoding`. The vectors are written to
    ``vectors``, partitioned by split, and the written table is returned.
    """
    encoding = fit_encoding(rows.filter(is_training()), roles, keep_count)
    save_encoding(rows.sparkSession, encoding, output)
    encoded_df = encoding.encode(repartition_small_input(rows, roles.key))
    vectors_df = encoded_df.select(roles.key, "split", roles.label, "features")
    with session_setting(
        rows.sparkSession, MAX_WRITERS_SETTING, str(MAX_CONCURRENT_WRITERS)
    ):
        return write_table(vectors_df, f"{output}/vectors", partition_by=["split"])


def build_sparse_vectors(rows: DataFrame, roles: ColumnRoles, output: str) -> DataFrame:
    """Write the indexed training tokens to ``vocabulary`` and one-hot encode both splits.

    Each sparse vector has a ``width``, ascending ``positions`` and matching ``entries``. There is
    no imputation or bucketing: nulls and out-of-vocabulary tokens produce no entry.
    """
    vocabulary_df, width = build_indexed_vocabulary(
        rows.filter(is_training()), roles.categorical
    )
    export_df = vocabulary_df.select(
        "position", "feature", col("value").alias("token"), "row_count"
    )
    write_table(export_df, f"{output}/vocabulary")
    tokens_df = rows.select(roles.key, *roles.categorical)
    return with_positions(
        tokens_df, roles.categorical, roles.key, vocabulary_df
    ).select(
        roles.key,
        lit(width).cast("bigint").alias("width"),
        "positions",
        indicator_entries().alias("entries"),
    )
