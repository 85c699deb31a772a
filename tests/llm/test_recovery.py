"""Operators that read their input more than once give the same results when tasks are retried."""

import pytest
from pyspark import TaskContext

from clickstat.llm.jaccard import near_duplicate_groups
from clickstat.llm.repeats import remove_repeats
from clickstat.llm.sharding import shuffle_into_shards
from tests.helpers import assert_same_rows
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    apply_random_edits,
    assign_doc_ids,
    generate_text,
)


def sharded(docs_df):
    return shuffle_into_shards(docs_df, 5)


@pytest.mark.parametrize("operator", [near_duplicate_groups, remove_repeats, sharded])
def test_results_are_deterministic_when_task_retries_reorder_rows(
    table, setting, operator
):
    def fail_once_then_reorder(batches):
        for batch in batches:
            if TaskContext.get().attemptNumber() == 0:
                yield batch.slice(0, 5)
                raise InterruptedError
            offset = TaskContext.get().taskAttemptId() % len(batch)
            yield from (batch.slice(offset), batch.slice(0, offset))

    docs_df = table(
        assign_doc_ids(
            [apply_random_edits(generate_text(150, n % 9), n % 4, n) for n in range(60)]
        ),
        DOCUMENT_SCHEMA,
    )
    joined_df = docs_df.join(docs_df.select("doc_id"), "doc_id").repartition(2)
    expected = operator(joined_df).toArrow()
    setting("spark.sql.exchange.reuse", "false")
    assert_same_rows(
        operator(joined_df.mapInArrow(fail_once_then_reorder, DOCUMENT_SCHEMA)),
        expected,
    )
