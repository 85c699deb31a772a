"""Feature bundling: low-cardinality categorical features are stored and looked up together."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from clickstat.learning import blocks

SIZES = [5, 5, 3, 5, 5, 2, 300, 5, 5]
NUM_ROWS = 3000


@pytest.fixture(scope="module")
def examples():
    rng = np.random.default_rng(2)
    offsets = (3 + np.cumsum([0, *SIZES])).tolist()
    level_ranges = tuple(map(range, offsets, offsets[1:]))
    shape = blocks.RowShape(2, len(SIZES), offsets[-1], level_ranges=level_ranges)
    values = rng.normal(size=(NUM_ROWS, 2))
    levels = np.column_stack(
        [rng.choice(level_range, NUM_ROWS) for level_range in level_ranges]
    )
    labels = rng.choice([-1.0, 1.0], NUM_ROWS, p=[0.8, 0.2])
    matrix = np.zeros((NUM_ROWS, shape.width))
    matrix[:, 0], matrix[:, 1:3] = 1, values
    np.put_along_axis(matrix, levels, 1, axis=1)
    columns = {
        "part": [1] * NUM_ROWS,
        "sign": labels,
        "values": list(values),
        "levels": list(levels),
    }
    return shape, pa.record_batch(columns), matrix, labels


def test_row_stores_one_code_per_bundle(examples):
    shape, batch, _, _ = examples
    (packed,) = blocks._pack_blocks([batch], shape)
    assert sum(map(len, packed["levels"].to_pylist())) == NUM_ROWS * 4 * 2


@pytest.mark.parametrize("is_bundled", [True, False])
@pytest.mark.parametrize("vector_count", [3, 60])
def test_gradients_and_hessian_match_dense_computation(
    examples, is_bundled, vector_count
):
    shape, batch, matrix, labels = examples
    shape = shape if is_bundled else replace(shape, level_ranges=())
    weights = np.random.default_rng(4).normal(size=(vector_count, shape.width))
    weight_batch = blocks.WeightBatch(weights, np.zeros(vector_count), [0], shape.width)
    (result_batch,) = blocks._sum_partition(
        blocks._pack_blocks([batch], shape), shape, weight_batch
    )
    aggregates = blocks.PassAggregates(weight_batch)
    aggregates.flat += np.frombuffer(result_batch["sums"][0].as_buffer())

    probabilities = 1 / (1 + np.exp(-weights @ matrix.T))
    np.testing.assert_allclose(
        aggregates.gradients, (probabilities - (labels > 0)) @ matrix, atol=1e-9
    )
    curvature = probabilities[0] * (1 - probabilities[0])
    np.testing.assert_allclose(
        aggregates.hessians[0], matrix.T * curvature @ matrix, atol=1e-9
    )
