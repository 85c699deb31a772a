"""Training rows cached as compact blocks, and the Spark job that aggregates the loss over them.

Each row is stored as its numeric values and the indices of its active indicators: 66 bytes for the
click log, compared with over 900 for a dense vector. A pass is a ``mapInArrow`` in which each task
multiplies its blocks by a matrix of weight vectors and returns one partial sum. The cache preserves
lineage, so blocks on a lost executor are recomputed from the input.

Low-cardinality categorical features are bundled, with a single code for each combination of levels.
A pass then needs one lookup and addition per bundle instead of one per feature.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from clickstat.runtime import repartition_small_input, session_setting
from clickstat.tasks import register_module_by_value

register_module_by_value(__name__)

# Small enough for a block's matrices to fit in the CPU cache.
BLOCK_ROWS = 2048
# The equivalent limit for sparse passes, whose arrays are much smaller.
STORED_BLOCK_ROWS = 8192
# Maximum number of level combinations in a bundle of categorical features.
MAX_BUNDLE_COMBINATIONS = 1024
# Cap the tasks per core so the number of partial sums in a pass does not grow with the table.
TASKS_PER_CORE = 4
# Use fewer tasks per core (at least one) if their partial sums would exceed this total size.
SUM_BYTES_PER_CORE = 8 << 20
# Spark's default Arrow batch size assumes narrow rows and would send hundreds of blocks at once.
BATCH_BYTES = 1 << 20
# Rows are about four times larger before packing.
PACKING_BATCH_BYTES = 4 << 20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# Tree aggregation fan-in: roughly the most partial sums that any task or the driver receives.
MERGE_FAN_IN = 32
# Smaller factors do not affect the sums, but their products underflow, which slows down the CPU.
NEGLIGIBLE_CURVATURE = 1e-30

_BLOCK_SCHEMA = "part bigint, sign double, size bigint, values binary, levels binary"
_SUM_SCHEMA = "sums binary"


@dataclass(frozen=True)
class RowShape:
    """Layout of a row's ``width`` coordinates: a constant 1, numeric values, then 0/1 indicators.

    Each row has ``value_count`` numeric values and ``level_count`` active indicators. With
    ``has_offset``, the values end with an extra offset that is added directly to the margin.
    ``level_ranges``, if known, gives the coordinate range of each active indicator.
    """

    value_count: int
    level_count: int
    width: int
    has_offset: bool = False
    level_ranges: tuple[range, ...] = ()

    @property
    def number_count(self) -> int:
        """The length of a row's values array, including any offset."""
        return self.value_count + self.has_offset


class _LevelEncoding:
    """Identity encoding of active indicator indices. ``codes`` has one column per input row."""

    def __init__(self, width: int) -> None:
        self.code_type = np.min_scalar_type(width)

    def encode(self, levels: np.ndarray) -> np.ndarray:
        """Encode each row's active indicator indices."""
        return levels.T.astype(self.code_type)

    def decode(self, codes: np.ndarray) -> np.ndarray:
        """Return each row's active indicator indices. Out-of-range indices are padding."""
        return codes.T

    def per_code(self, vectors: np.ndarray) -> np.ndarray:
        """Convert weight vectors from one entry per indicator to one entry per code."""
        return vectors

    def per_coordinate(self, sums: np.ndarray) -> np.ndarray:
        """Convert sums in the :meth:`per_code` layout to per-coordinate sums."""
        return sums


class _BundledLevelEncoding(_LevelEncoding):
    """Encodes the active indicators of each bundle of adjacent categorical features as one code."""

    def __init__(self, shape: RowShape, bundles: list[list[range]]) -> None:
        self._bundles = bundles
        self._first = 1 + shape.value_count
        self._width = shape.width
        max_length = max(map(len, bundles))
        padded = [
            bundle + [[shape.width]] * (max_length - len(bundle)) for bundle in bundles
        ]
        self._members = np.array(
            [members for bundle in padded for members in product(*bundle)]
        )
        super().__init__(self._first + len(self._members))

    def encode(self, levels: np.ndarray) -> np.ndarray:
        codes = []
        code_offset = self._first
        columns = iter(levels.T)
        for bundle in self._bundles:
            level_indices = [
                next(columns) - level_range.start for level_range in bundle
            ]
            codes.append(
                code_offset
                + np.ravel_multi_index(level_indices, list(map(len, bundle)))
            )
            code_offset += math.prod(map(len, bundle))
        return np.array(codes, self.code_type)

    def decode(self, codes: np.ndarray) -> np.ndarray:
        return self._members.take(codes.T - self._first, axis=0).reshape(
            codes.shape[1], -1
        )

    def per_code(self, vectors: np.ndarray) -> np.ndarray:
        padded = np.pad(vectors, ((0, 0), (0, 1)))
        return np.hstack(
            [vectors[:, : self._first], sum(padded[:, m] for m in self._members.T)]
        )

    def per_coordinate(self, sums: np.ndarray) -> np.ndarray:
        members = self._members.ravel()
        bundle_size = self._members.shape[1]
        member_sums = (row[self._first :].repeat(bundle_size) for row in sums)
        totals = np.array(
            [np.bincount(members, values, self._width + 1) for values in member_sums]
        )
        totals[:, : self._first] = sums[:, : self._first]
        return totals[:, :-1]


def _choose_level_encoding(shape: RowShape) -> _LevelEncoding:
    bundles: list[list[range]] = []
    for level_range in shape.level_ranges:
        if (
            bundles
            and math.prod(map(len, [*bundles[-1], level_range]))
            <= MAX_BUNDLE_COMBINATIONS
        ):
            bundles[-1].append(level_range)
        else:
            bundles.append([level_range])
    use_bundling = len(bundles) < len(shape.level_ranges)
    return (
        _BundledLevelEncoding(shape, bundles)
        if use_bundling
        else _LevelEncoding(shape.width)
    )


@dataclass(frozen=True, eq=False)
class WeightBatch:
    """Weight vectors to evaluate in a single pass, one per row of ``coefficients``.

    Vector ``k`` trains on all rows except those whose ``part`` is ``held_out[k]``. For the vectors
    listed in ``curved``, the pass also computes the Hessian over the first ``curvature_width``
    coordinates. Single precision is twice as fast, and sufficient if the Hessian only guides a
    search. ``class_weights`` scale the derivatives of negative and positive examples, respectively.
    """

    coefficients: np.ndarray
    held_out: np.ndarray
    curved: Sequence[int] = ()
    curvature_width: int = 0
    class_weights: tuple[float, float] = (1.0, 1.0)
    curvature_type: type = np.float64


class PassAggregates:
    """Aggregates from one pass, stored as views of a flat array so merging is a single addition.

    ``rows``, ``losses`` and ``predicted`` (predicted clicks) are indexed by weight vector, held-out
    flag and label. Derivatives cover the training rows only.
    """

    def __init__(self, probe: WeightBatch) -> None:
        n_vectors, width = probe.coefficients.shape
        dim = probe.curvature_width
        end_offsets = np.cumsum(
            [12 * n_vectors, n_vectors * width, len(probe.curved) * dim * dim]
        )
        self.flat = np.zeros(end_offsets[-1])
        metrics, gradients, hessians = np.split(self.flat, end_offsets[:-1])
        self.rows, self.losses, self.predicted = metrics.reshape(3, n_vectors, 2, 2)
        self.gradients = gradients.reshape(n_vectors, width)
        self.hessians = hessians.reshape(len(probe.curved), dim, dim)


def _serialize_values(values: np.ndarray) -> bytes:
    """Serialize doubles as int32 if the cast is lossless (e.g. counters), otherwise as float64."""
    with np.errstate(invalid="ignore"):
        int_values = values.astype(np.int32)
    return (int_values if np.array_equal(int_values, values) else values).tobytes()


def _deserialize_values(data: bytes, count: int) -> np.ndarray:
    """Deserialize ``count`` values written by :func:`_serialize_values`."""
    return np.frombuffer(
        data, np.int32 if len(data) == 4 * count else np.float64
    ).astype(float)


def _pack_blocks(
    batches: Iterator[pa.RecordBatch], shape: RowShape
) -> Iterator[pa.RecordBatch]:
    """Group each batch by ``part`` and ``sign``, and pack each group into blocks."""
    encoding = _choose_level_encoding(shape)
    for batch in batches:
        n_rows = batch.num_rows
        parts, signs = batch["part"].to_numpy(), batch["sign"].to_numpy()
        values = (
            batch["values"].flatten().to_numpy().reshape(n_rows, shape.number_count)
        )
        levels = batch["levels"].flatten().to_numpy().reshape(n_rows, shape.level_count)
        order = np.lexsort((signs, parts))
        boundaries = np.flatnonzero(
            (np.diff(parts[order]) != 0) | (np.diff(signs[order]) != 0)
        )
        blocks = [
            group[start : start + STORED_BLOCK_ROWS]
            for group in np.split(order, boundaries + 1)
            for start in range(0, len(group), STORED_BLOCK_ROWS)
        ]
        if blocks:
            yield pa.record_batch(
                {
                    "part": [int(parts[block[0]]) for block in blocks],
                    "sign": [float(signs[block[0]]) for block in blocks],
                    "size": [len(block) for block in blocks],
                    "values": [_serialize_values(values[block].T) for block in blocks],
                    "levels": [
                        encoding.encode(levels[block]).tobytes() for block in blocks
                    ],
                }
            )


@dataclass(eq=False)
class _Block:
    """Rows with the same ``part`` and ``sign``, and the matrix operations used in a pass.

    Arrays have one column per input row. Unless ``is_dense`` is set, weight vectors and gradients
    use the :meth:`_LevelEncoding.per_code` layout.
    """

    part: int
    sign: float
    values: np.ndarray
    offsets: np.ndarray
    codes: np.ndarray
    coding: _LevelEncoding
    width: int
    is_dense: bool

    def __post_init__(self) -> None:
        self.size = self.values.shape[1]
        self._numeric = slice(1, 1 + len(self.values))
        self._matrix = self._expand(self.width) if self.is_dense else None

    def _expand(self, width: int) -> np.ndarray:
        matrix = np.zeros((self.size, width + 1))
        matrix[:, 0] = 1.0
        matrix[:, self._numeric] = self.values.T
        np.put_along_axis(
            matrix, np.minimum(self.coding.decode(self.codes), width), 1.0, axis=1
        )
        return matrix[:, :width]

    def leading_columns(self, width: int) -> np.ndarray:
        """Return the first ``width`` columns of the block's dense design matrix."""
        return self._matrix[:, :width] if self.is_dense else self._expand(width)

    def margins(self, vectors: np.ndarray) -> np.ndarray:
        """Compute the margins, indexed by weight vector and row."""
        if self.is_dense:
            margins = vectors @ self._matrix.T
        else:
            margins = vectors[:, :1] + vectors[:, self._numeric] @ self.values
            for margin, vector in zip(margins, vectors):
                for codes in self.codes:
                    margin += vector[codes]
        return margins + self.offsets if self.offsets.size else margins

    def add_gradients(self, gradients: np.ndarray, margin_grads: np.ndarray) -> None:
        """Accumulate gradients in place, given the loss derivatives with respect to the margins."""
        if self.is_dense:
            gradients += margin_grads @ self._matrix
            return
        gradients[:, 0] += margin_grads.sum(axis=1)
        gradients[:, self._numeric] += margin_grads @ self.values.T
        # Unpickled weights carry a copy of the float64 dtype, which makes ``add.at`` 10x slower.
        for gradient, margin_grad in zip(gradients, margin_grads.view(np.float64)):
            for codes in self.codes:
                np.add.at(gradient, codes, margin_grad)


def _unpack_blocks(
    record: dict,
    shape: RowShape,
    encoding: _LevelEncoding,
    is_dense: bool,
    max_rows: int,
) -> Iterator[_Block]:
    """Deserialize a stored block into blocks of at most ``max_rows`` rows."""
    n_rows = record["size"]
    values = _deserialize_values(record["values"], n_rows * shape.number_count).reshape(
        -1, n_rows
    )
    codes = (
        np.frombuffer(record["levels"], encoding.code_type)
        .astype(np.intp)
        .reshape(-1, n_rows)
    )
    arrays = values[: shape.value_count], values[shape.value_count :], codes
    for start in range(0, n_rows, max_rows):
        slices = (array[:, start : start + max_rows] for array in arrays)
        yield _Block(
            record["part"], record["sign"], *slices, encoding, shape.width, is_dense
        )


def _accumulate_block(
    sums: PassAggregates,
    block: _Block,
    probe: WeightBatch,
    vectors: np.ndarray,
    gradients: np.ndarray,
) -> None:
    """Accumulate a block's log loss, ``max(error, 0) + ln(1 + exp(-|error|))``, and derivatives."""
    held_out = probe.held_out == block.part
    label = int(block.sign > 0)
    metric_index = (np.arange(len(held_out)), held_out.astype(int), label)
    margins = block.margins(vectors)
    sums.rows[metric_index] += block.size
    sums.predicted[metric_index] += np.count_nonzero(margins >= 0, axis=1)

    # Reuse three buffers from here on, since allocating an array costs more than filling it.
    errors = np.multiply(margins, -block.sign, out=margins)
    exp_neg_abs = np.copysign(errors, -1)
    np.exp(exp_neg_abs, out=exp_neg_abs)
    scratch = np.log1p(exp_neg_abs)
    sums.losses[metric_index] += scratch.sum(axis=1)
    sums.losses[metric_index] += np.maximum(errors, 0, out=scratch).sum(axis=1)
    if held_out.all():
        return

    sample_weights = probe.class_weights[label] * ~held_out
    denominators = np.add(exp_neg_abs, 1, out=scratch)
    margin_grads = np.maximum(exp_neg_abs, errors > 0, out=errors)
    margin_grads /= denominators
    margin_grads *= -block.sign * sample_weights[:, None]
    block.add_gradients(gradients, margin_grads)

    if probe.curved:
        columns = block.leading_columns(probe.curvature_width).astype(
            probe.curvature_type
        )
        scaled = np.empty_like(columns)
        for hessian, k in zip(sums.hessians, probe.curved):
            row_scales = (
                block.sign
                * np.sqrt(sample_weights[k] * exp_neg_abs[k])
                / denominators[k]
            )
            row_scales[exp_neg_abs[k] < NEGLIGIBLE_CURVATURE] = 0
            np.multiply(columns, row_scales.astype(scaled.dtype)[:, None], out=scaled)
            hessian += scaled.T @ scaled


def _sum_partition(
    batches: Iterator[pa.RecordBatch], shape: RowShape, probe: WeightBatch
) -> Iterator[pa.RecordBatch]:
    sums = PassAggregates(probe)
    encoding = _choose_level_encoding(shape)
    # A dense matrix is faster once sparse lookups, across all vectors, average two per coordinate.
    lookups = len(probe.coefficients) * (1 + shape.value_count + shape.level_count)
    is_dense = lookups >= 2 * shape.width
    max_rows = BLOCK_ROWS if is_dense or probe.curved else STORED_BLOCK_ROWS
    vectors = probe.coefficients if is_dense else encoding.per_code(probe.coefficients)
    vectors, gradients = np.ascontiguousarray(vectors), np.zeros(vectors.shape)
    for batch in batches:
        for record in batch.to_pylist():
            for block in _unpack_blocks(record, shape, encoding, is_dense, max_rows):
                _accumulate_block(sums, block, probe, vectors, gradients)
    sums.gradients += gradients if is_dense else encoding.per_coordinate(gradients)
    if sums.rows.any():
        yield pa.record_batch({"sums": [sums.flat.tobytes()]})


def _merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = sum(
        np.frombuffer(blob.as_buffer()) for batch in batches for blob in batch["sums"]
    )
    if isinstance(total, np.ndarray):
        yield pa.record_batch({"sums": [total.tobytes()]})


class PackedRows:
    """Training rows packed for repeated passes. Exiting the ``with`` block unpersists the cache.

    ``rows`` has four non-null columns: ``part``, a split or fold ID used to hold out rows;
    ``sign``, the label as +1 or -1; and the ``values`` and ``levels`` arrays defined by ``shape``.
    For any other input schema, pass a ``decode`` function that converts its batches to this one.
    """

    def __init__(
        self,
        rows: DataFrame,
        shape: RowShape,
        cache: bool = True,
        decode: (
            Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]] | None
        ) = None,
    ) -> None:
        self.shape = shape
        self._context = rows.sparkSession.sparkContext
        pack = partial(_pack_blocks, shape=shape)
        if decode is None:
            examples_df = repartition_small_input(
                rows.select("part", "sign", "values", "levels")
            )
            self._blocks = examples_df.mapInArrow(pack, _BLOCK_SCHEMA)
        else:
            self._blocks = rows.mapInArrow(
                lambda batches: pack(decode(batches)), _BLOCK_SCHEMA
            )
        self._row_count: int | None = None
        if cache:
            self._blocks.persist()

    def __enter__(self) -> PackedRows:
        return self

    def __exit__(self, *error: object) -> None:
        self._blocks.unpersist()

    def _fill_cache(self) -> int:
        """Materialise the blocks in a separate job on the first call, and return the row count."""
        if self._row_count is None:
            spark = self._blocks.sparkSession
            with session_setting(spark, BATCH_BYTES_SETTING, str(PACKING_BATCH_BYTES)):
                (count,) = self._blocks.agg(F.sum("size")).collect()[0]
            self._row_count = count or 0
        return self._row_count

    @property
    def rows_per_core(self) -> float:
        """The average number of rows each core reads per pass. Counting materialises the cache."""
        return self._fill_cache() / self._context.defaultParallelism

    def sums(self, probe: WeightBatch) -> PassAggregates:
        """Aggregate all rows in one pass. Each task holds about :data:`BATCH_BYTES` at a time."""
        if self._blocks.is_cached:
            # Materialise first: packing during the pass would start a second Python worker per core.
            self._fill_cache()
        sums = PassAggregates(probe)
        cores = self._context.defaultParallelism
        tasks_per_core = max(
            1, min(TASKS_PER_CORE, SUM_BYTES_PER_CORE // sums.flat.nbytes)
        )
        aggregate = partial(_sum_partition, shape=self.shape, probe=probe)
        sums_df = self._blocks.coalesce(tasks_per_core * cores).mapInArrow(
            aggregate, _SUM_SCHEMA
        )
        # Keep the full merge tree for fewer, larger partial sums, or all would reach the driver.
        n_tasks = TASKS_PER_CORE * cores
        while n_tasks > MERGE_FAN_IN:
            n_tasks = math.ceil(n_tasks / MERGE_FAN_IN)
            repartitioned_df = sums_df.repartitionById(n_tasks, spark_partition_id())
            sums_df = repartitioned_df.mapInArrow(_merge_partition, _SUM_SCHEMA)
        with session_setting(
            self._blocks.sparkSession, BATCH_BYTES_SETTING, str(BATCH_BYTES)
        ):
            partial_sums = sums_df.toArrow()["sums"]
        for partial_sum in partial_sums:
            sums.flat += np.frombuffer(partial_sum.as_buffer())
        return sums
