"""The passes over the training rows that a boosting round makes.

Rows are cached as blocks of NumPy columns, some 30 bytes a row. A pass adds up, per tree node, input and bin, what
the rows ask of the next tree. The sums are whole numbers, so they do not depend on how the rows are dealt to tasks.
"""

from __future__ import annotations

import gc
import math
import pickle
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import cache
from types import ModuleType

import numpy as np
import pyarrow as pa
from pyspark import RDD, cloudpickle
from pyspark.sql import DataFrame

from nephra.session import register_module_by_value

register_module_by_value(__name__)

Block = dict[str, np.ndarray]

# How many cells hold a row, and their compressed positions and sums.
_CompressedHistogram = tuple[int, bytes]

# Steps and curvatures are multiples of one over these.
STEP_GRID, CURVATURE_GRID = 256, 1024

# No sample asks for a step of more than this in log-odds, which keeps nearly pure leaves finite.
_MAX_STEP = 4

_BLOCK_ROWS = 60_000

# The arrays that a pass makes of one block take less than this.
_WORKING_BYTES = 2**23

# With fewer rows per cell than this, taking packed sums apart costs more than packing them saves.
_PACKED_ROWS_PER_CELL = 8

# With more tasks than this, their sums are merged on the executors before they reach the driver.
_MOST_REPORTS = 64

_XXH64_PRIMES = (
    0x9E3779B185EBCA87,
    0xC2B2AE3D27D4EB4F,
    0x165667B19E3779F9,
    0x85EBCA77C2B2AE63,
    0x27D4EB2F165667C5,
)
_SQL_HASH_SEED = 42


def freeze_imports_for_gc() -> None:
    """Take the libraries that a worker has loaded out of its garbage collections, unless they are out already.

    PySpark collects after every task, and going through pandas and Arrow takes longer than most passes.
    """
    if ModuleType in map(type, gc.get_objects()):
        gc.collect()
        gc.freeze()


def _reuse_freed_memory() -> None:
    """Have the worker keep the memory of one block for the next, rather than fetch it from the system page by page.

    The GNU C library holds on to twice the largest allocation that it has seen freed, so one large one is enough.
    """
    np.empty(_WORKING_BYTES, np.uint8)


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], rows: int
) -> Iterator[pa.Table]:
    """Join a task's batches into tables of about ``rows`` rows."""
    held, count = [], 0
    for batch in batches:
        held.append(batch)
        count += batch.num_rows
        if count >= rows:
            yield pa.Table.from_batches(held)
            held, count = [], 0
    if count:
        yield pa.Table.from_batches(held)


def downcast_unsigned(counts: np.ndarray) -> np.ndarray:
    """Whole numbers from 0 up, in the smallest type that holds them."""
    return counts.astype(np.min_scalar_type(int(counts.max(initial=0))))


def as_blocks(rows: DataFrame, max_bins: int) -> RDD[Block]:
    """Pack rows of a key, positives, negatives and bin numbers. In a block, bins count from 1 and 0 is missing."""

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in coalesce_batches(batches, _BLOCK_ROWS):
            columns = np.array(
                [column.fill_null(-1).to_numpy() for column in table.columns], np.int64
            )
            bins = (columns[3:] + 1).astype(np.min_scalar_type(max_bins - 1))
            block = {
                "key": columns[0].astype(np.uint64),
                "labels": downcast_unsigned(columns[1:3]),
                "bins": bins,
            }
            yield pa.record_batch({"block": [pickle.dumps(block)]})

    return rows.mapInArrow(pack, "block binary").rdd.map(
        lambda row: pickle.loads(row.block)
    )


def _rotate_left(words: np.ndarray, bits: int) -> np.ndarray:
    return words << bits | words >> (64 - bits)


def _xxhash_round(state: np.ndarray | int, words: np.ndarray) -> np.ndarray:
    first, second, _, fourth, _ = _XXH64_PRIMES
    return (
        _rotate_left(_rotate_left(words * second, 31) * first ^ state, 27) * first
        + fourth
    )


def _avalanche(state: np.ndarray) -> np.ndarray:
    _, second, third, _, _ = _XXH64_PRIMES
    state = (state ^ state >> 33) * second
    state = (state ^ state >> 29) * third
    return (state ^ state >> 32).view(np.int64)


def _xxhash64(keys: np.ndarray, seed: int) -> np.ndarray:
    """The XXH64 of 64-bit keys, as SQL's ``xxhash64`` continues it from the hash ``seed`` of its earlier arguments."""
    return _avalanche(_xxhash_round((seed + _XXH64_PRIMES[4] + 8) % 2**64, keys))


def seed_hash(number: int) -> int:
    """SQL's ``xxhash64`` of a number of fewer than 32 digits, written as text."""
    first, second, third, _, fifth = _XXH64_PRIMES
    text = str(number).encode()
    state = np.array([_SQL_HASH_SEED + fifth + len(text)], np.uint64)
    while text:
        width = 8 if len(text) >= 8 else 4 if len(text) >= 4 else 1
        word = np.array([int.from_bytes(text[:width], "little")], np.uint64)
        text = text[width:]
        if width == 8:
            state = _xxhash_round(state, word)
        elif width == 4:
            state = _rotate_left(state ^ word * first, 23) * second + third
        else:
            state = _rotate_left(state ^ word * fifth, 11) * first
    return int(_avalanche(state)[0])


def newton_steps(
    block: Block, margin: np.ndarray, positive_weight: float, share: float, seed: int
) -> Block:
    """The ``bins`` of each row, the ``step`` that it asks for and the ``curvature`` behind it, both in grid units.

    About ``share`` of the rows are drawn. Every level of a tree reads the result, so it holds nothing else.
    """
    positives, negatives = block["labels"]
    weight = positives * positive_weight + negatives
    risk = 1 / (1 + np.exp(-margin))
    error = 1 - negatives / weight - risk
    unit_curvature = np.maximum(
        np.maximum(risk * (1 - risk), np.abs(error) / _MAX_STEP), 1e-6
    )
    curvature = np.ceil(weight * unit_curvature * CURVATURE_GRID)
    step = np.rint(error / unit_curvature * STEP_GRID).astype(np.int16)
    steps = {
        "bins": block["bins"],
        "step": step,
        "curvature": downcast_unsigned(curvature),
    }
    if share >= 1:
        return steps
    drawn = np.flatnonzero(
        _xxhash64(block["key"], seed) % 1_000_000 < round(share * 1_000_000)
    )
    return {name: values.take(drawn, axis=-1) for name, values in steps.items()}


def _rows_at(
    nodes: Sequence[int],
    splits: Mapping[int, tuple[int, int]],
    places: Sequence[np.ndarray],
    drawn: np.ndarray,
) -> Iterator[np.ndarray]:
    """The positions of the drawn rows in each node. Neighbouring nodes share the tests on their way from the root."""
    way = [(1, drawn)]
    for node in nodes:
        ancestors = [node >> up for up in reversed(range(node.bit_length()))]
        while way[-1][0] not in ancestors:
            way.pop()
        for child in ancestors[len(way) :]:
            source, last_left = splits[child // 2]
            passes = (
                places[source] > last_left if child % 2 else places[source] <= last_left
            )
            way.append((child, way[-1][1] & passes))
        yield way[-1][1].nonzero()[0]


def _accumulate_unpacked(
    sums: np.ndarray,
    cells: Iterable[np.ndarray],
    curvature: np.ndarray,
    step: np.ndarray,
) -> None:
    """Add rows to ``sums`` one power at a time. ``cells`` gives, per input, the cell of each row."""
    curvature = curvature.astype(np.int64)
    step = step.astype(np.int64)
    weighted = curvature * step
    terms = (curvature, weighted, weighted * step)
    for source, own in enumerate(cells):
        for power, term in enumerate(terms):
            np.add.at(sums[power, source], own, term)


def _accumulate_packed(
    sums: np.ndarray,
    cells: Iterable[np.ndarray],
    curvature: np.ndarray,
    step: np.ndarray,
) -> None:
    """:func:`_add_apart` in one addition per row and input, with the three terms as one complex number.

    The real part holds the curvature from bit 32 up, and below it the weighted step, raised so that it is never
    negative. While that sum stays under 2^53, the curvatures add up to less than 2^21, so the steps cannot reach
    bit 32 and neither part has been rounded. The rows of any heavier cell are added apart.
    """
    rise = _MAX_STEP * STEP_GRID
    terms = np.empty(len(step), complex)
    real_step = step.astype(float)
    np.multiply(curvature, real_step + (2**32 + rise), out=terms.real)
    np.multiply(curvature, real_step * real_step, out=terms.imag)
    for source, own in enumerate(cells):
        packed = np.zeros(sums.shape[2], complex)
        np.add.at(packed, own, terms)
        is_heavy = packed.real >= 2**53
        if is_heavy.any():
            rows = np.flatnonzero(is_heavy.take(own))
            _accumulate_unpacked(
                sums[:, source : source + 1],
                [own.take(rows)],
                curvature.take(rows),
                step.take(rows),
            )
            packed[is_heavy] = 0
        whole = packed.real.astype(np.int64)
        cover = whole >> 32
        sums[:, source] += (
            cover,
            whole - cover * (2**32 + rise),
            packed.imag.astype(np.int64),
        )


def block_sums(
    blocks: Iterable[Block],
    inputs: Sequence[tuple[int, int]],
    n_places: int,
    splits: Mapping[int, tuple[int, int]],
    nodes: Sequence[int],
) -> np.ndarray:
    """The sums of curvature times the step's powers 0, 1 and 2, indexed by power, node, input and place.

    An input is a feature and the place of its missing values: 0 before its bins, or the one after them. The root is
    node 1 and node k has the children 2k and 2k + 1. ``splits`` gives a node's input and last place on the left.
    """
    sums = np.zeros((3, len(inputs), len(nodes) * n_places), np.int64)
    for block in blocks:
        bins = block["bins"]
        places = [
            np.minimum(bins[feature] - 1, last) if last else bins[feature]
            for feature, last in inputs
        ]
        curvature = block["curvature"]
        step = block["step"]
        if list(nodes) == [1]:
            # The root holds every row, so its columns are summed as they lie.
            cells_per_input = (column.astype(np.intp) for column in places)
        else:
            found = list(_rows_at(nodes, splits, places, curvature > 0))
            rows, starts = np.concatenate(found), np.repeat(
                np.arange(len(nodes)) * n_places, list(map(len, found))
            )
            curvature = curvature.take(rows)
            step = step.take(rows)
            cells_per_input = (starts + column.take(rows) for column in places)
        add = (
            _accumulate_packed
            if len(step) >= _PACKED_ROWS_PER_CELL * sums.shape[2]
            else _accumulate_unpacked
        )
        add(sums, cells_per_input, curvature, step)
    return np.ascontiguousarray(
        sums.reshape(3, len(inputs), len(nodes), n_places).swapaxes(1, 2)
    )


def _compress_histogram(sums: np.ndarray) -> _CompressedHistogram:
    """The cells of :func:`block_sums` that hold a row, and their sums, in about a third of their plain size.

    Bytes of equal significance are laid side by side, where the high ones compress to almost nothing. A task whose
    result takes more than one write to its socket often waits as long for the last one as it worked.
    """
    filled = np.flatnonzero(sums[0] > 0)
    numbers = np.vstack(
        [np.diff(filled, prepend=0), sums.reshape(3, -1).take(filled, axis=1)]
    ).astype("<i8")
    return len(filled), pa.compress(
        numbers.view(np.uint8).reshape(-1, 8).T.tobytes(), "zstd", asbytes=True
    )


def _merge_histograms(
    reports: Iterable[_CompressedHistogram], n_cells: int
) -> np.ndarray:
    """The sums in some reports, indexed by power and cell."""
    sums = np.zeros((3, n_cells), np.int64)
    for n_filled, content in reports:
        planes = np.frombuffer(
            pa.decompress(content, 32 * n_filled, "zstd", asbytes=True), np.uint8
        )
        gaps, *powers = np.stack(planes.reshape(8, 4, n_filled), axis=-1).view("<i8")[
            ..., 0
        ]
        filled = gaps.cumsum()
        for total, values in zip(sums, powers):
            total[filled] += values
    return sums


def _compute_partition_histogram(
    blocks: Iterable[Block], *level
) -> Iterator[_CompressedHistogram]:
    """A task's report on its :func:`block_sums`."""
    freeze_imports_for_gc()
    _reuse_freed_memory()
    yield _compress_histogram(block_sums(blocks, *level))


@cache
def _serialize_task() -> bytes:
    """The code of a pass is the same for every level of every tree, so it is serialised only once."""
    return cloudpickle.dumps(_compute_partition_histogram)


def node_sums(
    blocks: RDD[Block],
    inputs: Sequence[tuple[int, int]],
    n_places: int,
    splits: Mapping[int, tuple[int, int]],
    nodes: Sequence[int],
) -> np.ndarray:
    """The :func:`block_sums` of all tasks, added up."""
    shape = (len(nodes), len(inputs), n_places)
    code = _serialize_task()
    reports = blocks.mapPartitions(
        lambda part: pickle.loads(code)(part, inputs, n_places, splits, nodes)
    )
    n_cells = math.prod(shape)

    def merge(*some: _CompressedHistogram) -> _CompressedHistogram:
        return _compress_histogram(_merge_histograms(some, n_cells))

    are_few = blocks.getNumPartitions() <= _MOST_REPORTS
    return _merge_histograms(
        reports.collect() if are_few else [reports.treeReduce(merge)], n_cells
    ).reshape(3, *shape)
