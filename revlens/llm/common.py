"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlens.session import fresh_folder, share_package

#: A word is a run of anything but ASCII white space.
WORD_GAP = r"[\x20\x09-\x0D]+"


def texts(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` alone, a null text as the empty one."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text"))


def whole_text(name: str = "text") -> Column:
    return F.coalesce(F.col(name), F.lit(""))


def stored(frame: DataFrame, purpose: str) -> DataFrame:
    """Write a table to the shared folder and read it back.

    Later steps then depend on files that outlive any executor, and an
    expensive or non-deterministic step runs once.
    """
    path = fresh_folder(frame.sparkSession, purpose)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


#: Empty what operators remember between the batches of a task.
_forgetting: list[Callable[[], None]] = []


def until_task_end(forget: Callable[[], None]) -> None:
    """Have ``forget`` called whenever a task ends, so that memories of one step don't add up with the next one's."""
    _forgetting.append(forget)


def return_memory() -> None:
    """Forget, and give freed memory back to the system: Python workers live on between tasks, beside the executor's heap."""
    for forget in _forgetting:
        forget()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only in the GNU C library
    if trim:
        trim(0)


def map_batches(frame: DataFrame, function: Callable, schema: str | T.StructType) -> DataFrame:
    """``frame.mapInArrow``, with this package at hand on executors that don't have it installed."""
    share_package(frame.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            yield from function(batches)
        finally:
            return_memory()

    return frame.mapInArrow(run, schema)


def map_groups(frame: DataFrame, key: str, function: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
    """``applyInArrow`` for few large groups, each of which returns its memory."""

    def run(table: pa.Table) -> pa.Table:
        try:
            return function(table)
        finally:
            return_memory()

    return frame.groupBy(key).applyInArrow(run, schema)


def portions(batch: pa.RecordBatch, column: str, limit: int) -> Iterator[pa.RecordBatch]:
    """Consecutive rows of ``batch`` with about ``limit`` bytes (texts) or items (lists) in ``column``; a larger row stands alone."""
    values = batch[column]
    lengths = values.value_lengths() if pa.types.is_list(values.type) else pc.binary_length(values)
    part = np.cumsum(lengths.fill_null(0).to_numpy(zero_copy_only=False)) // limit
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for first, end in zip(cuts, cuts[1:], strict=False):
        if end > first:
            yield batch.slice(first, end - first)


def by_batch(work: Callable[[pa.RecordBatch], pa.RecordBatch], column: str = "text", limit: int = 6_000_000) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A ``mapInArrow`` function that works on ``portions`` of the rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in portions(batch, column, limit):
                yield work(part)

    return run


def take_runs(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray, index: np.ndarray) -> np.ndarray:
    """Concatenate the runs ``values[starts[i] : starts[i] + sizes[i]]`` for every i in ``index``."""
    parts = [values[:0]]
    for first in range(0, len(index), 1 << 18):  # the places of all values at once would take far more room than the values
        part = index[first : first + (1 << 18)]
        ends = np.cumsum(sizes[part])
        parts.append(values[np.arange(ends[-1]) + np.repeat(starts[part] - (ends - sizes[part]), sizes[part])])
    return np.concatenate(parts)


def offsets(sizes: np.ndarray) -> np.ndarray:
    """Start of each run, and the end of the last."""
    return np.concatenate(([0], np.cumsum(sizes)))


def list_array(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets(sizes), pa.int32()), pa.array(values))


def hinted(frame: DataFrame, rows: int = 1_000_000) -> DataFrame:
    """A stored table of few short columns, marked for broadcasting if it is counted to have at most ``rows`` rows."""
    return F.broadcast(frame) if frame.count() <= rows else frame


class WordHashes(dict):
    """64-bit hash of each word, remembered."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 500_000:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value
