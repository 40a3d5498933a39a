"""Find stretches of words that repeat with a period, such as a model's loops, and collapse them.

A run is a stretch that repeats its first words several times over and can't be
extended. Its period is the length of a Lyndon word (smaller than all its proper
suffixes) that starts in the run and is the longest one there, for some order of
the words or for the reverse order. Phase one of Baier's suffix sorting finds
the longest Lyndon word at every place: it sorts suffixes into groups, whose
members begin with the same such word. Where neighbouring Lyndon words lie in
one group, they are extended to both sides, as far as the period holds.

Texts are searched where a long window of words occurs again nearby, which no
run can do without. Documents stay where they are.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlens.llm.common import by_batch, map_batches, offsets, whole_text

#: Words of a run, and how often its period must fit into it.
MIN_WORDS, MIN_REPEATS = 24, 3
#: Words of the window that must occur again, at most.
WINDOW = 16
MIX = np.uint64(0x9E3779B97F4A7C15)

RUNS = pa.list_(pa.struct({"start": pa.int64(), "length": pa.int64(), "period": pa.int64()}))
#: What a search adds to each row.
FOUND = "n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string"


class Run(NamedTuple):
    start: int
    length: int
    period: int


def lyndon_groups(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every place, the length of the longest Lyndon word that starts there, and a number that equal ones share.

    Groups of suffixes are visited from the highest down. A visited group's word
    is appended to the word of the nearest lower suffix before it, as often as
    it follows there; suffixes that got the same words appended to the same word
    form a new group just above their old one.
    """
    size = len(values)
    distinct, first_groups = np.unique(values, return_inverse=True)
    order = np.argsort(first_groups, kind="stable")
    cuts = np.flatnonzero(np.diff(first_groups[order])) + 1
    members = [(part + 1).tolist() for part in np.split(order, cuts)]  # places from 1 on; 0 ends the text to the left
    group = [-1, *first_groups.tolist()]
    length = [1] * len(distinct)
    below, above = list(range(-1, len(distinct) - 1)), list(range(1, len(distinct) + 1))
    left, right = list(range(-1, size + 1)), list(range(1, size + 3))  # neighbours among places not visited yet
    current = len(distinct) - 1
    while current >= 0:
        followed: dict[tuple[int, int], list[int]] = {}
        before = times = 0
        for place in (*members[current], 0):
            if place and group[place] != current:
                continue  # moved to a higher group
            nearest = left[place] if place else -1
            if nearest != before:
                if before > 0:
                    followed.setdefault((times, group[before]), []).append(before)
                before, times = nearest, 0
            times += 1
            if place:
                right[nearest], left[right[place]] = right[place], nearest
        for times, old in sorted(followed, reverse=True):
            moved = followed[times, old]
            new = len(members)
            members.append(moved)
            length.append(length[old] + times * length[current])
            upper = above[old]
            below.append(old)
            above.append(upper)
            above[old] = below[upper] = new
            for place in moved:
                group[place] = new
        members[current] = []
        current = below[current]
    groups = np.array(group[1:], np.int64)
    return np.array(length, np.int64)[groups], groups


def common_extension(a: np.ndarray, b: np.ndarray) -> int:
    """How many values ``a`` and ``b`` have in common from their start."""
    size, done, step = min(len(a), len(b)), 0, 32
    while done < size:
        unequal = np.flatnonzero(a[done : min(size, done + step)] != b[done : min(size, done + step)])
        if len(unequal):
            return done + int(unequal[0])
        done, step = done + step, 2 * step
    return size


def runs(values: np.ndarray, min_length: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> set[Run]:
    """All runs of at least ``min_length`` values in which the smallest period fits ``min_repeats`` times.

    From three repeats on, a run holds its Lyndon word twice in a row.
    """
    if min_repeats < 3:
        raise ValueError("min_repeats must be 3 or more")
    found = set()
    places = np.arange(len(values))
    for ordered in (values, -values):
        roots, group = lyndon_groups(ordered)
        beyond = places + roots
        again = np.zeros(len(values), bool)
        inside = beyond < len(values)
        again[inside] = group[beyond[inside]] == group[inside]
        first = again.copy()
        first[beyond[again]] = False  # these continue the root before them
        for start in np.flatnonzero(first).tolist():
            period = int(roots[start])
            last = start + period
            while again[last]:
                last += period
            if last - start + 3 * period - 2 < max(min_length, min_repeats * period):
                continue  # too short, even if a part of the root stands on either side
            end = last + period + common_extension(values[last + period :], values[last:])
            start -= common_extension(values[:start][::-1], values[: start + period][::-1])
            if end - start >= max(min_length, min_repeats * period):
                found.add(Run(start, end - start, period))
    return found


def repeating_stretches(values: np.ndarray, text: np.ndarray, window: int, min_repeats: int) -> np.ndarray:
    """First and last place (exclusive) of the stretches that may hold a run.

    ``values`` holds all texts, each behind a value of its own, and ``text``
    numbers them. In a run, every window occurs again after the period, so the
    stretches from each window to the end of its next copy cover the run.
    """
    windows = len(values) - window + 1
    if windows <= 0:
        return np.zeros((0, 2), np.int64)
    scrambled = values.astype(np.uint64) * MIX
    scrambled ^= scrambled >> np.uint64(29)
    hashes = text[:windows].astype(np.uint64)
    for k in range(window):
        hashes = hashes * MIX + scrambled[k : k + windows]
    order = np.argsort(hashes, kind="stable")
    here, later = order[:-1], order[1:]
    near = (hashes[here] == hashes[later]) & (text[here] == text[later])
    near &= (later - here) * min_repeats <= np.bincount(text)[text[here]]
    change = np.zeros(len(values) + 1, np.int64)
    change[here[near]] += 1
    change[later[near] + window] -= 1
    return np.flatnonzero(np.diff(np.cumsum(change) > 0, prepend=False)).reshape(-1, 2)


def search(texts: list[str], min_length: int, min_repeats: int) -> list[tuple[int, list[Run], str]]:
    """For every text its number of words, its runs in order, and its words without the repeats."""
    words = [text.encode().split() for text in texts]  # of bytes, this knows ASCII white space alone
    number = defaultdict(count(len(texts)).__next__)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    text = np.repeat(np.arange(len(words)), sizes + 1)
    starts = offsets(sizes + 1)[:-1] + 1
    values = np.concatenate([part for i, found in enumerate(words) for part in ([i], np.fromiter(map(number.__getitem__, found), np.int64, len(found)))])
    window = min(WINDOW, max(2, min_length * (min_repeats - 1) // min_repeats))
    found: list[list[Run]] = [[] for _ in words]
    for first, end in repeating_stretches(values, text, window, min_repeats).tolist():
        at = first - int(starts[text[first]])
        found[text[first]] += (Run(at + run.start, run.length, run.period) for run in runs(values[first:end], min_length, min_repeats))
    return [(len(one), sorted(of_text, key=lambda run: (run.start, run.period)), _collapsed(one, of_text)) for one, of_text in zip(words, found, strict=True)]


def _collapsed(words: list[bytes], found: list[Run]) -> str:
    if found:
        kept = np.ones(len(words), bool)
        for run in found:
            kept[run.start + run.period : run.start + run.length] = False
        words = [words[i] for i in np.flatnonzero(kept).tolist()]
    return b" ".join(words).decode()


def with_runs(docs: DataFrame, min_length: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> DataFrame:
    """``docs`` as the struct ``row``, with ``n_words``, ``runs`` and the ``collapsed`` text.

    Words are runs of anything but ASCII white space, numbered from 0. Each run
    has its ``start``, ``length`` and smallest ``period`` in words; it has at
    least ``min_length`` words and its period fits ``min_repeats`` times, which
    must be 3 or more. The collapsed text keeps, of every run, just the first
    period, and has one space between words. A null text counts as empty.
    """
    rows = docs.select(F.struct("*").alias("row")).select("row", whole_text("row.text").alias("text"))
    schema = T.StructType([rows.schema["row"], *T.StructType.fromDDL(FOUND)])

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        sizes, found, collapsed = zip(*search(batch["text"].to_pylist(), min_length, min_repeats), strict=True)
        listed = pa.array([[run._asdict() for run in of_text] for of_text in found], RUNS)
        return pa.RecordBatch.from_arrays([batch["row"], pa.array(sizes, pa.int64()), listed, pa.array(collapsed, pa.string())], schema.names)

    return map_batches(rows, by_batch(work), schema)


def most_repeated(runs: Column) -> Column:
    """The run whose period fits most often, by exact fractions; the earliest and then shortest period of several."""
    order = lambda a, b: F.when(a.length * b.period > b.length * a.period, -1).when(a.length * b.period < b.length * a.period, 1).otherwise(
        F.when((a.start < b.start) | ((a.start == b.start) & (a.period < b.period)), -1).otherwise(1)
    )
    return F.get(F.array_sort(runs, order), F.lit(0))


def summary(found: DataFrame) -> DataFrame:
    """One row per ``with_runs`` row: its number of runs, the most repeated one, and digests of all runs and of the collapsed text."""
    listed = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run.start, run.length, run.period), F.lit("\n")))
    best = F.col("best")
    return found.withColumn("best", most_repeated(F.col("runs"))).select(
        "row.doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        best.start.alias("start"),
        best.length.alias("length"),
        best.period.alias("period"),
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
