"""Remove passages that repeat across documents, wherever they start.

A byte goes if a string of LENGTH bytes that covers it also starts in a document
with a smaller doc_id. The strings are suffixes of the texts cut to LENGTH
bytes: sorted, equal ones stand together and the smallest doc_id among them is
their home. Prefix polynomial hashes compare any two of them in one step, and
equal hashes are verified byte by byte.

Sorting every suffix of a large corpus isn't needed. Each string picks one
anchor inside itself by its content alone, so equal strings pick equal anchors,
and neighbouring strings mostly share theirs. Three passes over stored blocks
of documents follow:

1. Anchor hashes are dealt out by value to find those of several documents.
2. Around these anchors, the text that their strings cover is dealt out by
   anchor. There the suffixes are sorted and each learns whether it has an
   earlier home. Strings of frequent anchors are dealt out one by one, by their
   own hash, so that no anchor fills a task.
3. The answers return to the blocks, where the covered bytes are cut out.

Blocks send each value and each stretch of text once, however many of their
documents hold it.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlens.llm.common import map_batches, map_groups, offsets, portions, return_memory, stored, take_runs, until_task_end, whole_text

LENGTH = 50
#: Bytes of an anchor, and of the seed whose smallest hash in a string points to it.
ANCHOR, SEED = 26, 8
#: Text of a block, and of the documents hashed at a time.
BLOCK_BYTES, SLICE_BYTES = 3_000_000, 1_000_000
#: Text whose anchors one task compares at a time.
BUCKET_BYTES = 32_000_000
#: An anchor that starts more runs of strings than this is frequent.
FREQUENT = 5000
#: Answers of at most so many bytes in total are broadcast to the blocks.
SMALL_ANSWERS = 64_000_000
#: Anchor hashes are shortened until a chance match has this probability, as a power of 2.
CHANCE_BITS = 14
#: A row without an id never has a later document and is no one's home.
NO_ID = np.iinfo(np.int64).max

BASE = 0x9E3779B97F4A7C15
BYTE_VALUES = np.random.default_rng(50).integers(0, 1 << 63, 256, dtype=np.uint64) << np.uint64(1) | np.uint64(1)
SPANS = T.ArrayType(T.StructType().add("start", "integer").add("length", "integer"))


@lru_cache(maxsize=4)
def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of BASE and of its inverse modulo 2^64."""
    ones = np.ones(count, np.uint64)
    up, down = ones.copy(), ones
    up[1:], down[1:] = BASE, pow(BASE, -1, 1 << 64)
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


until_task_end(_powers.cache_clear)


class Hashes:
    """Prefix polynomial hashes of some bytes: the hash of any stretch in constant time."""

    def __init__(self, data: np.ndarray):
        size = 1 << max(20, int(len(data)).bit_length())
        up, self.down = _powers(size)
        self.prefix = np.concatenate((np.zeros(1, np.uint64), np.cumsum(BYTE_VALUES[data] * up[: len(data)], dtype=np.uint64)))

    def of(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        mixed = (self.prefix[starts + lengths] - self.prefix[starts]) * self.down[starts]
        mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return mixed ^ (mixed >> np.uint64(32))

    def every(self, length: int) -> np.ndarray:
        """Hashes of all stretches of ``length`` bytes."""
        count = max(0, len(self.prefix) - length)
        mixed = (self.prefix[length:] - self.prefix[:count]) * self.down[:count]
        mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return mixed ^ (mixed >> np.uint64(32))


def same(data: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether the LENGTH bytes at each place of ``a`` equal those at ``b``."""
    if not len(a):
        return np.zeros(0, bool)
    words = np.ndarray(len(data) - 7, np.uint64, data, strides=(1,))
    equal = np.ones(len(a), bool)
    for k in (*range(0, LENGTH - 8, 8), LENGTH - 8):
        equal &= words[a + k] == words[b + k]
    return equal


def _anchors(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring strings that share an anchor: first and last string, anchor hash, hash of all they cover."""
    count = len(data) - LENGTH + 1
    if count <= 0:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),) * 2
    hashes = Hashes(data)
    low = np.uint64((1 << 32) - 1)
    least = (hashes.every(SEED) & ~low) | np.arange(len(data) - SEED + 1, dtype=np.uint64)
    span, reach = LENGTH - SEED + 1, 1
    while reach * 2 <= span:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    if span > reach:
        least = np.minimum(least[: reach - span], least[span - reach :])
    starts = np.arange(count)
    anchor = starts + ((least & low).astype(np.int64) - starts) % (LENGTH - ANCHOR + 1)
    inside = np.ones(count + 2 * LENGTH, bool)  # strings that end in their own document, LENGTH places on
    for k in range(1, LENGTH):
        inside[ends - k + LENGTH] = False
    starts = np.flatnonzero(inside[LENGTH : LENGTH + count])
    anchor = anchor[starts]
    new = np.flatnonzero((np.diff(anchor, prepend=-1) != 0) | (np.diff(starts, prepend=-2) != 1))
    first, last = starts[new], starts[np.append(new[1:], len(starts))[: len(new)] - 1]
    anchor = anchor[new]
    covered = hashes.of(first, last - first + LENGTH) + (anchor - first).astype(np.uint64) * np.uint64(BASE)
    return first, last, hashes.of(anchor, ANCHOR), covered


class Block:
    """A stored block of documents with its runs of strings, sorted by anchor hash."""

    def __init__(self, row: dict):
        self.ids = np.frombuffer(row["ids"], np.int64)
        self.sizes = np.frombuffer(row["sizes"], np.int64)
        self.data = np.frombuffer(pa.decompress(row["data"], int(self.sizes.sum()), "zstd"), np.uint8)
        starts = offsets(self.sizes)
        cuts = np.flatnonzero(np.diff(starts[:-1] // SLICE_BYTES, prepend=-1))
        found = []
        for i, j in zip(cuts, [*cuts[1:], len(self.sizes)], strict=True):
            first, last, anchor, covered = _anchors(self.data[starts[i] : starts[j]], starts[i + 1 : j + 1] - starts[i])
            found.append((first + starts[i], last + starts[i], anchor, covered))
        first, last, anchor, covered = (np.concatenate(part) for part in zip(*found, strict=True))
        order = np.argsort(anchor, kind="stable")
        self.first, self.last, self.anchor, self.covered = first[order], last[order], anchor[order], covered[order]
        self.doc = self.ids[np.searchsorted(starts, self.first, side="right") - 1]
        self.new = np.diff(self.anchor, prepend=self.anchor[:1] ^ np.uint64(1)) != 0  # first run of each anchor hash

    def stretches(self, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Runs whose anchor hash is in ``shared`` (one flag per distinct hash), and for each the run that speaks for its text.

        Runs that cover equal text around their anchor are spoken for by one of the smallest doc_id.
        """
        runs = np.flatnonzero(shared[np.cumsum(self.new) - 1])
        order = runs[np.lexsort((self.doc[runs], self.covered[runs], self.anchor[runs]))]
        new = (np.diff(self.covered[order], prepend=~self.covered[order[:1]]) != 0) | (np.diff(self.anchor[order], prepend=~self.anchor[order[:1]]) != 0)
        speaker = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
        same_size = self.last[order] - self.first[order] == self.last[speaker] - self.first[speaker]
        alike = same_size & same(self.data, self.first[order], self.first[speaker]) & same(self.data, self.last[order], self.last[speaker])
        return order, np.where(alike, speaker, order)

    def questions(self, shared: list[dict]) -> Questions:
        """What to ask about the runs whose anchors are shared."""
        held, frequent = _flags(shared).reshape(-1, 2).T
        runs, speaker = self.stretches(held)
        speakers = runs[runs == speaker]
        often = frequent[np.cumsum(self.new) - 1][speakers]
        whole, single = speakers[~often], speakers[often]
        strings = self.last - self.first + 1
        places = take_runs(np.arange(len(self.data)), self.first, strings, single)
        doc, hashes = np.repeat(self.doc[single], strings[single]), string_hashes(self.data, places)
        order = np.lexsort((doc, hashes))
        places, doc, hashes = places[order], doc[order], hashes[order]
        new = np.diff(hashes, prepend=~hashes[:1]) != 0
        home = np.maximum.accumulate(np.where(new, np.arange(len(places)), 0))
        home = np.where(same(self.data, places, places[home]), home, np.arange(len(places)))
        asked = np.flatnonzero(home == np.arange(len(places)))
        key = np.concatenate((self.anchor[whole], hashes[asked]))
        order = np.argsort(key, kind="stable")
        start = np.concatenate((self.first[whole], places[asked]))[order]
        count = np.concatenate((strings[whole], np.ones(len(asked), np.int64)))[order]
        ids = np.concatenate((self.doc[whole], doc[asked]))[order]
        return Questions(runs, speaker, key[order], start, count, ids, places, places[home], doc > doc[home])


class Questions(NamedTuple):
    """Runs with those that speak for them; the stretches to ask about, by key; single strings with those that speak for them."""

    runs: np.ndarray
    speaker: np.ndarray
    key: np.ndarray
    start: np.ndarray
    count: np.ndarray
    ids: np.ndarray
    places: np.ndarray
    homes: np.ndarray
    later: np.ndarray


def string_hashes(data: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Hash of the LENGTH bytes at each place."""
    mixed = np.zeros(len(places), np.uint64)
    if len(places):
        words = np.ndarray(len(data) - 7, np.uint64, data, strides=(1,))
        for k in (*range(0, LENGTH - 8, 8), LENGTH - 8):
            mixed = (mixed ^ words[places + k]) * np.uint64(BASE)
            mixed ^= mixed >> np.uint64(32)
    return mixed


def _bucket(anchor: np.ndarray, buckets: int) -> np.ndarray:
    """Ranges of anchor hashes of about equal width."""
    return ((anchor >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)


def _squeeze(values: np.ndarray) -> bytes:
    """Bytes of an array, grouped by significance and compressed."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T)
    return pa.compress(planes.tobytes(), "zstd", asbytes=True)


def _expand(data: bytes, count: int, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(data, count * width, "zstd"), np.uint8).reshape(width, count)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def _blocks(docs: DataFrame) -> DataFrame:
    """Store the documents in blocks; their other columns travel along in ``rows``."""
    others = [F.col(f"`{name}`") for name in docs.columns if name != "text"]
    rows = docs.select(F.struct(*others).alias("row"), F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text"))

    def run(batches):
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in portions(batch, "text", BLOCK_BYTES):
                texts = [text.as_buffer().to_pybytes() for text in part["text"].cast(pa.binary())]
                data, sink = b"".join(texts), pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, part.select(["row"]).schema) as stream:
                    stream.write_batch(part.select(["row"]))
                yield pa.RecordBatch.from_pylist(
                    [
                        {
                            "block": number,
                            "n_bytes": len(data),
                            "ids": part["doc_id"].fill_null(NO_ID).to_numpy(zero_copy_only=False).tobytes(),
                            "sizes": np.fromiter(map(len, texts), np.int64, len(texts)).tobytes(),
                            "data": pa.compress(data, "zstd", asbytes=True),
                            "rows": pa.compress(sink.getvalue(), "zstd", asbytes=True),
                            "rows_size": sink.getvalue().size,
                        }
                    ]
                )
                number += 1

    schema = "block long, n_bytes long, ids binary, sizes binary, data binary, rows binary, rows_size long"
    return stored(map_batches(rows, run, schema), "blocks")


def _row_by_row(work: Callable[[dict], pa.RecordBatch | None], *columns: str) -> Callable:
    """A ``map_batches`` function that hands over one block at a time, and returns its memory before the next."""

    def run(batches):
        for batch in batches:
            for number in range(batch.num_rows):
                yield from filter(None, map(work, batch.select(list(columns)).slice(number, 1).to_pylist()))
                return_memory()

    return run


def _told(blocks: DataFrame, answers: DataFrame, name: str) -> DataFrame:
    """Blocks with the stored answers of all buckets as ``name``; few enough answers travel to the blocks."""
    size = answers.agg(F.sum(F.octet_length("flags"))).first()[0] or 0
    by_block = answers.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("bucket", "n", "flags"))).alias(name))
    return blocks.join(F.broadcast(by_block) if size <= SMALL_ANSWERS else by_block, "block", "left")


def _flags(answers: list[dict] | None) -> np.ndarray:
    parts = [np.unpackbits(np.frombuffer(a["flags"], np.uint8), count=a["n"]) for a in answers or []]
    return np.concatenate(parts).astype(bool) if parts else np.zeros(0, bool)


ANSWER = "block long, bucket int, n int, flags binary"


def _answer(rows: list[tuple[int, int]], bucket: int, flags: np.ndarray) -> pa.Table:
    """Flags of all questions of a bucket, one after another, as one row per block."""
    parts = np.split(flags, np.cumsum([n for _, n in rows])[:-1])
    return pa.table(
        {
            "block": pa.array([block for block, _ in rows], pa.int64()),
            "bucket": pa.array([bucket] * len(rows), pa.int32()),
            "n": pa.array([n for _, n in rows], pa.int32()),
            "flags": pa.array([np.packbits(part).tobytes() for part in parts], pa.binary()),
        }
    )


def _shared_anchors(blocks: DataFrame, buckets: int, shift: int, limit: int) -> DataFrame:
    """For every distinct anchor hash of a block: whether documents with different ids hold it, and whether it starts over ``limit`` runs."""

    def ask(row: dict) -> pa.RecordBatch | None:
        block = Block(row)
        if not len(block.anchor):
            return None
        starts = np.flatnonzero(block.new)
        several = np.minimum.reduceat(block.doc, starts) != np.maximum.reduceat(block.doc, starts)
        anchor = block.anchor[starts]
        runs = np.diff(starts, append=len(block.anchor)).astype(np.int32)
        cuts = np.searchsorted(_bucket(anchor, buckets), np.arange(buckets + 1))
        return pa.RecordBatch.from_pylist(
            [
                {
                    "bucket": k,
                    "block": row["block"],
                    "n": int(j - i),
                    "anchors": _squeeze(np.diff(anchor[i:j] >> np.uint64(shift), prepend=np.uint64(0))),
                    "several": np.packbits(several[i:j]).tobytes(),
                    "runs": _squeeze(runs[i:j]),
                }
                for k, (i, j) in enumerate(zip(cuts, cuts[1:], strict=False))
                if j > i
            ],
            schema,
        )

    schema = pa.schema([("bucket", pa.int32()), ("block", pa.int64()), ("n", pa.int32()), ("anchors", pa.binary()), ("several", pa.binary()), ("runs", pa.binary())])

    def compare(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        anchors = np.concatenate([np.cumsum(_expand(r["anchors"], r["n"], np.uint64), dtype=np.uint64) for r in rows])
        several = np.concatenate([np.unpackbits(np.frombuffer(r["several"], np.uint8), count=r["n"]) for r in rows])
        _, value, counts = np.unique(anchors, return_inverse=True, return_counts=True)
        held = counts + np.bincount(value, several, len(counts)) > 1
        frequent = np.bincount(value, np.concatenate([_expand(r["runs"], r["n"], np.int32) for r in rows]), len(counts)) > limit
        return _answer([(r["block"], 2 * r["n"]) for r in rows], rows[0]["bucket"], np.stack((held, frequent), axis=1)[value].ravel())

    asked = map_batches(blocks, _row_by_row(ask, "block", "ids", "sizes", "data"), "bucket int, block long, n int, anchors binary, several binary, runs binary")
    return map_groups(asked, "bucket", compare, ANSWER)


def _later_strings(blocks: DataFrame, buckets: int) -> DataFrame:
    """For every string of the stretches that a block sends: whether a document with a smaller id holds it."""

    def ask(row: dict) -> pa.RecordBatch | None:
        if not row["shared"]:
            return None
        block = Block(row)
        asked = block.questions(row["shared"])
        cuts = np.searchsorted(_bucket(asked.key, buckets), np.arange(buckets + 1))
        sizes = asked.count + LENGTH - 1
        return pa.RecordBatch.from_pylist(
            [
                {
                    "bucket": k,
                    "block": row["block"],
                    "n": int(j - i),
                    "ids": _squeeze(asked.ids[i:j]),
                    "sizes": sizes[i:j].astype(np.uint8).tobytes(),
                    "n_bytes": int(sizes[i:j].sum()),
                    "data": pa.compress(take_runs(block.data, asked.start, sizes, np.arange(i, j)).tobytes(), "zstd", asbytes=True),
                }
                for k, (i, j) in enumerate(zip(cuts, cuts[1:], strict=False))
                if j > i
            ],
            schema,
        )

    kinds = {"bucket": pa.int32(), "block": pa.int64(), "n": pa.int32(), "ids": pa.binary(), "sizes": pa.binary(), "n_bytes": pa.int64(), "data": pa.binary()}
    schema = pa.schema(list(kinds.items()))

    def sort(table: pa.Table) -> pa.Table:
        data, ids, starts, hashes, asked, at = [], [], [], [], [], 0
        for row in table.to_pylist():
            text = np.frombuffer(pa.decompress(row["data"], row["n_bytes"], "zstd"), np.uint8)
            sizes = np.frombuffer(row["sizes"], np.uint8).astype(np.int64)
            strings = sizes - LENGTH + 1
            places = take_runs(np.arange(len(text)), offsets(sizes)[:-1], strings, np.arange(len(sizes)))
            data.append(text)
            hashes.append(Hashes(text).of(places, LENGTH))
            starts.append(places + at)
            ids.append(np.repeat(_expand(row["ids"], row["n"], np.int64), strings))
            asked.append((row["block"], len(places)))
            at += len(text)
        data, ids, starts, hashes = (np.concatenate(part) for part in (data, ids, starts, hashes))
        return _answer(asked, table["bucket"][0].as_py(), has_earlier_home(data, starts, hashes, ids))

    asked = map_batches(blocks, _row_by_row(ask, "block", "ids", "sizes", "data", "shared"), "bucket int, block long, n int, ids binary, sizes binary, n_bytes long, data binary")
    return map_groups(asked, "bucket", sort, ANSWER)


def has_earlier_home(data: np.ndarray, starts: np.ndarray, hashes: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Whether the string at each start also starts in a document with a smaller id."""
    order = np.argsort(hashes)
    firsts = np.flatnonzero(np.diff(hashes[order], prepend=~hashes[order[:1]]) != 0)
    sizes = np.diff(firsts, append=len(order))
    later = np.zeros(len(starts), bool)
    later[order] = ids[order] > np.repeat(np.minimum.reduceat(ids[order], firsts), sizes)
    home = np.repeat(order[firsts], sizes)
    unequal = order[~same(data, starts[order], starts[home])]
    if len(unequal):  # different strings with one hash: settle them by their bytes
        smallest: dict[bytes, int] = {}
        mixed = np.flatnonzero(np.isin(hashes, hashes[unequal]))
        string = lambda i: data[starts[i] : starts[i] + LENGTH].tobytes()
        for i in mixed:
            smallest[string(i)] = min(int(ids[i]), smallest.get(string(i), NO_ID))
        later[mixed] = [ids[i] > smallest[string(i)] for i in mixed]
    return later


def _cut(row: dict) -> pa.RecordBatch:
    """The documents of a block with the bytes that remain and the spans that go."""
    block = Block(row)
    removed = np.zeros(len(block.data) + 1, np.int32)
    if row["shared"]:
        asked, every = block.questions(row["shared"]), np.arange(len(block.data))
        later = np.zeros(len(block.data), bool)
        later[take_runs(every, asked.start, asked.count, np.arange(len(asked.start)))] = _flags(row["later"])
        later[asked.places] = later[asked.homes] | asked.later
        strings = block.last - block.first + 1
        places = take_runs(every, block.first, strings, asked.runs)
        flags = take_runs(later, block.first, strings, asked.speaker)
        places = places[flags | np.repeat(block.doc[asked.runs] > block.doc[asked.speaker], strings[asked.runs])]
        np.add.at(removed, places, 1)
        np.subtract.at(removed, places + LENGTH, 1)
    gone = np.cumsum(removed[:-1]) > 0
    ends = offsets(block.sizes)
    edge = np.zeros(len(gone), bool)
    edge[ends[:-1][block.sizes > 0]] = True
    begins = np.flatnonzero(gone & (edge | ~np.append(False, gone)[:-1]))
    stops = np.flatnonzero(gone & np.append(edge | ~gone, True)[1:]) + 1
    doc = np.searchsorted(ends, begins, side="right") - 1
    spans = pa.StructArray.from_arrays([pa.array((begins - ends[doc]).astype(np.int32)), pa.array((stops - begins).astype(np.int32))], ["start", "length"])
    kept_ends = np.concatenate(([0], np.cumsum(~gone)))[ends].astype(np.int32)
    kept = pa.Array.from_buffers(pa.binary(), len(block.sizes), [None, pa.py_buffer(kept_ends), pa.py_buffer(block.data[~gone])])
    rows = pa.ipc.open_stream(pa.decompress(row["rows"], row["rows_size"], "zstd")).read_next_batch()
    span_ends = pa.array(np.searchsorted(doc, np.arange(len(block.sizes) + 1)), pa.int32())
    return pa.RecordBatch.from_arrays([rows["row"], pa.array(block.sizes), kept, pa.ListArray.from_arrays(span_ends, spans)], ["row", "n_bytes", "kept", "spans"])


def without_repeats(docs: DataFrame) -> DataFrame:
    """Every document with the bytes that ``kept`` after removing repeats, and the removed ``spans``.

    Returns ``row`` (all columns but the text), ``n_bytes``, ``kept`` (binary)
    and ``spans`` (start and length in bytes, in order). The first home of a
    string is the smallest doc_id that holds it; rows that share an id don't
    remove from each other. A row without an id counts as the last. A null
    text is empty, and texts shorter than LENGTH bytes stay whole.
    """
    blocks = _blocks(docs)
    total = blocks.agg(F.sum("n_bytes")).first()[0] or 0
    buckets = max(2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), total // BUCKET_BYTES)
    shared = stored(_shared_anchors(blocks, buckets, max(0, 64 - total.bit_length() - CHANCE_BITS), FREQUENT), "shared-anchors")
    informed = _told(blocks, shared, "shared")
    later = stored(_later_strings(informed, buckets), "later-strings")

    row = T.StructType([docs.schema[name] for name in docs.columns if name != "text"])
    result = T.StructType().add("row", row).add("n_bytes", "long").add("kept", "binary").add("spans", SPANS)
    return map_batches(_told(informed, later, "later"), _row_by_row(_cut, "ids", "sizes", "data", "rows", "rows_size", "shared", "later"), result)


def drop_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut out of the text, all other columns unchanged.

    A character that a cut splits goes as a whole.
    """
    found = without_repeats(docs)
    whole = F.try_validate_utf8(F.col("kept").cast("string"))
    text = F.coalesce(whole, F.make_valid_utf8(F.col("kept").cast("string")))
    text = F.when(whole.isNull(), F.translate(text, "\ufffd", "")).otherwise(whole)
    return found.select(*(text.alias(c) if c == "text" else F.col(f"row.`{c}`") for c in docs.columns))
