"""Near-duplicate documents by MinHash over word shingles.

1. Each document becomes the set of its distinct shingles, with the minima of
   many universal hash functions over that set as its signature. Documents with
   equal sets form a class that one member stands for.
2. Signatures are cut into bands. Classes that agree in a band share a bucket,
   where each is paired with the bucket's smallest one: no bucket, however
   large, yields more pairs than it has members.
3. Pairs whose signatures agree well enough are confirmed on the full sets, and
   the confirmed links are joined into components.
4. Only buckets that still hold several components are compared further, in
   blocks, so that a link between two members that both differ from the smallest
   one is found too. A block returns just the links that join its components.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.common import WordHashes, by_batch, hinted, map_batches, offsets, stored, texts, until_task_end
from revlens.llm.components import components

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80
#: A pair of similarity 0.8 agrees in no band with probability (1 - 0.8^4)^32 = 5e-8.
BANDS, BAND_ROWS = 32, 4
#: Share of equal minima below which a pair isn't confirmed: over five standard errors below 0.8.
SIGNATURE_SHARE = 0.6
#: Members of a bucket that are compared in one task.
BLOCK = 1000

_random = np.random.default_rng(20)
MULTIPLIERS = _random.integers(0, 1 << 63, BANDS * BAND_ROWS, dtype=np.uint64) << np.uint64(1) | np.uint64(1)
SHIFTS = _random.integers(0, 1 << 63, BANDS * BAND_ROWS, dtype=np.uint64)
POSITIONS = _random.integers(0, 1 << 63, 64, dtype=np.uint64) << np.uint64(1) | np.uint64(1)

_words = WordHashes()
until_task_end(_words.clear)


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def shingles(text: bytes, size: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles of ``size`` words; a shorter text is one shingle."""
    words = text.lower().split()  # of bytes, both know ASCII alone
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(_words.__getitem__, words), np.uint64, len(words))
    size = min(size, len(words))
    count = len(words) - size + 1
    total = np.full(count, size, np.uint64)
    for k in range(size):
        total = _mix(total + hashes[k : k + count] * POSITIONS[k % 64])
    return np.unique(total)


def signatures(flat: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Minima of every universal hash function over each set, one row per function."""
    minima = np.empty((len(MULTIPLIERS), len(starts)), np.uint64)
    for i, (a, b) in enumerate(zip(MULTIPLIERS, SHIFTS, strict=True)):
        minima[i] = np.minimum.reduceat((flat * a + b) >> np.uint64(32), starts)
    return minima


def _bytes(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(values))])


def features(docs: DataFrame, size: int) -> DataFrame:
    """Per document with a word: ``set_key`` (hash of its set), ``n_shingles``, ``signature`` and ``bands``."""

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = [shingles(text.encode(), size) for text in batch["text"].to_pylist()]
        filled = [i for i, s in enumerate(sets) if len(s)]
        sets = [sets[i] for i in filled]
        ids = batch["doc_id"].take(pa.array(filled, pa.int64()))
        if not sets:
            return pa.RecordBatch.from_arrays([ids, *(pa.array([], t) for t in (pa.binary(), pa.int64(), pa.binary(), pa.list_(pa.int64())))], names)
        sizes = np.array([len(s) for s in sets])
        minima = signatures(np.concatenate(sets), offsets(sizes)[:-1])
        bands = np.arange(BANDS, dtype=np.uint64)[:, None] * np.ones(len(sets), np.uint64)
        for row in range(BAND_ROWS):
            bands = _mix(bands * POSITIONS[row] + minima[row::BAND_ROWS])
        width = 2 * len(MULTIPLIERS)
        return pa.RecordBatch.from_arrays(
            [
                ids,
                pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets]),
                pa.array(sizes.astype(np.int64)),
                _bytes(minima.T.astype(np.uint16), np.arange(len(sets) + 1) * width),
                pa.ListArray.from_arrays(pa.array(np.arange(len(sets) + 1) * BANDS, pa.int32()), pa.array(bands.T.ravel().view(np.int64))),
            ],
            names,
        )

    names = ["doc_id", "set_key", "n_shingles", "signature", "bands"]
    return map_batches(
        texts(docs), by_batch(work, limit=2_000_000), "doc_id long, set_key binary, n_shingles long, signature binary, bands array<long>"
    )


def _agreeing(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` whose signatures agree in SIGNATURE_SHARE of the minima."""
    one = lambda name: classes.select(F.col("rep").alias(name), F.col("signature").alias(f"sig_{name}"))

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        a, b = (np.frombuffer(b"".join(batch[c].to_pylist()), np.uint16).reshape(batch.num_rows, -1) for c in ("sig_a", "sig_b"))
        alike = pa.array((a == b).mean(axis=1) >= SIGNATURE_SHARE)
        return batch.select(["a", "b"]).filter(alike)

    joined = pairs.join(one("a"), "a").join(one("b"), "b").select("a", "b", "sig_a", "sig_b")
    return map_batches(joined, by_batch(work, "sig_a"), "a long, b long")


def _sets(docs: DataFrame, ids: DataFrame, size: int) -> DataFrame:
    """Stored shingle sets of the documents listed in ``ids``."""

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [shingles(text.encode(), size).tobytes() for text in batch["text"].to_pylist()]
        return pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, pa.binary())], ["doc_id", "shingles"])

    wanted = texts(docs).join(hinted(stored(ids.distinct(), "near-ids")), "doc_id", "left_semi")
    return stored(map_batches(wanted, by_batch(work), "doc_id long, shingles binary"), "near-sets")


def _similar(a: np.ndarray, b: np.ndarray) -> bool:
    common = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * common >= SIMILAR_PERCENT * (len(a) + len(b) - common)


def confirmed(pairs: DataFrame, docs: DataFrame, size: int) -> DataFrame:
    """The pairs whose full shingle sets have a similarity of SIMILAR_PERCENT or more."""
    pairs = stored(pairs, "near-pairs")

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = ([np.frombuffer(s, np.uint64) for s in batch[c].to_pylist()] for c in ("set_a", "set_b"))
        linked = [_similar(a, b) for a, b in zip(*sets, strict=True)]
        return batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    members = _sets(docs, pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")), size)
    one = lambda name: members.select(F.col("doc_id").alias(name), F.col("shingles").alias(f"set_{name}"))
    joined = pairs.join(one("a"), "a").join(one("b"), "b").select("a", "b", "set_a", "set_b")
    return map_batches(joined, by_batch(work, "set_a"), "a long, b long")


def _joining_links(component: np.ndarray, own: np.ndarray, signature: np.ndarray, sets: list[np.ndarray], across: bool) -> list[tuple[int, int]]:
    """Links between members of different components, none where earlier ones already join the two.

    ``across``: only members of different blocks are compared.
    """
    component, found = component.copy(), []
    for k in range(len(sets) - 1):
        others = np.flatnonzero((component[k + 1 :] != component[k]) & ((own[k + 1 :] != own[k]) | (not across))) + k + 1
        agreement = (signature[others] == signature[k]).mean(axis=1)
        for other in others[np.argsort(-agreement)][: np.count_nonzero(agreement >= SIGNATURE_SHARE)].tolist():
            if component[other] != component[k] and _similar(sets[k], sets[other]):
                component[component == component[other]] = component[k]
                found.append((k, other))
    return found


def _unsettled(buckets: DataFrame, classes: DataFrame, links: DataFrame, docs: DataFrame, size: int) -> DataFrame:
    """Further links, from buckets of three or more that hold several components."""
    known = components(links).withColumnRenamed("node", "rep")
    members = buckets.join(known, "rep", "left").select("band", "rep", F.coalesce("component", "rep").alias("component"))
    held = members.groupBy("band").agg(
        F.count("*").alias("n"), F.min("component").alias("low"), F.max("component").alias("high"), F.sum(F.xxhash64("rep") % (1 << 40)).alias("who")
    )
    held = held.where("n > 2 and low != high").groupBy("n", "who").agg(F.min("band").alias("band"))  # equal buckets once
    held = held.select("band", F.expr(f"int(ceil(n / {BLOCK}))").alias("blocks"))
    members = stored(members.join(held, "band"), "near-members").withColumn("own", F.expr("int(pmod(xxhash64(rep), blocks))"))
    sets = _sets(docs, members.select(F.col("rep").alias("doc_id")), size).withColumnRenamed("doc_id", "rep")
    members = members.select("*", F.explode(F.expr("sequence(0, blocks - 1)")).alias("other")).select(
        "band", "rep", "component", "own", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")
    )
    members = members.join(classes.select("rep", "signature"), "rep").join(sets, "rep")

    def compare(table: pa.Table) -> pa.Table:
        rep, component, own = (table[c].to_numpy() for c in ("rep", "component", "own"))
        signature = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint16).reshape(len(rep), -1)
        found = [np.frombuffer(s, np.uint64) for s in table["shingles"].to_pylist()]
        pairs = _joining_links(component, own, signature, found, table["i"][0] != table["j"][0])
        a, b = np.array(pairs, np.int64).reshape(-1, 2).T
        return pa.table({"a": pa.array(rep[a], pa.int64()), "b": pa.array(rep[b], pa.int64())})

    return members.groupBy("band", "i", "j").applyInArrow(compare, "a long, b long")


def near_groups(docs: DataFrame, size: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` of every row.

    Two documents are linked if their sets of ``size``-word shingles (A-Z in
    lower case) have a similarity of at least 0.8. ``component_id`` is the
    smallest doc_id that links lead to, and that document stays. A document
    without words (null, empty or blank) has no shingles and no links. Rows that
    share a doc_id count as one document with the links of all; a row without a
    doc_id is linked with nothing and stays.
    """
    found = stored(features(docs, size), "near-features")
    classes = found.where("doc_id is not null").groupBy("set_key").agg(
        F.min("doc_id").alias("rep"), F.first("signature").alias("signature"), F.first("bands").alias("bands")
    )
    classes = stored(classes, "near-classes")
    buckets = classes.select("rep", F.explode("bands").alias("band"))
    least = buckets.groupBy("band").agg(F.min("rep").alias("a"), F.count("*").alias("n")).where("n > 1").drop("n")
    shared = stored(buckets.join(least, "band").select("band", "a", "rep"), "near-buckets")
    pairs = shared.where("a != rep").select("a", F.col("rep").alias("b")).distinct()
    links = stored(confirmed(_agreeing(pairs, classes), docs, size), "near-links")
    more = stored(_unsettled(shared.select("band", "rep"), classes, links, docs, size), "near-links")
    component = components(links.union(more)).withColumnRenamed("node", "rep")
    of_class = classes.select("set_key", "rep").join(component, "rep", "left")
    of_class = of_class.select("set_key", F.coalesce("component", "rep").alias("component_id"))
    of_document = found.where("doc_id is not null").select("doc_id", "set_key", "n_shingles").join(of_class, "set_key")
    rows = texts(docs).select("doc_id")
    rest = rows.join(of_document.select("doc_id"), "doc_id", "left_anti").select(
        "doc_id", F.lit(0).cast("long").alias("n_shingles"), F.col("doc_id").alias("component_id")
    )
    result = of_document.select("doc_id", "n_shingles", "component_id").union(rest)
    return result.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def drop_near_copies(docs: DataFrame, size: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates, all columns unchanged."""
    dropped = stored(near_groups(docs, size).where("not kept").select(F.col("doc_id").alias("_dropped")).distinct(), "near-dropped")
    rows = docs.select(F.struct("*").alias("row"))
    return rows.join(hinted(dropped), F.col("row.doc_id") == F.col("_dropped"), "left_anti").select("row.*")
