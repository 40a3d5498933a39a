"""Byte-level BPE encoding and decoding by replaying the merges over a batch's vocabulary.

A batch of documents is cut into pieces by the split pattern. Its distinct
pieces form one corpus, over which every merge is applied once, in rank order:
an inverted index leads from each merge to the places where its pair stands,
and only the neighbours of a merged pair get a new entry. The ids are those
that merging each piece on its own gives, as long as the ranks are in the order
in which the merges were learnt, which holds for every trained vocabulary.
"""

from __future__ import annotations

import base64
import heapq
import os
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.common import by_batch, list_array, map_batches, offsets, take_runs, texts

#: The split pattern that belongs to the public byte-level vocabularies.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

NO_MERGE = np.iinfo(np.int32).max
#: From so many places on, a merge is applied to all of them at once.
MANY = 24
#: Distinct pieces remembered between batches of a Python worker; beyond that it starts anew.
REMEMBERED_PIECES = 500_000


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


class Vocabulary:
    """Tokens by id, and the id that each pair of ids merges into."""

    def __init__(self, rank_file: bytes):
        lines = [line.split() for line in rank_file.splitlines() if line.strip()]
        tokens = {int(rank): base64.b64decode(token) for token, rank in lines}
        ids = {token: rank for rank, token in tokens.items()}
        count = max(tokens) + 1
        self.sizes = np.array([len(tokens.get(i, b"")) for i in range(count)], np.int64)
        self.starts = offsets(self.sizes)[:-1]
        self.bytes = np.frombuffer(b"".join(tokens.get(i, b"") for i in range(count)), np.uint8)
        self.single = np.array([ids[bytes([b])] for b in range(256)], np.int64)
        pairs = {}
        for token, rank in ids.items():
            for cut in range(1, len(token)):
                left, right = ids.get(token[:cut]), ids.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        self.merges = pairs
        self.pairs = np.array(sorted(pairs), np.int64)
        self.merged = np.array([pairs[pair] for pair in self.pairs.tolist()], np.int64)

    def merge(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Id of each merged pair, NO_MERGE where the two don't merge or one is missing (-1)."""
        wanted = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where((self.pairs[at] == wanted) & (left >= 0) & (right >= 0), self.merged[at], NO_MERGE)

    def encode(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces one after another, and the number of ids of each."""
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        tokens = np.append(self.single[np.frombuffer(b"".join(pieces), np.uint8)], -1)
        end = len(tokens) - 1  # stands for "nothing there"
        ends = np.cumsum(sizes)
        following, previous = np.arange(1, end + 2), np.arange(-1, end)
        following[ends - 1] = following[end] = end
        previous[ends - sizes] = end
        ranks = self.merge(tokens, tokens[following])

        order = np.argsort(ranks, kind="stable")[: np.count_nonzero(ranks != NO_MERGE)]
        found, firsts = np.unique(ranks[order], return_index=True)
        index = {r: places.tolist() for r, places in zip(found.tolist(), np.split(order, firsts[1:]), strict=False)}
        queue = found.tolist()
        token, rank, after, before = (array("i", a.astype(np.int32).tobytes()) for a in (tokens, ranks, following, previous))
        tokens, ranks, following, previous = (np.frombuffer(a, np.int32) for a in (token, rank, after, before))
        merged = self.merges.get

        def enter(place: int, new: int) -> None:
            if new in index:
                index[new].append(place)
            else:
                index[new] = [place]
                heapq.heappush(queue, new)

        while queue:
            r = heapq.heappop(queue)
            places = sorted(index.pop(r))  # of overlapping pairs the first one merges
            if len(places) >= MANY:
                left = np.array(places)
                left = left[(ranks[left] == r) & np.append(True, left[1:] != left[:-1])]
                if not (following[left[:-1]] == left[1:]).any():
                    right = following[left]
                    beyond = following[right]
                    following[left], previous[beyond] = beyond, left
                    tokens[left], tokens[right], ranks[right] = r, -1, NO_MERGE
                    touched = np.concatenate((left, previous[left]))
                    touched = touched[touched != end]
                    ranks[touched] = new = self.merge(tokens[touched].astype(np.int64), tokens[following[touched]].astype(np.int64))
                    merging = new != NO_MERGE
                    for place, rank_there in zip(touched[merging].tolist(), new[merging].tolist(), strict=True):
                        enter(place, rank_there)
                    continue
            for left in places:
                if rank[left] != r:
                    continue  # the pair is gone
                right = after[left]
                after[left] = beyond = after[right]
                before[beyond] = left
                token[left], token[right] = r, -1
                rank[left] = rank[right] = NO_MERGE
                for place, pair in ((left, r << 32 | token[beyond]), (before[left], token[before[left]] << 32 | r)):
                    if place != end:
                        rank[place] = new = merged(pair, NO_MERGE)
                        if new != NO_MERGE:
                            enter(place, new)
        tokens = tokens[:-1]
        alive = tokens >= 0
        return tokens[alive], np.add.reduceat(alive, ends - sizes, dtype=np.int64) if pieces else sizes


@lru_cache(maxsize=2)
def vocabulary(rank_file: bytes) -> Vocabulary:
    return Vocabulary(rank_file)


class _Numbers(dict):
    """Numbers pieces in the order in which they first appear."""

    def __missing__(self, piece: str) -> int:
        self[piece] = number = len(self)
        return number


class Encoder:
    """Encodes texts batch by batch and remembers the pieces it has seen."""

    def __init__(self, vocab: Vocabulary, pattern: str):
        self.vocab, self.split = vocab, regex.compile(pattern).findall
        self.forget()

    def forget(self) -> None:
        self.numbers = _Numbers()
        self.ids, self.sizes = np.zeros(0, np.int32), np.zeros(0, np.int64)

    def encode(self, batch: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, and the number of ids of each text."""
        if len(self.numbers) > REMEMBERED_PIECES:
            self.forget()
        known = len(self.numbers)
        pieces = [np.fromiter(map(self.numbers.__getitem__, self.split(text)), np.int32) for text in batch]
        if len(self.numbers) > known:
            ids, sizes = self.vocab.encode([piece.encode() for piece in list(self.numbers)[known:]])
            self.ids, self.sizes = np.concatenate((self.ids, ids)), np.concatenate((self.sizes, sizes))
        flat = np.concatenate(pieces)
        of_piece = offsets(self.sizes[flat])
        ends = np.cumsum([len(p) for p in pieces])
        return take_runs(self.ids, offsets(self.sizes)[:-1], self.sizes, flat), np.diff(of_piece[ends], prepend=0)


@lru_cache(maxsize=1)
def _encoder(rank_file: bytes, pattern: str) -> Encoder:
    return Encoder(vocabulary(rank_file), pattern)


def _read(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def encode(docs: DataFrame, rank_path: str | None = None, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``doc_id`` and ``ids`` of every whole text; special tokens count as ordinary text.

    A null or empty text has no ids. Rows with equal or null ids each keep
    their row; other columns are left out.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(_read(rank_path or default_ranks()))

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, sizes = _encoder(ranks.value, pattern).encode(batch["text"].to_pylist())
        return pa.RecordBatch.from_arrays([batch["doc_id"], list_array(ids, sizes)], ["doc_id", "ids"])

    return map_batches(texts(docs), by_batch(work), "doc_id long, ids array<int>")


def decode(encoded: DataFrame, rank_path: str | None = None) -> DataFrame:
    """``encoded`` (doc_id, ids) with the ``decoded`` bytes; null ids give no bytes.

    Decoding gives bytes, as a cut sequence may end inside a character.
    """
    ranks = encoded.sparkSession.sparkContext.broadcast(_read(rank_path or default_ranks()))

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        vocab, ids = vocabulary(ranks.value), batch["ids"]
        flat = ids.flatten().to_numpy(zero_copy_only=False)
        data = take_runs(vocab.bytes, vocab.starts, vocab.sizes, flat)
        lengths = ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        ends = offsets(vocab.sizes[flat])[offsets(lengths)]
        decoded = pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data)])
        return pa.RecordBatch.from_arrays([batch["doc_id"], ids, decoded], ["doc_id", "ids", "decoded"])

    ids = encoded.select("doc_id", F.col("ids").cast("array<int>").alias("ids"))
    return map_batches(ids, by_batch(work, "ids", 2_000_000), "doc_id long, ids array<int>, decoded binary")
