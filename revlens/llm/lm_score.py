"""Score documents by the masked pseudo-likelihood of a small bidirectional network.

The network predicts every piece of a text from the pieces on both sides of it;
the summed log-probabilities score the document. Pieces are words of any script
with the space before them, where they are frequent, or else runs of a few
letters, single characters or bytes, so that every character counts. The
vocabulary grows with the corpus.

Texts are turned into ids once, for training and scoring. In each round of
training every partition reads all its texts, starting from the same weights,
and the changes are averaged. The rounds take turns at masking places and
predicting them from all that stands around them, so that every place of every
text is learned from. Probabilities are products along a tree of three levels,
so their cost hardly grows with the vocabulary.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from itertools import chain, count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.common import by_batch, map_batches, offsets, stored, take_runs, texts

#: Letters of scripts with spaces between words; others go by single characters.
LETTER = r"[^\W\d_\u0e00-\u0eff\u3040-\u30ff\u3400-\u9fff\U00020000-\U0003ffff]"
#: The words that a text falls into, and the pieces of a word.
WORD, PIECE = re.compile(rf" ?{LETTER}+|[\w\W]"), re.compile(rf" ?{LETTER}{{1,4}}|[\w\W]")
#: The gap between texts; ids 1 to 256 are bytes, those from FIRST on are pieces.
EDGE, FIRST = 0, 257
#: Pieces on each side of the one to predict.
REACH = 4
HIDDEN = 24
ROUNDS = 2
#: All rounds go on through a small corpus until each has predicted so many places.
LEAST_PLACES = 200_000
LEARNING_RATE = 0.1
#: Places that one step of training predicts.
LEAST_BATCH, BATCH = 128, 16_384
#: Places that scoring looks at together.
SCORED_BATCH = 16_384
#: Numbers of a row of weights on their way to be averaged.
ROW_WEIGHTS = 1 << 16
#: Distinct stretches that a Python worker remembers.
REMEMBERED = 500_000


def stretches(text: str) -> list[str | tuple[str]]:
    """``text`` in lower case, split at every space; the first part, which has no space before it, as a tuple."""
    first, *others = text.lower().split(" ")
    return [(first,), *others]


def words(stretch: str | tuple[str]) -> list[str]:
    """Words of one of the ``stretches``, with the space before it."""
    return WORD.findall(stretch[0] if isinstance(stretch, tuple) else f" {stretch}")


def count_pieces(docs: DataFrame) -> DataFrame:
    """``piece`` and ``n``: how often each word, and each piece of a longer one, occurs in all whole texts."""

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        found: Counter[str] = Counter()
        for stretch, n in Counter(chain.from_iterable(map(stretches, batch["text"].to_pylist()))).items():
            for word in words(stretch):
                found[word] += n
                if len(word) > 4:
                    for piece in PIECE.findall(word):
                        if piece != word:
                            found[piece] += n
        return pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["piece", "n"])

    return map_batches(texts(docs), by_batch(work), "piece string, n long").groupBy("piece").agg(F.sum("n").alias("n"))


class Pieces:
    """Turns texts into ids of known words, of known pieces of other words, and of bytes."""

    def __init__(self, vocabulary: list[str]):
        self.id = dict(zip(vocabulary, range(FIRST, FIRST + len(vocabulary)), strict=True))
        self.forget()

    def forget(self) -> None:
        self.number: dict[str | tuple[str], int] = defaultdict(count().__next__)  # of every stretch seen
        self.ids, self.sizes = np.zeros(0, np.int32), np.zeros(0, np.int64)

    def learn(self, new: list[str | tuple[str]]) -> None:
        found, sizes = [], []
        for stretch in new:
            before = len(found)
            for word in words(stretch):
                for piece in (word,) if word in self.id else PIECE.findall(word):
                    if piece in self.id:
                        found.append(self.id[piece])
                    else:
                        found += (byte + 1 for byte in piece.encode())
            sizes.append(len(found) - before)
        self.ids = np.concatenate((self.ids, np.array(found, np.int32)))
        self.sizes = np.concatenate((self.sizes, np.array(sizes, np.int64)))

    def encode(self, batch: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, with REACH edges before each and after the last, and the number of ids of each text."""
        if len(self.number) > REMEMBERED:
            self.forget()
        known = len(self.number)
        numbers = [np.fromiter(map(self.number.__getitem__, stretches(text)), np.int64) for text in batch]
        self.learn(list(self.number)[known:])
        flat = np.concatenate(numbers) if numbers else np.zeros(0, np.int64)
        ends = offsets(self.sizes[flat])[offsets(np.fromiter(map(len, numbers), np.int64, len(numbers)))]
        ids = take_runs(self.ids, offsets(self.sizes)[:-1], self.sizes, flat)
        return np.insert(ids, np.repeat(ends, REACH), EDGE), np.diff(ends)


class Network:
    """Embedded pieces, weighted by their place and summed, and a softmax at every node of a tree of ids."""

    def __init__(self, size: int, weights: np.ndarray | None = None):
        self.base = base = int(np.ceil(np.cbrt(size) - 1e-9))
        nodes = 1 + base + base**2
        shapes = [(size, HIDDEN), (2 * REACH + 1, HIDDEN), (HIDDEN,), (nodes, HIDDEN, base), (nodes, base)]
        if weights is None:
            pick = np.random.default_rng(1)
            start = [pick.normal(0, 0.3, shapes[0]), np.full(shapes[1], 0.5), np.zeros(shapes[2]), pick.normal(0, 0.05, shapes[3]), np.zeros(shapes[4])]
            weights = np.concatenate([part.ravel() for part in start]).astype(np.float32)
        self.flat = weights
        self.seen = np.full(len(weights), 1e-6, np.float32)  # summed squares of the gradients
        self.parts = self.views(weights, shapes)
        self.slope = np.zeros_like(weights)
        self.slopes = self.views(self.slope, shapes)

    @staticmethod
    def views(flat: np.ndarray, shapes: list[tuple[int, ...]]) -> list[np.ndarray]:
        cuts = np.cumsum([int(np.prod(shape)) for shape in shapes])[:-1]
        return [part.reshape(shape) for part, shape in zip(np.split(flat, cuts), shapes, strict=True)]

    def look(self, ids: np.ndarray, rate: float = 0, masked: slice = slice(None)) -> np.ndarray:
        """Log-probability of the ``masked`` ids of all but REACH at both ends, 0 for edges; with a ``rate``, learn from them."""
        embedded, place, bias, out, out_bias = self.parts
        sides = [k for k in range(2 * REACH + 1) if k != REACH]
        middle = ids[REACH : len(ids) - REACH][masked]
        order = np.argsort(middle, kind="stable")
        order = order[np.searchsorted(middle[order], EDGE, side="right") :]
        if not len(order):
            return np.zeros(len(middle), np.float32)
        target = middle[order]
        total = np.tile(bias, (len(middle), 1))
        around = embedded[ids] if masked == slice(None) else None  # reading each place once pays if all are asked for
        for k in sides:
            near = slice(k, len(ids) - 2 * REACH + k)
            total += place[k] * (embedded[ids[near][masked]] if around is None else around[near])
        hidden = np.tanh(total[order])
        logs, back = np.zeros(len(order), np.float32), np.zeros_like(hidden)
        if rate:
            self.slope[:] = 0
        for level in range(3):
            above = target // self.base ** (3 - level)
            digit = target // self.base ** (2 - level) % self.base
            cuts = np.flatnonzero(np.diff(above, prepend=-1)).tolist()
            groups = list(zip((above[cuts] + (0, 1, 1 + self.base)[level]).tolist(), cuts, [*cuts[1:], len(above)], strict=True))
            scores = np.empty((len(order), self.base), np.float32)
            for node, i, j in groups:
                np.matmul(hidden[i:j], out[node], out=scores[i:j])
                scores[i:j] += out_bias[node]
            scores -= scores.max(axis=1, keepdims=True)
            rows = np.arange(len(order))
            logs += scores[rows, digit]
            np.exp(scores, out=scores)
            sums = scores.sum(axis=1, keepdims=True)
            logs -= np.log(sums[:, 0])
            if rate:
                scores /= sums
                scores[rows, digit] -= 1
                for node, i, j in groups:
                    np.matmul(hidden[i:j].T, scores[i:j], out=self.slopes[3][node])
                    self.slopes[4][node] = scores[i:j].sum(axis=0)
                    back[i:j] += scores[i:j] @ out[node].T
        if rate:
            total[:] = 0
            total[order] = back * (1 - hidden**2)
            for k in sides:
                near = ids[k : len(ids) - 2 * REACH + k][masked]
                by_id = np.argsort(near, kind="stable")
                firsts = np.flatnonzero(np.diff(near[by_id], prepend=-1))
                known, sums = near[by_id[firsts]], np.add.reduceat(total[by_id], firsts, axis=0)
                self.slopes[0][known] += place[k] * sums
                self.slopes[1][k] = (embedded[known] * sums).sum(axis=0)
            self.slopes[2][:] = total.sum(axis=0)
            self.slope /= len(order)
            self.seen += self.slope**2
            self.flat -= rate * self.slope / np.sqrt(self.seen)
        found = np.zeros(len(middle), np.float32)
        found[order] = logs
        return found

    def look_through(self, ids: np.ndarray, batch: int = SCORED_BATCH, rate: float = 0, masked: slice = slice(None)) -> np.ndarray:
        """``look`` at all ids between the outer edges, ``batch`` places at a time."""
        return np.concatenate([np.zeros(0, np.float32), *(self.look(ids[i : i + batch + 2 * REACH], rate, masked) for i in range(0, len(ids) - 2 * REACH, batch))])


class Model(NamedTuple):
    vocabulary: list[str]
    weights: np.ndarray

    def network(self) -> Network:
        return Network(FIRST + len(self.vocabulary), self.weights.copy())


def find_vocabulary(docs: DataFrame) -> list[str]:
    """The frequent pieces of ``docs``; the root of the corpus bounds their number, and so the size of the network."""
    counted = stored(count_pieces(docs), "pieces")
    total = counted.agg(F.sum("n")).first()[0] or 0
    return sorted(row.piece for row in counted.where(F.col("n") >= max(2, total**0.5 / 64)).select("piece").collect())


def encode(docs: DataFrame, vocabulary: list[str]) -> DataFrame:
    """Texts of ``docs`` as ids, some hundred kilobytes to a row: ``doc_ids``, ``symbols`` and ``sizes`` per text, and all ``ids``."""

    def run(batches):
        pieces = Pieces(vocabulary)

        def work(part: pa.RecordBatch) -> pa.RecordBatch:
            found = part["text"].to_pylist()
            ids, sizes = pieces.encode(found)
            row = {"doc_ids": part["doc_id"].to_pylist(), "symbols": list(map(len, found)), "sizes": sizes.tolist(), "ids": ids.tobytes()}
            return pa.RecordBatch.from_pylist([row], schema)

        yield from by_batch(work, limit=500_000)(batches)

    schema = pa.schema({**dict.fromkeys(("doc_ids", "symbols", "sizes"), pa.list_(pa.int64())), "ids": pa.binary()})
    return map_batches(texts(docs), run, "doc_ids array<long>, symbols array<long>, sizes array<long>, ids binary")


def train(encoded: DataFrame, vocabulary: list[str], rounds: int = ROUNDS) -> Model:
    """A model trained on the stored texts ``encoded``; the one at the start if there are none."""
    total = encoded.agg(F.sum(F.length("ids") / 4)).first()[0] or 0
    # the root of the corpus bounds the copies of the weights that a round averages
    partitions = max(1, round(total**0.5 / 400))
    batch = rounds * int(np.clip(total / partitions / 200, LEAST_BATCH, BATCH))
    passes = int(np.ceil(LEAST_PLACES * rounds / max(total, LEAST_PLACES)))
    dealt = encoded.select("ids").coalesce(partitions)
    weights = Network(FIRST + len(vocabulary)).flat
    for number in range(rounds):

        def improve(batches, start=weights, number=number):
            network, n = Model(vocabulary, start).network(), 0
            parts = [np.frombuffer(ids.as_buffer(), np.int32) for rows in batches for ids in rows["ids"]] if passes > 1 else None
            for turn in range(passes):
                masked = slice((number + turn) % rounds, None, rounds)
                for ids in parts or (np.frombuffer(ids.as_buffer(), np.int32) for rows in batches for ids in rows["ids"]):
                    n += len(network.look_through(ids, batch, LEARNING_RATE / (1 + number), masked))
            if n:
                change = (network.flat - start).astype(np.float16)
                for row, first in enumerate(range(0, len(change), ROW_WEIGHTS)):
                    yield pa.RecordBatch.from_pylist([{"row": row, "n": n, "change": change[first : first + ROW_WEIGHTS].tobytes()}])

        def average(table: pa.Table) -> pa.Table:
            shares = table["n"].to_numpy() / table["n"].to_numpy().sum()
            change = sum(share * np.frombuffer(c.as_buffer(), np.float16).astype(np.float32) for share, c in zip(shares, table["change"], strict=True))
            return pa.table({"row": table["row"][:1], "change": pa.array([change.astype(np.float32).tobytes()], pa.binary())})

        changes = map_batches(dealt, improve, "row long, n long, change binary").groupBy("row").applyInArrow(average, "row long, change binary")
        found = sorted(changes.collect())
        if found:
            weights = weights + np.frombuffer(b"".join(row.change for row in found), np.float32)
    return Model(vocabulary, weights)


def fit(docs: DataFrame, rounds: int = ROUNDS) -> Model:
    """A model trained on all texts of ``docs``."""
    vocabulary = find_vocabulary(docs)
    return train(stored(encode(docs, vocabulary), "encoded"), vocabulary, rounds)


def score_encoded(encoded: DataFrame, model: Model) -> DataFrame:
    """``score`` of texts that the model's vocabulary has encoded."""

    def run(batches):
        network = model.network()
        for rows in batches:
            for row in range(rows.num_rows):
                doc_ids, symbols, sizes, ids = (rows[name][row] for name in ("doc_ids", "symbols", "sizes", "ids"))
                sizes = sizes.values.to_numpy()
                logs = np.concatenate(([0.0], np.cumsum(network.look_through(np.frombuffer(ids.as_buffer(), np.int32)), dtype=np.float64)))
                ends = np.cumsum(sizes + REACH) - REACH
                yield pa.RecordBatch.from_arrays([doc_ids.values, symbols.values, pa.array(logs[ends] - logs[ends - sizes])], ["doc_id", "n_symbols", "log_likelihood"])

    scored = map_batches(encoded, run, "doc_id long, n_symbols long, log_likelihood double")
    return scored.withColumn("mean_log_probability", F.expr("log_likelihood / nullif(n_symbols, 0)"))


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id``, ``n_symbols``, ``log_likelihood`` and ``mean_log_probability`` of every whole text.

    Symbols are characters, so that means compare however a text falls into
    pieces. A null or empty text has none, a sum of 0 and a null mean. Rows with
    equal or null ids are scored one by one.
    """
    return score_encoded(encode(docs, model.vocabulary), model)


def fit_and_score(docs: DataFrame) -> DataFrame:
    """``score`` of ``docs`` by a model trained on them, which reads the texts as ids from one stored table."""
    vocabulary = find_vocabulary(docs)
    encoded = stored(encode(docs, vocabulary), "encoded")
    return score_encoded(encoded, train(encoded, vocabulary))
