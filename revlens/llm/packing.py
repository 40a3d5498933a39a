"""Pack whole documents into fixed-length training sequences, in table order.

Each few megabytes of documents are one stream of tokens. A dynamic programme chooses
where the windows end: it minimises padding plus a penalty for every cut inside
a document, small at a sentence end and larger elsewhere. The best previous cut
of each boundary is the minimum over a sliding range, kept in a monotone queue,
so the work is linear in the number of boundaries. No token moves between
tasks: nothing is shuffled, and a lost task repeats the same packing.
"""

from __future__ import annotations

import os
import unicodedata
from collections import deque
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from revlens.llm.bpe import _Numbers, _read
from revlens.llm.common import map_batches, offsets, portions, take_runs, texts, until_task_end

SEQUENCE = 4096
END_OF_DOCUMENT = 2
#: Cost of a cut inside a document, in tokens of padding that it is worth.
SENTENCE_CUT, HARD_CUT = 2, 32
#: Longer stretches without a sentence end get a boundary after every so many tokens.
STRETCH = 64
#: Text that is packed as one stream; only its last sequence may stay unfilled.
STREAM_BYTES = 8_000_000
#: Text of a stream that is encoded at a time.
ENCODED_BYTES = 2_000_000
#: Distinct words remembered between batches of a task; beyond that, rare ones are forgotten.
REMEMBERED_WORDS = 1_000_000
#: The same for the stems and marks that words are put together from.
REMEMBERED_PARTS = 100_000

#: Marks that often follow a word.
MARKS = ".,;:!?"

PIECES = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
)


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class WordEncoder:
    """Encodes texts word by word with a tokenizer that drops white space, remembering words."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        vocabulary = self.tokenizer.get_vocab()
        self.sentence_ends = np.array([i for token, i in vocabulary.items() if token.removesuffix("</w>")[-1:] in {".", "!", "?"}])
        self.word_end = np.zeros(max(vocabulary.values()) + 1, bool)
        self.word_end[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.forget()

    def forget(self) -> None:
        self.numbers = _Numbers()
        self.parts: dict[str, bytes] = {"": b""}  # ids of stems, marks and other words
        self.ids, self.sizes, self.uses = np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def forget_rare(self, most: int) -> None:
        """Keep at most ``most`` words, those used most, and none used only once; older uses count half."""
        keep = np.argsort(-self.uses, kind="stable")[:most]
        keep = np.sort(keep[self.uses[keep] > 1])
        words = np.array(list(self.numbers), object)[keep].tolist()
        ids, sizes, uses = take_runs(self.ids, offsets(self.sizes)[:-1], self.sizes, keep), self.sizes[keep], self.uses[keep] // 2
        self.forget()
        self.numbers.update(zip(words, range(len(words)), strict=True))
        self.ids, self.sizes, self.uses = ids, sizes, uses

    @staticmethod
    def words(text: str) -> list[str]:
        """White-space separated words, in lower case where that can't change their ids."""
        if not text.isascii():
            if any(c in text for c in "\x1c\x1d\x1e\x1f"):
                return [text]
            composed = unicodedata.normalize("NFC", text)
            lower = composed.lower()
            plain = "Σ" not in composed and "<|" not in text and unicodedata.is_normalized("NFC", lower)
            return (lower if plain else text).split()
        if any(c in text for c in "\x1c\x1d\x1e\x1f"):  # str.split takes these for white space, the tokenizer doesn't
            return [text]
        return (text if "<|" in text else text.lower()).split()

    def learn(self, words: list[str]) -> None:
        """Encode new words. Letters and the marks after them never share a token, so each stem is encoded once."""
        if len(self.parts) > REMEMBERED_PARTS:
            self.parts = {"": b""}
        stems = [word.rstrip(MARKS) for word in words]
        new = [stem for stem in dict.fromkeys(stems) if stem not in self.parts and stem.isalpha()]
        ids = np.array(self.tokenizer.encode(" ".join(new), add_special_tokens=False).ids, np.uint32)
        ends = (np.flatnonzero(self.word_end[ids]) + 1) * 4  # the last token of a stem ends a word
        if len(ends) == len(new):
            data = ids.tobytes()
            self.parts.update((stem, data[a:b]) for stem, a, b in zip(new, [0, *ends.tolist()], ends.tolist(), strict=False))
        whole = [word[len(stem) :] if stem in self.parts and stem[-1:].isalnum() else word for word, stem in zip(words, stems, strict=True)]
        rest = [part for part in dict.fromkeys(whole) if part not in self.parts]
        encoded = self.tokenizer.encode_batch_fast(rest, add_special_tokens=False)
        self.parts.update((part, np.array(one.ids, np.uint32).tobytes()) for part, one in zip(rest, encoded, strict=True))
        runs = [self.parts[part] if part == word else self.parts[stem] + self.parts[part] for word, stem, part in zip(words, stems, whole, strict=True)]
        self.sizes = np.concatenate((self.sizes, np.fromiter(map(len, runs), np.int64, len(runs)) // 4))
        self.ids = np.concatenate((self.ids, np.frombuffer(b"".join(runs), np.uint32)))

    def encode(self, batch: list[str], remembered: int = REMEMBERED_WORDS) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, and the number of ids of each text."""
        if len(self.numbers) > remembered:
            self.forget_rare(remembered // 2)
        known = len(self.numbers)
        words = [np.fromiter(map(self.numbers.__getitem__, self.words(text)), np.int32) for text in batch]
        new = list(self.numbers)[known:]
        for first in range(0, len(new), 20_000):
            self.learn(new[first : first + 20_000])
        flat = np.concatenate(words)
        self.uses = np.bincount(flat, minlength=len(self.numbers)) + np.pad(self.uses, (0, len(new)))
        ends = np.cumsum([len(w) for w in words])
        return take_runs(self.ids, offsets(self.sizes)[:-1], self.sizes, flat), np.diff(offsets(self.sizes[flat])[ends], prepend=0)


@lru_cache(maxsize=1)
def _encoder(definition: str) -> WordEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on every core
    return WordEncoder(definition)


until_task_end(_encoder.cache_clear)


def boundaries(ids: np.ndarray, doc_ends: np.ndarray, sentence_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places where a window may end, and the penalty of each, for a stream of documents."""
    cost = np.full(len(ids) + 1, -1, np.int64)
    cost[np.flatnonzero(np.isin(ids, sentence_ends)) + 1] = SENTENCE_CUT
    cost[0] = 0
    cost[doc_ends] = 0
    places = np.flatnonzero(cost >= 0)
    gaps = np.diff(places)
    for start, gap in zip(places[:-1][gaps > STRETCH].tolist(), gaps[gaps > STRETCH].tolist(), strict=True):
        cost[start + STRETCH : start + gap : STRETCH] = HARD_CUT
    places = np.flatnonzero(cost >= 0)
    return places, cost[places]


def choose_cuts(places: np.ndarray, costs: np.ndarray, size: int) -> list[int]:
    """The window ends, from 0 to the last place, that cost least in padding and penalties.

    Neighbouring places must lie at most ``size`` apart.
    """
    at, penalty = places.tolist(), costs.tolist()
    best, previous = [0] * len(at), [0] * len(at)
    # a window from i to j costs size - (at[j] - at[i]) + penalty[j]: the least best[i] + at[i] in reach wins
    queue = deque([0])
    for j in range(1, len(at)):
        while at[j] - at[queue[0]] > size:
            queue.popleft()
        i = queue[0]
        best[j], previous[j] = best[i] + at[i] + size - at[j] + penalty[j], i
        value = best[j] + at[j]
        while queue and best[queue[-1]] + at[queue[-1]] >= value:
            queue.pop()
        queue.append(j)
    cuts, j = [at[-1]], len(at) - 1
    while j:
        j = previous[j]
        cuts.append(at[j])
    return cuts[::-1]


def pack(docs: DataFrame, tokenizer_path: str | None = None, size: int = SEQUENCE, remembered: int = REMEMBERED_WORDS) -> DataFrame:
    """Every document's tokens in pieces, each with its place in a sequence of at most ``size``.

    Returns ``doc_id``, ``start`` (tokens of the document before the piece),
    ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``,
    ``sequence_id`` and ``offset`` (place in the sequence). A document ends with
    ``END_OF_DOCUMENT``; a null or empty text is that token alone. Rows that
    share an id or have none are packed like any other; each row's pieces follow
    one another. Readers pad a sequence's end to ``size``. A worker remembers
    about ``remembered`` distinct words; fewer take less memory and more time.
    """
    definition = docs.sparkSession.sparkContext.broadcast(_read(tokenizer_path or default_tokenizer()).decode())

    def run(batches):
        sequence = TaskContext.get().partitionId() << 36
        for batch in chain.from_iterable(portions(rows, "text", STREAM_BYTES) for rows in batches):
            encoder = _encoder(definition.value)
            encoded = [encoder.encode(part["text"].to_pylist(), remembered) for part in portions(batch, "text", ENCODED_BYTES)]
            ids, sizes = map(np.concatenate, zip(*encoded, strict=True))
            doc_ends = np.cumsum(sizes + 1)
            ids = np.insert(ids, np.cumsum(sizes), END_OF_DOCUMENT)
            cuts = np.array(choose_cuts(*boundaries(ids, doc_ends, encoder.sentence_ends), size))
            ends = np.union1d(cuts[1:], doc_ends)
            starts = np.concatenate(([0], ends[:-1]))
            doc = np.searchsorted(doc_ends, starts, side="right")
            window = np.searchsorted(cuts, starts, side="right") - 1
            data = pa.Array.from_buffers(
                pa.binary(), len(ends), [None, pa.py_buffer((offsets(ends - starts) * 4).astype(np.int32)), pa.py_buffer(ids.astype("<u4"))]
            )
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"].take(pa.array(doc)),
                    pa.array(starts - (doc_ends - sizes - 1)[doc]),
                    pa.array(ends - starts),
                    data,
                    pa.array((sizes + 1)[doc]),
                    pa.array(sequence + window),
                    pa.array(starts - cuts[window]),
                ],
                ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
            )
            sequence += len(cuts) - 1

    return map_batches(texts(docs), run, PIECES)
