"""Find licence notices in texts, changed and partial ones included.

A generalised suffix automaton holds every stretch of words of all notices. Each
text streams through it once: after every word, the automaton knows the longest
stretch that ends there and stands in some notice (the matching statistics).
Long matches that follow each other in the same notice are chained into a span,
so added, missing or changed words split a notice without hiding it. A span
reports which share of the notice's words it covers. Phrases that name a licence
are in the automaton too, and count wherever they stand as a whole.

The automaton grows with the notices alone, and is sent to every task.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlens.llm.common import by_batch, map_batches, whole_text
from revlens.llm.notices import NOTICES, PHRASES

#: Words of a match that counts for a notice, at least.
MIN_MATCH = 4
#: Words that may stand between two matches of one span.
MAX_GAP = 12
#: Share of a notice's words from which it names the text's licence.
MIN_SHARE = 0.8

#: Lower-cases A-Z and blanks out what is neither letter, digit nor beyond ASCII.
_FOLD = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())

PLACES = pa.list_(pa.struct({"label": pa.string(), "start": pa.int64()}))
SPANS = pa.list_(pa.struct({"label": pa.string(), "start": pa.int64(), "length": pa.int64(), "share": pa.float64()}))
#: The same as Spark's types, after the number of words.
FOUND = "n_words long, places array<struct<label:string,start:long>>, spans array<struct<label:string,start:long,length:long,share:double>>"


def words(text: str) -> list[bytes]:
    return text.encode().translate(_FOLD).split()


class Template(NamedTuple):
    label: str
    length: int
    is_phrase: bool


class SuffixAutomaton:
    """Accepts every stretch of words of the templates; each state knows where its stretches end in them."""

    def __init__(self, phrases: dict[str, str], notices: dict[str, list[str]]):
        self.number: dict[bytes, int] = {}  # words from 1 on; 0 is any other word
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.ends: list[dict[int, list[int]]] = [{}]  # template: how many of its words lie before each end
        self.templates: list[Template] = []
        for text, label in phrases.items():
            self._add(words(text), label, True)
        for label, texts in notices.items():
            for text in texts:
                self._add(words(text), label, False)
        by_length = sorted(range(1, len(self.next)), key=self.length.__getitem__)
        for state in reversed(by_length):
            for template, ends in self.ends[state].items():
                self.ends[self.link[state]].setdefault(template, []).extend(ends)
        #: Phrases that end with any match in a state.
        self.phrases: list[tuple[int, ...]] = [()] * len(self.next)
        for state in by_length:
            own = (t for t, ends in self.ends[state].items() if self.templates[t].is_phrase and self.length[state] == self.templates[t].length)
            self.phrases[state] = (*own, *self.phrases[self.link[state]])

    def _state(self, length: int, link: int, follow: dict[int, int]) -> int:
        self.next.append(dict(follow))
        self.link.append(link)
        self.length.append(length)
        self.ends.append({})
        return len(self.next) - 1

    def _after(self, before: int, word: int) -> int:
        """The state whose longest stretch is that of ``before`` and then ``word``, parted from a longer one's if need be."""
        target = self.next[before][word]
        if self.length[target] == self.length[before] + 1:
            return target
        part = self._state(self.length[before] + 1, self.link[target], self.next[target])
        self.link[target] = part
        while before >= 0 and self.next[before].get(word) == target:
            self.next[before][word] = part
            before = self.link[before]
        return part

    def _add(self, template: list[bytes], label: str, is_phrase: bool) -> None:
        self.templates.append(Template(label, len(template), is_phrase))
        last = 0
        for end, word in enumerate(template, 1):
            number = self.number.setdefault(word, len(self.number) + 1)
            if number in self.next[last]:
                state = self._after(last, number)
            else:
                state, before = self._state(self.length[last] + 1, 0, {}), last
                while before >= 0 and number not in self.next[before]:
                    self.next[before][number] = state
                    before = self.link[before]
                if before >= 0:
                    self.link[state] = self._after(before, number)
            self.ends[state].setdefault(len(self.templates) - 1, []).append(end)
            last = state

    def statistics(self, numbers: list[int]) -> list[tuple[int, int]]:
        """After each word: the state, and how many words the longest match has that ends there."""
        follow, link, length = self.next, self.link, self.length
        state = size = 0
        found = []
        for number in numbers:
            while state and number not in follow[state]:
                state = link[state]
                size = length[state]
            if number in follow[state]:
                state = follow[state][number]
                size += 1
            found.append((state, size))
        return found


class Span(NamedTuple):
    """A chain of matches: its first word and end in the text, its end in the notice, and the words covered."""

    start: int
    end: int
    notice_end: int
    covered: int


def chained(matches: list[tuple[int, int, int]]) -> list[Span]:
    """Chain the matches (end in the text, words, end in the notice) of one notice; in text order.

    A match continues the chain with the most words among those that end at most
    MAX_GAP words before it in the text, and anywhere before it in the notice.
    Where two overlap, only new words count. Of chains that overlap in the text,
    the one that covers more is returned.
    """
    chains: list[Span] = []
    for end, size, notice_end in matches:
        best = Span(end - size, end, notice_end, size)
        for chain in reversed(chains):
            if chain.end + MAX_GAP < end - size:
                break
            new = min(size, end - chain.end, notice_end - chain.notice_end)
            if new > 0 and chain.covered + new > best.covered:
                best = Span(chain.start, end, notice_end, chain.covered + new)
        chains.append(best)
    apart: list[Span] = []
    for chain in chains:
        if not apart or chain.start >= apart[-1].end:
            apart.append(chain)
        elif chain.covered > apart[-1].covered:
            apart[-1] = chain
    return apart


def scan(automaton: SuffixAutomaton, text: str) -> tuple[int, list[tuple], list[tuple]]:
    """Number of words, places of phrases (label, start) and spans of notices (label, start, length, share)."""
    found = words(text)
    numbers = np.fromiter((automaton.number.get(word, 0) for word in found), np.int32, len(found))
    edges = np.flatnonzero(np.diff(numbers != 0, prepend=False, append=False))
    places: list[tuple] = []
    matches: dict[int, list[tuple[int, int, int]]] = {}
    for first, last in edges.reshape(-1, 2).tolist():  # no match goes beyond a stretch of known words
        passed = [*automaton.statistics(numbers[first:last].tolist()), (0, 0)]
        for k in range(last - first):
            state, size = passed[k]
            end = first + k + 1
            for phrase in automaton.phrases[state]:
                label, length, _ = automaton.templates[phrase]
                if length <= size:
                    places.append((label, end - length))
            if size >= MIN_MATCH:
                further = automaton.ends[passed[k + 1][0]] if passed[k + 1][1] > size else {}
                for template, ends in automaton.ends[state].items():
                    going_on = further.get(template, ())
                    stopped = [(end, size, e) for e in ends if e + 1 not in going_on]
                    if stopped and not automaton.templates[template].is_phrase:
                        matches.setdefault(template, []).extend(stopped)
    spans = []
    for template, found_there in matches.items():
        label, length, _ = automaton.templates[template]
        spans += [(label, s.start, s.end - s.start, s.covered / length) for s in chained(found_there)]
    return len(found), places, sorted(spans, key=lambda span: span[1:])


def scanned(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, list[str]] = NOTICES) -> DataFrame:
    """``docs`` as the struct ``row``, with ``n_words``, ``places`` and ``spans``.

    ``places`` lists where a phrase's words stand, by ``start`` (words from 0).
    ``spans`` lists the stretches of text that hold words of a notice, each with
    the ``share`` of the notice that it covers. Words are runs of ASCII letters
    and digits and of all characters beyond ASCII, in lower case as to A-Z. A
    null text counts as empty and has neither.
    """
    automaton = SuffixAutomaton(phrases, notices)

    rows = docs.select(F.struct("*").alias("row")).select("row", whole_text("row.text").alias("text"))
    schema = T.StructType([rows.schema["row"], *T.StructType.fromDDL(FOUND)])

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [scan(automaton, text) for text in batch["text"].to_pylist()]
        counts, places, spans = zip(*found, strict=True)
        return pa.RecordBatch.from_arrays(
            [
                batch["row"],
                pa.array(counts, pa.int64()),
                pa.array([[{"label": label, "start": start} for label, start in row] for row in places], PLACES),
                pa.array([[dict(zip(("label", "start", "length", "share"), span, strict=True)) for span in row] for row in spans], SPANS),
            ],
            schema.names,
        )

    return map_batches(rows, by_batch(work), schema)


def labelled(found: DataFrame, min_share: float = MIN_SHARE) -> DataFrame:
    """``scanned`` rows with their sorted ``phrase_labels`` and ``labels``, and a ``score``.

    ``labels`` adds the notices of which ``min_share`` or more is covered. The
    score is the largest share of any notice; a phrase counts as a whole one.
    """
    by_phrase = F.array_distinct(F.transform("places", lambda place: place.label))
    by_notice = F.transform(F.filter("spans", lambda span: span.share >= min_share), lambda span: span.label)
    best = F.array_max(F.transform("spans", lambda span: span.share))
    return found.withColumns(
        {
            "phrase_labels": F.array_sort(by_phrase),
            "labels": F.array_sort(F.array_union(by_phrase, by_notice)),
            "score": F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce(best, F.lit(0.0))),
        }
    )
