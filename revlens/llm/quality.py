"""Quality rules over whole texts, run as a short-circuit cascade.

Every document gets a few measures. Further rules reject documents on those
measures and the text itself. Their order is found on a sample: each rule's
running time and the share of documents that it rejects are measured, and rules
with the most rejections per second run first. A rejected document skips the
rest. The order changes the time, never the verdict.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.llm.common import WORD_GAP, stored, whole_text

WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
#: Expected number of rows in the sample that orders the rules; how often a timing applies a rule to each, and how often it is taken.
SAMPLE_ROWS, TIMED_REPEATS, TIMINGS = 2000, 20, 3

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

#: Characters of scripts that put no spaces between words.
SPACELESS = r"[\\p{IsHan}\\p{IsHiragana}\\p{IsKatakana}\\p{IsThai}\\p{IsLao}\\p{IsKhmer}\\p{IsMyanmar}]"

#: What rejects a document, given its measures, ``words``, ``n_lines`` and ``text``.
RULES = {
    "symbols": "n_symbols * 20 > word_chars",
    "word_length": f"word_chars < 2 * n_words or word_chars > 15 * n_words and 2 * regexp_count(text, '{SPACELESS}') < word_chars",
    "repeated_lines": "n_dup_lines * 2 > n_lines",
    "exclamations": "regexp_count(text, '!') * 2 > n_words",
    "shouting": r"regexp_count(text, '\\p{Lu}') * 10 > 3 * word_chars",
    "no_letters": r"size(filter(words, w -> w rlike '\\p{L}')) * 2 < n_words",
}


def _repeated_words(words: Column) -> Column:
    """Words that lie in a window of WINDOW words found twice or more in the text.

    Windows are compared by their 64-bit hash.
    """
    hashes = F.when(
        F.size(words) > WINDOW,
        F.transform(F.sequence(F.lit(0), F.size(words) - WINDOW), lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(WINDOW)))),
    )
    return hashes


def _covered(hashes: Column) -> Column:
    """Length of the union of the windows whose hash occurs twice or more."""
    let = lambda value, body: F.transform(F.array(value), body)[0]  # names a value that is used more than once
    ranked = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    twice = lambda s: F.filter(s, lambda x, k: F.coalesce((x.h == F.get(s, k - 1).h) | (x.h == F.get(s, k + 1).h), x.h == F.get(s, k - 1).h, x.h == F.get(s, k + 1).h))
    places = let(ranked, lambda s: F.sort_array(F.transform(twice(s), lambda x: x.i)))
    lengths = lambda p: F.transform(p, lambda at, k: F.least(F.lit(WINDOW), F.coalesce(F.get(p, k + 1) - at, F.lit(WINDOW))))
    return let(places, lambda p: F.aggregate(lengths(p), F.lit(0), lambda total, n: total + n))


def measured(docs: DataFrame) -> DataFrame:
    """``docs`` as the struct ``row``, with ``text``, ``words``, ``n_lines``, MEASURES and ``base_failed``."""
    text = F.col("text")
    rows = docs.select(F.struct("*").alias("row")).select("row", whole_text("row.text").alias("text"))
    rows = rows.withColumn("words", F.array_remove(F.split(text, WORD_GAP), ""))
    rows = rows.withColumns(
        {
            "lines": F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")),
            "hashes": _repeated_words(F.col("words")),
        }
    )
    repeats = F.size("hashes") > F.size(F.array_distinct("hashes"))
    rows = rows.select(
        "row",
        "text",
        "words",
        F.size("lines").alias("n_lines"),
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(repeats, _covered(F.col("hashes"))).otherwise(0).cast("long").alias("n_repeat_words"),
    )
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return rows.withColumn("base_failed", failed)


def ordered_rules(docs: DataFrame, rules: dict[str, str] = RULES, rows: int = SAMPLE_ROWS) -> list[str]:
    """Names of the rules, those with the most rejections per second of a sample first."""
    total = docs.count()
    if not total:
        return list(rules)
    sample = stored(measured(docs.sample(min(1.0, rows / total), seed=7)).drop("row"), "rule-sample")
    repeated = sample.select("*", F.explode(F.sequence(F.lit(1), F.lit(TIMED_REPEATS))).alias("time"))

    def measure(condition: str) -> tuple[float, float]:
        """Seconds of the fastest run, and the share of rejected rows."""
        rejected = repeated.agg(F.avg(F.expr(condition).cast("int")))
        runs = []
        for _ in range(TIMINGS + 1):  # the first run compiles the condition
            started = time.perf_counter()
            share = rejected.first()[0] or 0.0
            runs.append(time.perf_counter() - started)
        return min(runs), share

    idle, _ = measure("n_words < 0")
    worth = {}
    for name, condition in rules.items():
        took, share = measure(condition)
        worth[name] = share / max(took - idle, 1e-3)
    return sorted(rules, key=worth.get, reverse=True)


def judged(docs: DataFrame, rules: dict[str, str] = RULES) -> DataFrame:
    """``measured`` rows with ``rejected_by``: the first rule that rejects the document, null if none does.

    The measures' own limits come first, as ``base``. Null texts count as
    empty and are rejected there.
    """
    verdict = F.when(F.col("base_failed"), "base")
    for name in ordered_rules(docs, rules):
        verdict = verdict.when(F.expr(rules[name]), name)
    return measured(docs).withColumn("rejected_by", verdict)


def document_quality(docs: DataFrame) -> DataFrame:
    """``doc_id``, the measures, ``base_failed``, ``kept`` and ``rejected_by`` of every row."""
    return judged(docs).select("row.doc_id", *MEASURES, "base_failed", F.col("rejected_by").isNull().alias("kept"), "rejected_by")


def keep_good(docs: DataFrame) -> DataFrame:
    """``docs`` without the rejected documents, all columns unchanged."""
    # the row number keeps the optimizer from copying every measure into the filter, which takes it minutes
    numbered = judged(docs).select("row", "rejected_by", F.monotonically_increasing_id().alias("number"))
    return numbered.where("rejected_by is null and number >= 0").select("row.*")
