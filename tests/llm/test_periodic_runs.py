import random

import numpy as np
import pytest
from rows import documents

from revlens.llm import periodic_runs
from revlens.llm.periodic_runs import Run


def test_lyndon_words_equal_brute_force():
    pick = random.Random(3)
    for _ in range(600):
        values = [pick.randrange(pick.choice([1, 2, 3, 5])) for _ in range(pick.randrange(1, 30))]
        lengths, groups = periodic_runs.lyndon_groups(np.array(values))
        words = []
        for i in range(len(values)):
            end = i + 1
            while end < len(values) and values[end:] > values[i:]:
                end += 1
            words.append(tuple(values[i:end]))
        assert lengths.tolist() == [len(word) for word in words]
        assert len(set(zip(words, groups.tolist(), strict=True))) == len(set(words)) == len(set(groups.tolist()))


def runs_by_trial(words, min_length, min_repeats):
    found = set()
    for period in range(1, len(words) // min_repeats + 1):
        start = 0
        for end in range(period, len(words) + 1):
            if end == len(words) or words[end] != words[end - period]:
                length = end - start
                smaller = any(all(words[i] == words[i + d] for i in range(start, end - d)) for d in range(1, period))
                if length >= max(min_length, min_repeats * period) and not smaller:
                    found.add(Run(start, length, period))
                start = end - period + 1
    return found


@pytest.mark.parametrize(("min_length", "min_repeats"), [(24, 3), (3, 3), (9, 3), (12, 5)])
def test_runs_and_collapsed_texts_equal_brute_force(min_length, min_repeats):
    pick = random.Random(min_length)
    for _ in range(150):
        texts = []
        for _ in range(pick.randrange(1, 6)):
            words = []
            while len(words) < pick.randrange(120):
                few = [str(pick.randrange(3)) for _ in range(pick.randrange(1, 9))]
                words += (few * 12)[: pick.randrange(1, 60)] if pick.random() < 0.5 else few
            texts.append("\n".join(words))
        for text, (count, runs, collapsed) in zip(texts, periodic_runs.search(texts, min_length, min_repeats), strict=True):
            words = text.split()
            expected = runs_by_trial(words, min_length, min_repeats)
            assert (count, runs) == (len(words), sorted(expected, key=lambda run: (run.start, run.period)))
            dropped = {i for run in expected for i in range(run.start + run.period, run.start + run.length)}
            assert collapsed == " ".join(word for i, word in enumerate(words) if i not in dropped)


def test_odd_rows_and_summary(spark):
    looped = "so it  goes " * 9 + "and then " + "x " * 30 + "end"
    docs = documents(spark, [looped, "a b c " * 8 + "d e f " * 8])
    found = periodic_runs.with_runs(docs)
    assert found.count() == docs.count()
    rows = {r.doc_id: r for r in periodic_runs.summary(found).collect()}
    assert tuple(rows[100])[:6] == (100, 2, 29, 30, 1, 30_000)
    assert tuple(rows[101])[:6] == (101, 2, 0, 24, 3, 8_000)  # the earlier of two
    assert tuple(rows[10])[:6] == (10, 1, 0, 50, 1, 50_000)
    assert tuple(rows[1])[:6] == (1, 0, None, None, None, None)
    assert tuple(rows[1])[1:] == tuple(rows[2])[1:] == tuple(rows[3])[1:]
    kept = found.where("row.doc_id = 100").first().collapsed
    assert kept == "so it goes and then x end"
    assert periodic_runs.summary(periodic_runs.with_runs(docs.where("false"))).collect() == []
    with pytest.raises(ValueError):
        periodic_runs.runs(np.arange(9), 2, 2)
