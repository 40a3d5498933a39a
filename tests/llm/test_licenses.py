import random

import pytest
from pyspark.sql import functions as F
from rows import documents

from revlens.llm import licenses
from revlens.llm.notices import NOTICES, PHRASES

TEMPLATES = [licenses.words(text) for text in (*PHRASES, *(text for texts in NOTICES.values() for text in texts))]


@pytest.fixture(scope="module")
def automaton():
    return licenses.SuffixAutomaton(PHRASES, NOTICES)


def mixed_words(seed, count=80):
    """Stretches of notices in any order, with other words between some of them."""
    pick, found = random.Random(seed), []
    while len(found) < count:
        template = pick.choice(TEMPLATES)
        first = pick.randrange(len(template))
        found += template[first : first + pick.randrange(1, 20)] + [b"zebra"] * (pick.random() < 0.2)
    return found


def test_matching_statistics_equal_a_search_in_all_notices(automaton):
    stretches = {tuple(t[i:j]) for t in TEMPLATES for i in range(len(t)) for j in range(i + 1, len(t) + 1)}
    for seed in range(60):
        words = mixed_words(seed)
        found = automaton.statistics([automaton.number.get(word, 0) for word in words])
        for end, (_, size) in enumerate(found, 1):
            longest = 0
            while longest < end and tuple(words[end - longest - 1 : end]) in stretches:
                longest += 1
            assert size == longest


def test_every_place_of_a_phrase_is_found(automaton):
    for seed in range(60):
        words = mixed_words(seed)
        _, places, _ = licenses.scan(automaton, b" ".join(words).decode())
        expected = [(label, i) for phrase, label in PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.encode().split()]
        assert sorted(places) == sorted(expected)


def test_changed_notice_is_one_span(automaton):
    notice = NOTICES["mit"][0]
    changed = notice.replace("free of charge", "at no cost at all").replace("PROVIDED", "delivered")
    count, places, spans = licenses.scan(automaton, f"Some words before.\n{changed}\nAnd some after.")
    (label, start, length, share), *_ = sorted(spans, key=lambda span: -span[3])
    assert (label, start, places) == ("mit", 3, [])
    assert length == len(licenses.words(changed)) and count == length + 6
    total = len(licenses.words(notice))
    assert share == pytest.approx((total - 4) / total)


def test_odd_rows_labels_and_scores(spark):
    half = " ".join(NOTICES["bsd"][0].split()[:40])
    extra = ["Under the MIT License, or the Apache\n  license. MIT-license", "Licensed under CC BY-NC 4.0.", half, "général public license"]
    found = licenses.labelled(licenses.scanned(documents(spark, extra)))
    rows = {r.row.doc_id: r for r in found.where("row.doc_id >= 100 or row.doc_id in (1, 2, 7, 8)").collect()}
    assert found.count() == documents(spark, extra).count()
    assert (rows[100].phrase_labels, rows[100].labels, rows[100].score) == (["apache", "mit"], ["apache", "mit"], 1.0)
    assert sorted(place.start for place in rows[100].places) == [2, 6, 8]
    assert (rows[101].phrase_labels, rows[101].labels, rows[101].score) == ([], ["cc-by-nc"], 1.0)
    assert rows[102].labels == [] and 0.4 < rows[102].score < 0.8
    assert rows[103].places == [] and rows[103].n_words == 3
    assert all((rows[i].n_words, rows[i].labels, rows[i].score) == (0, [], 0.0) for i in (1, 2))
    assert rows[8].n_words == 1


def test_empty_table(spark):
    assert licenses.labelled(licenses.scanned(documents(spark).where(F.lit(False)))).collect() == []
