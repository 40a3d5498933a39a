import numpy as np
import pytest
from rows import SCHEMA, documents, pairs, sentences

from revlens.llm import repeats


def plain(rows):
    """Kept bytes and removed spans per row, by looking up every string of LENGTH bytes."""
    size, home = repeats.LENGTH, {}
    rows = [(repeats.NO_ID if i is None else i, (t or "").encode()) for i, t in rows]
    for i, data in rows:
        for p in range(len(data) - size + 1):
            home[data[p : p + size]] = min(i, home.get(data[p : p + size], i))
    found = []
    for i, data in rows:
        gone = np.zeros(len(data) + 1, bool)
        for p in range(len(data) - size + 1):
            if home[data[p : p + size]] < i:
                gone[p : p + size] = True
        edges = np.flatnonzero(np.diff(gone.astype(int), prepend=0)).tolist()
        spans = [(a, b - a) for a, b in zip(edges[::2], edges[1::2], strict=True)]
        found.append((i, bytes(np.frombuffer(data, np.uint8)[~gone[:-1]]), spans))
    return sorted(found)


def check(docs):
    found = repeats.without_repeats(docs).collect()
    result = sorted((repeats.NO_ID if r.row.doc_id is None else r.row.doc_id, bytes(r.kept), [tuple(s) for s in r.spans]) for r in found)
    wanted = plain(pairs(docs))
    assert result == wanted
    return sum(len(spans) for _, _, spans in wanted)


def passages():
    base, pick = sentences(9, 40), np.random.default_rng(4)
    exact = base[100:150]
    found = [base, base, sentences(2, 3) + base[200:900] + sentences(3, 3), exact, "x" + exact[:49], exact[1:] + "y", base[:49]]
    for _ in range(80):
        parts = []
        for _ in range(pick.integers(1, 5)):
            a = pick.integers(0, len(base) - 200)
            parts += [base[a : a + pick.integers(30, 160)], sentences(int(pick.integers(10**6)), 1, 4)]
        found.append("".join(parts))
    return [*found, "a" * 49, "a" * 50, "a" * 300, "ab" * 100, "ß" * 40]


@pytest.mark.parametrize("partitions", [1, 7])
def test_removed_bytes_equal_a_plain_search(spark, partitions):
    assert check(documents(spark, passages()).repartition(partitions)) > 80


def test_blocks_and_slices_of_any_size_give_the_same(spark, monkeypatch):
    # workers read the sizes from the module, so only the calls in this process change
    monkeypatch.setattr(repeats, "SMALL_ANSWERS", 0)
    assert check(documents(spark, passages()[:30]).repartition(5)) > 10


@pytest.mark.parametrize("limit", [0, 5])
def test_strings_of_frequent_anchors_are_dealt_out_one_by_one(spark, monkeypatch, limit):
    monkeypatch.setattr(repeats, "FREQUENT", limit)
    assert check(documents(spark, passages()).repartition(5)) > 80


def test_a_frequent_anchor_does_not_fill_a_bucket(spark):
    line = sentences(3, 1)[:60]
    docs = spark.createDataFrame([(i, sentences(50 + i, 1) + line + sentences(500 + i, 1)) for i in range(300)], "doc_id long, text string")
    blocks = repeats._blocks(docs.coalesce(1))
    largest = []
    for limit in (100, 10**9):
        shared = repeats._told(blocks, repeats._shared_anchors(blocks, 64, 0, limit), "shared")
        largest.append(max(r.n for r in repeats._later_strings(shared, 64).collect()))
    assert largest[0] < largest[1] / 4


def test_equal_hashes_of_different_strings_are_told_apart():
    data = np.frombuffer((b"a" * 50 + b"b" * 50) * 2, np.uint8)
    starts, ids = np.array([0, 50, 100, 150]), np.array([1, 2, 3, 4])
    later = repeats.has_earlier_home(data, starts, np.zeros(4, np.uint64), ids)
    assert later.tolist() == [False, False, True, True]


def test_drop_repeats_keeps_other_columns_and_whole_characters(spark):
    docs = documents(spark, [sentences(1, 6) + "é", "é" + sentences(1, 6)[:60] + "日本"])
    kept = repeats.drop_repeats(docs)
    assert kept.columns == docs.columns
    assert kept.count() == docs.count()
    found = {r.doc_id: r for r in kept.collect()}
    assert found[101].text == "é日本" and found[101].row == "r"


def test_repeats_of_an_empty_table(spark):
    assert repeats.without_repeats(spark.createDataFrame([], SCHEMA)).count() == 0


def test_texts_that_are_all_shorter_than_a_passage(spark):
    docs = spark.createDataFrame([(i, "thirty bytes of invented text." * (i > 0)) for i in range(4)], "doc_id long, text string")
    assert check(docs.coalesce(1)) == 0
