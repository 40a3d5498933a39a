import random

import numpy as np
from rows import SCHEMA, documents, pairs, sentences

from revlens.llm import near_dedup
from revlens.llm.components import components


def shingle_set(text, size):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    size = min(size, len(words))
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} if words else set()


def plain_components(nodes, links):
    parent = {n: n for n in nodes}

    def top(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        a, b = sorted((top(a), top(b)))
        parent[b] = a
    return {n: top(n) for n in nodes}


def edited(text, changes, seed):
    pick, words = random.Random(seed), text.split(" ")
    for _ in range(changes):
        words[pick.randrange(len(words))] = f"w{pick.randrange(10**6)}"
    return " ".join(words)


def check(docs, size):
    sets = {}
    for i, t in pairs(docs):
        if i is not None:
            sets[i] = sets.get(i, set()) | shingle_set(t, size)
    ids = sorted(sets)
    links = [
        (a, b)
        for k, a in enumerate(ids)
        for b in ids[k + 1 :]
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    ]
    wanted = plain_components(ids, links)
    found = [r for r in near_dedup.near_groups(docs, size).collect() if r.doc_id is not None]
    assert {r.doc_id: r.component_id for r in found} == wanted
    assert {r.doc_id: r.n_shingles for r in found} == {i: len(s) for i, s in sets.items()}
    assert all(r.kept == (r.component_id == r.doc_id) for r in found)
    return links


def test_components_equal_a_plain_search(spark):
    base = [sentences(i, 12, 15) for i in range(6)]
    copies = [edited(b, 1 + k % 9, 100 * i + k) for i, b in enumerate(base) for k in range(12)]
    docs = documents(spark, base + copies + [base[0].upper(), "x y", "X  y", "x y z", "one", "ONE"])
    assert check(docs, 4)
    assert check(docs, 5)


def test_links_between_members_that_differ_from_the_smallest(spark):
    # one long shared passage puts all in common buckets; only pairs share their other half
    shared = sentences(1, 14, 20)
    pairs_of_docs = [shared + " " + edited(sentences(50 + k // 2, 6, 20), k % 2, k) for k in range(60)]
    links = check(documents(spark, pairs_of_docs), 5)
    assert len(links) >= 30


def test_near_dedup_keeps_whole_rows(spark):
    docs = documents(spark, [sentences(1, 12)] * 3)
    kept = near_dedup.drop_near_copies(docs)
    assert kept.schema == docs.schema
    assert {100, 1, 2, 3, 4, 7, 8} <= {i for i, _ in pairs(kept)} and not {101, 102} & {i for i, _ in pairs(kept)}
    assert sum(i is None for i, _ in pairs(kept)) == 2


def test_near_dedup_of_an_empty_table(spark):
    assert near_dedup.near_groups(spark.createDataFrame([], SCHEMA)).count() == 0


def test_components_of_chains_stars_and_loops(spark):
    pick = np.random.default_rng(3)
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3)]
    edges += [tuple(map(int, e)) for e in pick.integers(200, 400, (120, 2))]
    found = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    real = [(a, b) for a, b in edges if a is not None and a != b]
    assert found == plain_components({n for e in real for n in e}, real)
