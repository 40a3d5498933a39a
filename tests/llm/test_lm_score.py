import random
from collections import Counter

import numpy as np
import pytest
from rows import SCHEMA, documents, pairs, sentences

from revlens.llm import lm_score

#: Subjects, verbs, objects and ends of invented sentences with a fixed word order.
GRAMMAR = {
    "latin": (["the cat", "a dog", "my aunt"], [" sees", " likes", " finds"], [" red apples", " old houses", " warm bread"], [" today.", " at night."], " "),
    "cyrillic": (["кошка", "собака", "тётя"], [" видит", " любит", " ищет"], [" яблоко", " старый дом", " тёплый хлеб"], [" сегодня.", " ночью."], " "),
    "chinese": (["我", "他", "猫"], ["看", "吃", "找"], ["苹果", "面包", "房子"], ["吗。", "了。"], ""),
}


def prose(script: str, seed: int, count: int) -> str:
    *parts, gap = GRAMMAR[script]
    pick = random.Random(seed)
    return gap.join("".join(pick.choice(part) for part in parts) for _ in range(count))


def shuffled(script: str, text: str) -> str:
    gap = GRAMMAR[script][-1]
    words = text.split(gap) if gap else list(text)
    return gap.join(random.Random(1).sample(words, len(words)))


def test_pieces_cover_every_character():
    pieces = lm_score.Pieces([" the", "the"])
    ids, sizes = pieces.encode(["The the", "", "é the é"])
    gap, e = [lm_score.EDGE] * lm_score.REACH, [byte + 1 for byte in "é".encode()]
    the = lm_score.FIRST
    assert sizes.tolist() == [2, 0, 6]
    assert ids.tolist() == [*gap, the + 1, the, *gap, *gap, *e, the, ord(" ") + 1, *e, *gap]


def test_probabilities_of_all_pieces_sum_to_one_at_most():
    network = lm_score.Network(300)
    text = np.array([0, 0, 0, 5, 0, 7, 0, 0, 0], np.int32)
    chances = []
    for piece in range(1, 300):
        text[lm_score.REACH] = piece
        chances.append(np.exp(network.look(text)[0]))
    assert 0.7 < sum(chances) < 1


def test_scores_sum_the_log_probability_of_every_piece(spark):
    docs = documents(spark, [sentences(i, 10) for i in range(20)])
    model = lm_score.fit(docs, rounds=1)
    pieces, network = lm_score.Pieces(model.vocabulary), model.network()
    found = sorted((r.doc_id or 0, r.n_symbols, round(r.log_likelihood, 1)) for r in lm_score.score(docs, model).collect())
    plain = lambda text: float(network.look_through(pieces.encode([text])[0]).sum()) if text else 0.0
    wanted = sorted((i or 0, len(t or ""), round(plain(t), 1)) for i, t in pairs(docs))
    assert [f[:2] for f in found] == [w[:2] for w in wanted]
    assert np.allclose([f[2] for f in found], [w[2] for w in wanted], rtol=1e-3, atol=0.2)


def test_held_out_text_is_predicted_better_than_by_frequency(spark):
    train = spark.createDataFrame([(i, sentences(i, 30)) for i in range(80)], "doc_id long, text string")
    held_out = [sentences(1000 + i, 30) for i in range(10)]
    model = lm_score.fit(train)
    fold = lambda texts: "".join(texts).lower().replace("é", "e").replace("\n", " ")
    symbols = Counter(fold(t for _, t in pairs(train)))
    by_frequency = np.mean([np.log(symbols[c] / symbols.total()) for c in fold(held_out)])
    mixed = ["".join(random.Random(1).sample(t, len(t))) for t in held_out]
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(held_out + mixed)], "doc_id long, text string")
    means = {r.doc_id: r.mean_log_probability for r in lm_score.score(frame, model).collect()}
    assert np.mean([means[i] for i in range(10)]) > by_frequency + 1
    assert all(means[i] > means[i + 10] + 1 for i in range(10))


@pytest.fixture(scope="module")
def mixed_model(spark):
    rows = [(i, prose(script, i, 40)) for i in range(60) for script in GRAMMAR]
    return lm_score.fit(spark.createDataFrame(rows, "doc_id long, text string"))


@pytest.mark.parametrize("script", GRAMMAR)
def test_prose_beats_the_same_words_shuffled(spark, mixed_model, script):
    held_out = [prose(script, 1000 + i, 40) for i in range(5)]
    rows = list(enumerate(held_out + [shuffled(script, text) for text in held_out]))
    found = lm_score.score(spark.createDataFrame(rows, "doc_id long, text string"), mixed_model).collect()
    means = {r.doc_id: r.mean_log_probability for r in found}
    assert all(means[i] > means[i + 5] + 0.2 for i in range(5))


def test_one_run_through_the_texts_learns_from_every_place(spark, monkeypatch):
    monkeypatch.setattr(lm_score, "LEAST_PLACES", 1)
    # invented text: two places in sixteen differ from all others
    docs = spark.createDataFrame([(1, "1122222222222222" * 6000)], "doc_id long, text string")
    model = lm_score.fit(docs)
    assert lm_score.score(docs, model).first().mean_log_probability > -0.8


def test_the_vocabulary_grows_with_the_corpus(spark):
    corpus = lambda count: spark.createDataFrame([(i, sentences(i, 30)) for i in range(count)], "doc_id long, text string")
    small, large = (lm_score.fit(corpus(count), rounds=0) for count in (5, 80))
    assert len(large.vocabulary) > 1.5 * len(small.vocabulary)
    assert len(large.weights) > len(small.weights)


def test_an_empty_table_gives_no_scores(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert lm_score.score(empty, lm_score.fit(empty)).count() == 0


@pytest.mark.parametrize("masked", [slice(None), slice(1, None, 3)])
def test_gradient_equals_numerical_differences(masked):
    network = lm_score.Network(60, lm_score.Network(60).flat.astype(np.float64))
    ids = np.random.default_rng(4).integers(1, 60, 40).astype(np.int32)
    ids[10:14] = lm_score.EDGE
    start = network.flat.copy()
    loss = lambda: -network.look(ids, masked=masked).astype(np.float64).sum()
    network.look(ids, 1e-12, masked)  # leaves the slopes behind
    predicted = np.count_nonzero(ids[lm_score.REACH : -lm_score.REACH][masked])
    for at in np.random.default_rng(5).choice(np.flatnonzero(network.slope), 40, replace=False):
        losses = []
        for step in (1e-2, -1e-2):
            network.flat[:] = start
            network.flat[at] += step
            losses.append(loss())
        assert (losses[0] - losses[1]) / 2e-2 == pytest.approx(network.slope[at] * predicted, abs=2e-2, rel=2e-2)
