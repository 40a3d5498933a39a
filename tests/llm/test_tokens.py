import os
from collections import Counter, defaultdict

import numpy as np
import tiktoken
from rows import SCHEMA, documents, pairs, sentences
from tokenizers import Tokenizer

from revlens.llm import bpe, packing, token_counts


def reference_encoding():
    ranks = bpe._read(bpe.default_ranks())
    return token_counts._encoding(ranks, bpe.SPLIT_PATTERN)


def test_bpe_ids_equal_tiktoken_and_decode_to_the_text(spark):
    docs = documents(spark, [sentences(i, 20) for i in range(30)])
    found = sorted((r.doc_id or 0, r.ids, bytes(r.decoded)) for r in bpe.decode(bpe.encode(docs)).collect())
    encoding = reference_encoding()
    wanted = sorted((i or 0, encoding.encode_ordinary(t or ""), (t or "").encode()) for i, t in pairs(docs))
    assert found == wanted


def test_bpe_merges_overlapping_pairs_from_the_left():
    vocab = bpe.vocabulary(bpe._read(bpe.default_ranks()))
    pieces = [b"a" * n for n in range(1, 40)] + [b"!" * 25, b" " * 33]
    ids, sizes = vocab.encode(pieces)
    encoding = reference_encoding()
    assert [list(part) for part in np.split(ids, np.cumsum(sizes)[:-1])] == [encoding._encode_single_piece(p) for p in pieces]


def test_bpe_of_an_empty_table_has_no_rows(spark):
    assert bpe.decode(bpe.encode(spark.createDataFrame([], SCHEMA))).count() == 0


def test_limit_table_answers_every_limit(spark):
    docs = documents(spark)
    lengths = [len(reference_encoding().encode_ordinary(t or "")) for _, t in pairs(docs)]
    limits = token_counts.limit_table(token_counts.encoded_lengths(docs))
    rows = {r.n_tokens: r for r in limits.collect()}
    assert {n: r.documents for n, r in rows.items()} == Counter(lengths)
    for n, r in rows.items():
        assert r.documents_within == sum(x <= n for x in lengths)
        assert r.tokens_within == sum(x for x in lengths if x <= n)
        assert r.truncated_total == sum(min(x, n) for x in lengths)
        assert r.tokens_lost == sum(lengths) - r.truncated_total
    for limit in (0, 1, 17, 5000, 10**6):
        assert token_counts.truncated_total_at(limits, limit).first()[0] == sum(min(x, limit) for x in lengths)


def test_limit_table_of_an_empty_table(spark):
    limits = token_counts.limit_table(spark.createDataFrame([], "n_tokens long"))
    assert limits.count() == 0
    assert token_counts.truncated_total_at(limits, 5).first()[0] == 0


def test_packing_places_every_token_once_in_order(spark):
    docs = documents(spark, [sentences(i, 30) for i in range(60)]).coalesce(1)
    tokenizer = Tokenizer.from_file(packing.default_tokenizer())
    wanted = [(i, tokenizer.encode(t or "", add_special_tokens=False).ids + [packing.END_OF_DOCUMENT]) for i, t in pairs(docs)]
    pieces = packing.pack(docs).collect()
    stream, sequences = [], defaultdict(int)
    for p in pieces:
        ids = np.frombuffer(p.ids, "<u4").tolist()
        assert len(ids) == p.length > 0
        assert p.offset == sequences[p.sequence_id]
        sequences[p.sequence_id] += p.length
        if p.start == 0:
            stream.append((p.doc_id, []))
        assert stream[-1][0] == p.doc_id and len(stream[-1][1]) == p.start
        stream[-1][1].extend(ids)
    assert stream == wanted
    assert max(sequences.values()) <= packing.SEQUENCE
    total = sum(len(ids) for _, ids in wanted)
    assert len(sequences) <= total / packing.SEQUENCE * 1.02 + 1


def test_cuts_cost_least():
    pick = np.random.default_rng(5)
    for _ in range(40):
        places = np.concatenate(([0], np.cumsum(pick.integers(1, 9, 12))))
        costs = pick.integers(0, 6, 13)
        size = 16
        cost = lambda cuts: sum(size - (places[b] - places[a]) + costs[b] for a, b in zip(cuts, cuts[1:], strict=False))
        best = [0] + [None] * 12
        for j in range(1, 13):
            best[j] = min(best[i] + size - (places[j] - places[i]) + costs[j] for i in range(j) if places[j] - places[i] <= size)
        cuts = [int(np.flatnonzero(places == c)[0]) for c in packing.choose_cuts(places, costs, size)]
        assert cuts[0] == 0 and cuts[-1] == 12 and cost(cuts) == best[12]


def test_words_keep_their_ids_whatever_is_remembered():
    encoder = packing.WordEncoder(bpe._read(packing.default_tokenizer()).decode())
    odd = ["", "ΑΣ ΟΔΟΣ", "a\x1cb", "İstanbul J̌ x", "<|ENDOFTEXT|> <|endoftext|>x", "é É", "x y z", "a\u0085b", "b ́c it's", "### ###, it's, it's 12. 12 a a, a,, a.b a.b."]
    wanted = [encoder.tokenizer.encode(t, add_special_tokens=False).ids for t in odd]
    for remembered in (100, 5, 5, 0, 100):  # fewer than the texts have: rare words are forgotten before the next texts
        ids, sizes = encoder.encode(odd, remembered)
        assert [part.tolist() for part in np.split(ids, np.cumsum(sizes)[:-1])] == wanted


def test_tokenizer_folder_is_named_by_the_environment():
    assert os.path.dirname(packing.default_tokenizer()) == os.environ["TOKENIZER_DIR"]
