import base64
import gzip
import hashlib
import os
import re
from collections import Counter

from rows import SCHEMA, documents, pairs, sentences

from revlens.llm import exact_dedup, quality, warc

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def check_groups(docs):
    rows = pairs(docs)
    groups = {}
    for i, text in rows:
        groups.setdefault(text or "", []).append(i)
    best = {t: max((i for i in ids if i is not None), default=None) for t, ids in groups.items()}
    found = exact_dedup.exact_groups(docs).collect()
    assert Counter((r.doc_id, r.text_sha256, r.keep_id, r.group_size) for r in found) == Counter(
        (i, hashlib.sha256((t or "").encode()).hexdigest(), best[t or ""], len(groups[t or ""])) for i, t in rows
    )
    kept = [(r.doc_id, r.text_sha256) for r in found if r.kept]
    assert sorted(sha for _, sha in kept) == sorted(hashlib.sha256(t.encode()).hexdigest() for t in groups)
    assert all(r.doc_id == r.keep_id for r in found if r.kept)


def test_exact_groups_keep_the_largest_id(spark):
    check_groups(documents(spark))


def test_exact_groups_of_a_text_dealt_out_over_ranges(spark):
    check_groups(documents(spark, ["the same text"] * 200 + [sentences(i, 2) for i in range(100)]))


def test_drop_copies_keeps_whole_rows(spark):
    docs = documents(spark, ["same"] * 30)
    kept = exact_dedup.drop_copies(docs)
    assert kept.schema == docs.schema
    assert sorted((t or "") for _, t in pairs(kept)) == sorted({t or "" for _, t in pairs(docs)})


def test_exact_dedup_of_an_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert exact_dedup.exact_groups(empty).count() == exact_dedup.drop_copies(empty).count() == 0


def measures(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    seen = Counter(windows)
    covered = {k for i, w in enumerate(windows) if seen[w] > 1 for k in range(i, i + 5)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return (
        len(words),
        sum(map(len, words)),
        sum(c in "#*$%&|<>" for c in text or ""),
        len(lines) - len(set(lines)),
        len(covered),
    )


def test_quality_measures_equal_a_plain_count(spark):
    loop = "a b c d e f g a b c d e x y z a b c d e f"
    docs = documents(spark, [loop, "a a a a a a", "a b c d e", "a b c d e a b c d e", "\n\n x \n x\n x ", sentences(3, 9) + sentences(3, 4)])
    found = quality.document_quality(docs).collect()
    key = lambda row: str(row)
    assert sorted(((r.doc_id, *r[1:6]) for r in found), key=key) == sorted(((i, *measures(t)) for i, t in pairs(docs)), key=key)
    for r in found:
        assert r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words)
        assert r.kept == (r.rejected_by is None) and not (r.kept and r.base_failed)


def test_rules_reject_junk_and_keep_prose_in_any_order(spark):
    # invented junk: shouting, symbols between words, numbers only
    prose = [sentences(i, 12) for i in range(10, 20)]
    junk = [prose[0].upper(), prose[1].replace(" ", " ### "), " ".join(str(i) for i in range(500, 600)), prose[2].replace(" ", "! ")]
    docs = documents(spark, prose + junk)
    kept = {i for i, _ in pairs(quality.keep_good(docs))}
    assert {100 + i for i in range(10)} <= kept
    assert not kept & {110, 111, 112, 113}
    assert quality.keep_good(docs).schema == docs.schema
    assert sorted(quality.ordered_rules(docs)) == sorted(quality.RULES)


def test_scripts_without_spaces_are_not_long_words(spark):
    chinese = " ".join("今天天气很好我们一起去公园散步然后回家吃饭" for _ in range(3)) + " " + " ".join(f"{c}他说这本书非常有意思值得大家慢慢阅读和思考" for c in "甲乙丙丁戊己庚辛壬癸子")
    latin = " ".join(f"{a}{b}ingsomethingthatneverends" for a in "abcd" for b in "efgh")
    docs = documents(spark, [chinese, latin])
    found = {r.doc_id: r for r in quality.document_quality(docs).where("doc_id >= 100").collect()}
    assert found[100].kept and found[101].rejected_by == "word_length"


def test_costly_rules_that_reject_little_come_last(spark):
    docs = documents(spark, [sentences(i, 12) for i in range(60)])
    slow = "length(regexp_replace(sha2(repeat(text, 20), 512), '[0-9a-f]{3}', '')) > 1000"  # never true
    rules = {"slow_never": slow, "cheap_often": "n_words > 20"}
    assert all(quality.ordered_rules(docs, rules) == ["cheap_often", "slow_never"] for _ in range(3))


def test_quality_of_an_empty_table(spark):
    assert quality.document_quality(spark.createDataFrame([], SCHEMA)).count() == 0


def pages(spark):
    rows = [
        (1, "http://a.example/\r\nX: 1", "<p>same</p>"),
        (2, None, "<p>same</p>"),
        (3, "", "<p>ünïque\r\n\r\nWARC/1.1\r\n\r\n</p>"),
        (4, "http://a.example/4", None),
        (5, "http://a.example/5", ""),
        (6, "http://a.example/6", "x" * 300_000),
        (6, "http://a.example/6", "x" * 300_000),
        (7, "http://a.example/7", "<p>same</p>"),
    ]
    return spark.createDataFrame([(*r, "extra", 0) for r in rows], "page_id long, url string, html string, payload string, refers_to int")


def test_archives_round_trip_with_revisits(spark, workdir):
    path = os.path.join(workdir, "archives")
    warc.write_archives(pages(spark), path, records_per_file=2)
    records = warc.read_archives(spark, path)
    payloads = {r.page_id: bytes(r.payload) for r in records.where("payload is not null").collect()}
    assert payloads == {3: "<p>ünïque\r\n\r\nWARC/1.1\r\n\r\n</p>".encode(), 5: b"", 6: b"x" * 300_000, 7: b"<p>same</p>"}
    found = {r.page_id: r for r in warc.resolve_revisits(records).collect()}
    html = {r.page_id: (r.html or "").encode() for r in pages(spark).collect()}
    response = {1: 7, 2: 7, 3: 3, 4: 5, 5: 5, 6: 6, 7: 7}
    assert set(found) == set(response)
    for i, r in found.items():
        assert r.payload_bytes == len(html[i])
        assert r.payload_digest == base64.b32encode(hashlib.sha1(html[i]).digest()).decode()
        assert (r.record_type, r.refers_to) == (("response", None) if response[i] == i else ("revisit", response[i]))
    assert found[1].url == "http://a.example/X:1" and found[2].url is None


def test_archives_are_well_formed(spark, workdir):
    path = os.path.join(workdir, "archives")
    warc.write_archives(pages(spark), path)
    for name in os.listdir(path):
        if name.endswith(".gz") and not name.startswith("."):
            data = gzip.open(os.path.join(path, name)).read()
            while data:
                head, _, rest = data.partition(b"\r\n\r\n")
                assert head.startswith(b"WARC/1.1\r\nWARC-Type: ")
                size = int(re.search(rb"Content-Length: (\d+)$", head)[1])
                assert rest[size : size + 4] == b"\r\n\r\n"
                data = rest[size + 4 :]


def test_archives_of_an_empty_table(spark, workdir):
    path = os.path.join(workdir, "archives")
    warc.write_archives(pages(spark).limit(0), path)
    assert warc.resolve_revisits(warc.read_archives(spark, path)).count() == 0
