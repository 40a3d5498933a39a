import hashlib
import re
from collections import Counter

from pyspark.sql import functions as F
from rows import documents

from revlens.llm import fill_middle

TOKEN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
MADE_UP = ["a <P> b", "  x y\n\n 🎉z  ", "word " * 300_000, *(f"$1 \\ {i} b  c\td " for i in range(60))]


def expected(doc_id, text):
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    draws = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    tokens = TOKEN.findall(text)
    first, last = sorted(draw % (len(tokens) + 1) for draw in draws[:2])
    prefix, middle, suffix = ("".join(part) for part in (tokens[:first], tokens[first:last], tokens[last:]))
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= 50:
        return len(tokens), "plain", text
    if draws[3] % 100 < 80:
        return len(tokens), "spm", f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(tokens), "psm", f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_equals_cutting_by_hand_and_can_be_undone(spark):
    made = fill_middle.rearranged(documents(spark, MADE_UP))
    rows = made.select("row", "n_tokens", "form", "output", fill_middle.restored(F.col("output"), F.col("form")).alias("back")).collect()
    for r in rows:
        text = r.row.text or ""
        assert (r.n_tokens, r.form, r.output) == expected(r.row.doc_id, text)
        assert r.back == text
    assert set(Counter(r.form for r in rows)) == {"plain", "psm", "spm"}


def test_shares_and_empty_table(spark):
    docs = documents(spark, MADE_UP[3:])
    assert {r.form for r in fill_middle.rearranged(docs, percent=0).collect()} == {"plain"}
    forms = fill_middle.rearranged(docs.where("doc_id >= 100"), percent=100, suffix_first=0).collect()
    assert {r.form for r in forms} == {"psm"}
    assert fill_middle.rearranged(docs.where("false")).collect() == []
