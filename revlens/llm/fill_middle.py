"""Rearrange texts for training models that fill in a missing middle.

A text is cut into tokens, each a word with the white space before it. Two
random cuts split the tokens into prefix, middle and suffix, and the middle
moves to the end, behind marks that name the parts. One regular expression does
the cutting: it counts as many tokens as each part has. Its groups are
possessive, so that it matches in one pass and without recursion, however long
the text. Everything runs on Spark's own functions, and no row moves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.llm.common import whole_text

TOKEN = r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+"
#: Any of the marks before prefix, suffix and middle.
MARK = "<[PSM]>"
#: Of 100 texts, how many are rearranged, and how many of those begin with the suffix.
REARRANGED_PERCENT, SUFFIX_FIRST_PERCENT = 50, 80
SEED = 42

#: Order of the parts by form; prefix, middle and suffix are the groups 1 to 3.
FORMS = {"psm": "<P>$1<S>$3<M>$2", "spm": "<S>$3<P>$1<M>$2"}


def _draws(doc_id: Column, seed: int) -> list[Column]:
    """Four random numbers below 2^32 that depend on the id and the seed alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)]


def rearranged(
    docs: DataFrame, percent: int = REARRANGED_PERCENT, suffix_first: int = SUFFIX_FIRST_PERCENT, seed: int = SEED
) -> DataFrame:
    """``docs`` as the struct ``row``, with ``n_tokens``, ``form`` and ``output``.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix,
    middle) or ``plain``, whose output is the text as it is. Empty and null
    texts stay plain, and so do texts that hold a mark themselves. Equal ids
    are cut after the same random numbers; a null id counts as an empty one.
    """
    text = F.col("text")
    rows = docs.select(F.struct("*").alias("row")).select("row", whole_text("row.text").alias("text"))
    rows = rows.select("row", "text", F.regexp_count(text, F.lit(TOKEN)).cast("long").alias("n_tokens"), F.array(*_draws(F.col("row.doc_id"), seed)).alias("draws"))
    draw = lambda k: F.col("draws")[k]
    cuts = [draw(k) % (F.col("n_tokens") + 1) for k in (0, 1)]
    plain = (text == "") | text.rlike(MARK) | (draw(2) % 100 >= percent)
    form = F.when(plain, "plain").when(draw(3) % 100 < suffix_first, "spm").otherwise("psm")
    rows = rows.select("row", "text", "n_tokens", form.alias("form"), F.least(*cuts).alias("first"), F.greatest(*cuts).alias("last"))
    part = lambda count: F.concat(F.lit(f"((?:{TOKEN}){{"), count.cast("string"), F.lit("}+)"))
    pattern = F.concat(F.lit(r"(?s)\A"), part(F.col("first")), part(F.col("last") - F.col("first")), F.lit(r"(.*)\z"))
    output = F.when(F.col("form") == "plain", text)
    for name, order in FORMS.items():
        output = output.when(F.col("form") == name, F.regexp_replace(text, pattern, F.lit(order)))
    return rows.select("row", "n_tokens", "form", output.alias("output"))


def parts(output: Column, form: Column) -> Column:
    """Prefix, middle and suffix of a rearranged text as a struct; null for a plain one."""
    found = F.split(output, MARK)
    part = lambda psm, spm: F.when(form == "psm", found[psm]).otherwise(found[spm])
    return F.when(form != "plain", F.struct(part(1, 2).alias("prefix"), found[3].alias("middle"), part(2, 1).alias("suffix")))


def restored(output: Column, form: Column) -> Column:
    """The original text of any ``output``."""
    found = parts(output, form)
    return F.when(form == "plain", output).otherwise(F.concat(found.prefix, found.middle, found.suffix))
