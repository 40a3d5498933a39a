"""Text expressions: word runs for frequency statistics and style features."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stop words dropped before counting word frequencies (88 words, sorted).
WORD_STOP_WORDS = tuple(
    """
    a about all also an and are as at be been but by can cant could did didnt do does dont even for from game get
    got had has have he her his how if im in is it its ive just like me more much my no not of on one only or our
    out play really she so some than that thats the their them there they this to too up very was we well what
    when which who will with wont would you your youre
    """.split()
)

# White space as the feature code splits it: space, tab, line feed, vertical
# tab, form feed and carriage return (not no-break spaces).
WHITESPACE_CLASS = "[ \\t\\n\\x0B\\f\\r]"


# The only non-ASCII characters whose Unicode lower case holds an ASCII letter:
# capital I with dot above (lower case: i, combining dot above) and the Kelvin
# sign (lower case: k).
DOTTED_CAPITAL_I = "\u0130"
KELVIN_SIGN = "\u212a"


def letters_lowered(text: Column) -> Column:
    """``text`` with the same runs of ASCII letters a-z as its full Unicode lower case.

    Every other character lower-cases to something outside a-z, so mapping
    A-Z, the dotted capital I and the Kelvin sign is enough; unlike ``lower``
    it needs no Unicode case tables, whose first use costs seconds per JVM.
    """
    dotted = F.regexp_replace(text, DOTTED_CAPITAL_I, "i\u0307")
    return F.translate(dotted, string.ascii_uppercase + KELVIN_SIGN, string.ascii_lowercase + "k")


def word_runs(text: Column, stop_words=WORD_STOP_WORDS, min_len: int = 3) -> Column:
    """Lower-cased runs of ASCII letters a-z of at least ``min_len``, minus stop words.

    Occurrences are kept (a higher-order ``filter``, not a set difference), so
    repeats stay for frequency counts. A null text gives an empty array. The
    stop-word test is an ``isin``, which the optimizer turns into a hash-set
    lookup (``INSET``) rather than a scan of the list for every word.
    """
    runs = F.regexp_extract_all(letters_lowered(F.coalesce(text, F.lit(""))), F.lit("([a-z]+)"), 1)
    stop = list(stop_words)
    if not stop:
        return F.filter(runs, lambda t: F.length(t) >= min_len)
    return F.filter(runs, lambda t: (F.length(t) >= min_len) & ~t.isin(stop))


def code_point_length(text: Column) -> Column:
    """Number of Unicode code points; a null text has length 0."""
    return F.coalesce(F.length(text), F.lit(0))


def word_count(text: Column) -> Column:
    """Pieces after splitting at every white-space run (edges add empty pieces)."""
    return F.size(F.split(text, WHITESPACE_CLASS + "+", -1))


def uppercase_ratio(text: Column) -> Column:
    """Share of ASCII capitals among the code points; 0 for an empty text."""
    n = F.length(text)
    caps = F.regexp_count(text, F.lit("[A-Z]"))
    return F.when(n == 0, F.lit(0.0)).otherwise(caps / n)


def exclamation_count(text: Column) -> Column:
    """Number of '!' characters."""
    return F.regexp_count(text, F.lit("!")).cast("double")
