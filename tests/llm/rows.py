"""Small invented documents that the corpus tests share, odd rows included."""

import random

#: Columns beyond doc_id and text bear names that operators might use themselves.
SCHEMA = "doc_id long, text string, row string, words int, salt int, best int, lang string"


def sentences(seed: int, count: int, words: int = 12) -> str:
    pick = random.Random(seed)
    syllables = ["the", "an", "or", "qu", "éa", "ing", "to", "re", "ß", "st"]
    word = lambda: "".join(pick.choice(syllables) for _ in range(pick.randint(1, 4)))
    return "\n".join(" ".join(word() for _ in range(words)).capitalize() + "." for _ in range(count))


def documents(spark, extra=()):
    """Null, empty, blank, short, very long, repeated and tied rows, and ``extra`` texts from id 100 on."""
    texts = [
        (1, None),
        (2, ""),
        (3, " \t\n\x0b "),
        (4, "One."),
        (5, sentences(1, 6)),
        (6, sentences(1, 6)),
        (6, sentences(1, 6)),  # the same row again
        (7, sentences(2, 400)),
        (8, "ab" * 30_000),
        (9, "日本語 🎉🎉 <|endoftext|> it's  x\r\n\r\n\x00 y"),
        (10, "spam " * 50),
        (11, "# | # | #\nline\nline\n\nline"),
        (None, "a row without an id, with enough words to look like text to any rule"),
        (None, None),
        *((100 + i, text) for i, text in enumerate(extra)),
    ]
    return spark.createDataFrame([(i, t, "r", 0, 0, 0, None) for i, t in texts], SCHEMA)


def pairs(frame):
    return [(r.doc_id, r.text) for r in frame.select("doc_id", "text").collect()]
