"""Made-up documents for the text operators, odd rows included."""

import random

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, node string, size long, spans string, kept string"


def words(rng, n, letters="abcdefghij"):
    return " ".join("".join(rng.choice(letters) for _ in range(rng.randrange(1, 7))) for _ in range(n))


def odd_rows():
    """NULLs in every column, empty texts, ties, repeated rows and ids, a very long text."""
    rng = random.Random(4)
    long_text = words(rng, 40_000)
    rows = [(None, None, None, None), (1, None, "en", "a"), (2, "", "en", "a"), (3, " \n\t ", None, None), (None, words(rng, 90), "en", None),
            (4, long_text, "en", "a"), (5, words(rng, 50), "de", "b"), (5, words(rng, 60), "de", "b"), (7, "short", "en", "b")]
    rows += [(6, "same text " * 30, "en", "a")] * 3 + [(8, "same text " * 30, "fr", "c")]
    return [r + (0, "x", 1, "y", "z") for r in rows]


def odd_documents(spark):
    """The odd rows with extra columns whose names the operators use themselves."""
    return spark.createDataFrame(odd_rows(), COLUMNS)


def no_documents(spark):
    return spark.createDataFrame([], COLUMNS)
