"""Small made-up documents with the odd cases every corpus operator must take."""

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size long, row string, words string, part int, leaked_text string, gone_id long, mark string, key string"


def frame(spark, rows):
    """``rows`` of (doc_id, text, source), with extra columns whose names the operators also use."""
    return spark.createDataFrame([(i, t, "en", s, None, 7, "x", None, 1, "y", 3, None, "k") for i, t, s in rows], SCHEMA)


WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau upsilon".split()
ODD = [
    (1, None, "a"), (2, "", None), (3, " \t\n\x0b ", "a"), (None, "no id here", None), (5, "same text twice", "b"), (5, "same text twice", "b"),
    (6, "café 中文 \U0001f600   x\x1cy İ ΣΣ it's  we'll\r\n\n  end  ", "b"), (7, " ".join(WORDS * 3000), "c"), (8, "x" * 50_000, None),
]
