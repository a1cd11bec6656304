import pytest

LONG = " ".join(f"part{i % 977} of a very long text," for i in range(30_000))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents: nulls in every column, no words, repeats, a very long text, other libraries' column names."""
    rows = [(1, "Plain words stand here.", "en", "a", 7, "x"), (1, "Plain words stand here.", "en", "a", 7, "x"),
            (2, None, "en", "a", None, None), (3, "", None, None, 0, "y"), (4, " \t\n ", "fr", "b", 1, "z"),
            (5, "12 34 !? ***", "en", "b", 2, "z"), (6, LONG, "en", None, 3, "w"), (None, "No id at all", "de", "c", 4, "v"),
            (7, "é漢字 🙂 don't stop\x1cnow  ", None, "c", 5, "u"), (8, "Plain words stand here.", "en", "c", 6, "t")]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, target int, score string")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("doc_id = -1")
