import pytest

#: Texts that are made up for the tests: null, empty, blank, repeated, very long, with odd characters.
ODD_TEXTS = [None, "", " \t\n", "one", "one", "two words", "a b c d e f g h " * 3, "Ünï çødé \x1f\x85 \u2028 x",
             "\n\nsame line\nsame line\n", "x" * 70_000, " " * 70_000 + "end", "word, it's " * 20_000]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Documents with nulls in every column, repeated rows and columns whose names operators use themselves."""
    rows = [(k, t, ["en", None, "de"][k % 3], ["s1", "s2", None][k % 3], k, "x", -1, None) for k, t in enumerate(ODD_TEXTS)]
    rows += [rows[5], rows[6], (None, "no id", None, None, None, None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, "
                                       "key string, id long, size int").repartition(3)


@pytest.fixture(scope="session")
def documents(spark, data_root):
    return spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
