import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Made-up documents with nulls in every column, empty and long texts, repeated rows and clashing extra columns."""
    long = " ".join(f"word{i % 97} said{i % 89} again{i}" for i in range(9000))
    rows = [(1, "the cat sat on the mat and looked at the dog", "en", "a", 44), (2, None, None, None, None),
            (3, "", "en", "a", 0), (4, "   \n\t ", "de", "b", 6), (5, long, "en", "a", len(long)),
            (6, "the cat sat on the mat and looked at the dog", "en", "b", 44), (7, "ñandú über 漢字 \x00 !?", "es", "c", 17),
            (8, "der hund und die katze und das haus", "de", "b", 35), (8, "der hund und die katze und das haus", "de", "b", 35),
            (None, "no id here but words", "en", None, 20)]
    extra = ", hash string, row long, copy string, fp string, n string, queue string, lane string, ids string, kept string"
    return spark.createDataFrame([(*r, *["x"] * 1, 7, *["x"] * 7) for r in rows], DOCUMENTS + extra)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], DOCUMENTS)
