import datetime

import pytest

#: Texts made up for the tests: copies, near copies, repeated passages, odd white space.
LINES = [f"line {k} speaks of matter {k * 7} and of nothing else at all" for k in range(12)]
PASSAGE = "\n".join(LINES[:4])
LONG = " ".join(f"word{k % 977}x{k}" for k in range(30_000))


def _near(text: str) -> str:
    return text.replace("word5x5 ", "changed ")


@pytest.fixture(scope="session")
def documents(spark):
    """Small documents with nulls, ties, repeats, one very long text, and clashing extra columns."""
    texts = [
        "Same  text\there",
        "Same text here",
        "same text here",
        None,
        "",
        "\n \t",
        PASSAGE + "\nown ending one",
        "own start two\n" + PASSAGE,
        "\n\n".join(LINES[2:9]),
        "a\na\na\na\na",
        LONG,
        _near(LONG),
        "ÜBER Straße naïve 漢字 idiot",
        "Same text here",
    ]
    rows = [(k, t, "en", None if k % 5 == 4 else f"s{k % 3}", 0, "x", datetime.date(2025, 1, 1)) for k, t in enumerate(texts)]
    rows += [(None, "Same text here", None, None, None, None, None), (None, "no id and no copy", None, "s1", None, None, None)]
    return spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, n_chars long, id string, lines_removed date"
    )


@pytest.fixture(scope="session")
def plain(documents):
    """The documents' ids and texts, for brute-force versions."""
    return [(r.doc_id, r.text) for r in documents.collect()]
