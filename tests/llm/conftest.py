"""A small table with odd rows: NULLs, empty and blank texts, repeated rows, ties, and columns named like inner ones."""

import pytest


@pytest.fixture(scope="session")
def odd_docs(spark):
    long_text = " ".join(f"word{i} of a long text" for i in range(5000))
    rows = [
        (1, "one two three four five six seven eight nine ten", "x", 1), (2, "One TWO three four five six seven eight nine ten", "x", 1),
        (3, None, None, None), (4, "", "x", 2), (5, " \t\n ", "y", 2), (6, "short", "y", 3), (6, "short", "y", 3),
        (None, "no id at all", "z", 4), (7, long_text, "z", 5), (8, "ünïcödé 漢字 text \U0001f600 with marks", "z", 6),
    ]
    return spark.createDataFrame(rows, "doc_id long, text string, id string, shard int")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("false")
