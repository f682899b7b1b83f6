"""Small invented documents for the training-data tests."""

import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(__file__))


@pytest.fixture(scope="session")
def documents_of(spark):
    """Makes a documents table from rows (doc_id, text, lang, source), with columns whose names jobs may use themselves."""

    def make(rows):
        plain = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
        return plain.selectExpr("*", "length(text) AS n_chars", "'x' AS size", "'y' AS n", "'z' AS component", "'w' AS target")

    return make
