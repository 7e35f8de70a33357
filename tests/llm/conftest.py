import os
from pathlib import Path

import pytest
from odd_rows import ROWS

# Python workers import the package, so they need its folder on their path.
os.environ["PYTHONPATH"] = os.pathsep.join(
    filter(None, [str(Path(__file__).resolve().parents[2]), os.environ.get("PYTHONPATH")])
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, part int, row long, component long, data string, kept_id long, bad_id long, repeated boolean"


@pytest.fixture(scope="session")
def docs(spark):
    """Odd documents with extra columns named like the operators' own."""
    return _frame(spark, ROWS)


@pytest.fixture(scope="session")
def no_docs(spark):
    return _frame(spark, [])


def _frame(spark, rows):
    return spark.createDataFrame([(i, t, "en", None if i == 5 else "s", None if t is None else len(t), 1, 2, 3, "x", 4, 5, True) for i, t in rows], SCHEMA)


@pytest.fixture(scope="session")
def tokenizers_dir():
    return os.environ["TOKENIZER_DIR"]
