"""One local session for the corpus operators, and rows that exercise their edges."""

import os

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[4]")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    return session


@pytest.fixture(scope="session")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


# Made up for the tests: empty, blank and unusual texts, odd white space, ties and a long text.
ODD_TEXTS = [
    None, "", " ", "\n\n", "a", "a a a a a a a a", "  two  spaces   three\t tab \n next \n\n last ", "<|endoftext|> a<|endoftext|>b",
    "I'm 12 34,5 !!  ???", "Éèñ ciónß 漢字かな \x1f \x85 \xa0 x", "aaaaaaaaaaaaaaaaaaaaaaaa", "x" * 3000 + " tail", "same text here", "same text here", "word " * 20000,
]


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Documents with nulls, repeated rows and ids, and columns named like the operators' own."""
    rows = [(i, t, "x", i) for i, t in enumerate(ODD_TEXTS)] + [(3, "\n\n", "x", 3), (None, "no id", None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, rank string, pos long")
