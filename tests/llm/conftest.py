from __future__ import annotations

import pytest

from tests.llm import corpus
from tillroll.llm.storage import read_table


@pytest.fixture(scope="session")
def corpus_folder(spark, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("corpus")
    spark.createDataFrame(corpus.rows(), corpus.SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], corpus.SCHEMA).write.parquet(f"{folder}/nothing.parquet")
    return str(folder)


@pytest.fixture(scope="session")
def docs(spark, corpus_folder):
    return read_table(spark, corpus_folder, "documents")


@pytest.fixture(scope="session")
def nothing(spark, corpus_folder):
    return read_table(spark, corpus_folder, "nothing")
