import os
from itertools import count
from pathlib import Path

import pytest

from tests.llm.corpus import DOCUMENT_SCHEMA, write_table


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name the folder of tokenizer files")
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture
def table(spark, tmp_path):
    """Return a factory for multi-partition DataFrames with extra columns whose names conflict."""
    counter = count()

    def create_df(rows, schema=DOCUMENT_SCHEMA):
        return spark.read.parquet(
            write_table(tmp_path / f"table-{next(counter)}", rows, schema)
        )

    return create_df
