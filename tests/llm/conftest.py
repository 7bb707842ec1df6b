"""Fixtures for the corpus tests."""

import os

import pytest
from tokenizers import Tokenizer

from tillhouse.llm.tokens import Vocabulary


@pytest.fixture(autouse=True)
def forget_cached_corpora(spark):
    yield
    spark.catalog.clearCache()


@pytest.fixture(scope="session")
def vocabulary(spark):
    return Vocabulary.load(spark, "byte_bpe_50k.json", end_id=0)


@pytest.fixture(scope="session")
def encode():
    """Return a reference encoder for `vocabulary` that calls the tokenizer on the whole text."""
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
