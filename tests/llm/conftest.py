import pytest
from tokenizers import Tokenizer

from hearthbook.llm.tokenizer import default_vocabulary


@pytest.fixture(scope="session")
def small_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def corpus_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def plain_ids():
    """Return a reference encoder that gets a full text's token IDs directly from the tokenizers library."""
    tokenizer = Tokenizer.from_file(default_vocabulary())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
