import pytest
from tokenizers import Tokenizer

from tapelens.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from tapelens.llm.tokens import resolve_tokenizer_path


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def byte_tokenizer_path() -> str:
    return resolve_tokenizer_path(BYTE_TOKENIZER)


@pytest.fixture(scope="session")
def word_tokenizer_path() -> str:
    return resolve_tokenizer_path(WORD_TOKENIZER)


@pytest.fixture(scope="session")
def library_ids(byte_tokenizer_path):
    """Return a reference encoder that uses the tokenizers library and appends EOS token id 2."""
    tokenizer = Tokenizer.from_file(byte_tokenizer_path)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
