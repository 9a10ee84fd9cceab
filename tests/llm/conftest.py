import pytest
from tokenizers import Tokenizer

from spendmart.llm import parcels
from spendmart.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from spendmart.llm.vocabulary import Vocabulary, get_tokenizer_path


class TokenizerPair:
    """A tokenizer file loaded both as a `Vocabulary` and as a reference `tokenizers.Tokenizer`."""

    def __init__(self, path):
        self.vocabulary = Vocabulary(path)
        self.library = Tokenizer.from_file(str(path))

    def expected_ids(self, text: str | None) -> list[int]:
        return self.library.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="session")
def byte_bpe() -> TokenizerPair:
    return TokenizerPair(get_tokenizer_path(BYTE_TOKENIZER))


@pytest.fixture(scope="session")
def word_bpe() -> TokenizerPair:
    return TokenizerPair(get_tokenizer_path(WORD_TOKENIZER))


@pytest.fixture(params=[parcels.FAN_OUT, 2], ids=["direct", "relayed"])
def any_route(request, monkeypatch):
    """Run a test with direct shuffle routing, and again with the multi-hop routing used for large corpora."""
    monkeypatch.setattr(parcels, "FAN_OUT", request.param)
