from __future__ import annotations

import pytest

from nephra.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from nephra.llm.tables import tokenizer_path


@pytest.fixture(scope="session", params=[WORD_TOKENIZER, BYTE_TOKENIZER])
def tokenizer_file(request):
    return tokenizer_path(request.param)
