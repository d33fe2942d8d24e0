"""Shared fixture for the tokenizer files."""

import os
from pathlib import Path

import pytest


@pytest.fixture(params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def tokenizer_path(request):
    return str(Path(os.environ["TOKENIZER_DIR"], request.param))
