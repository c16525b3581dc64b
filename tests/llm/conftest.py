import os

import pytest
from tokenizers import Tokenizer

from dockcast.llm.queries import TOKENIZER_FILE
from dockcast.llm.tokenizer import TokenEncoder


@pytest.fixture(scope="session")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


@pytest.fixture(scope="session")
def encoder(spark, tokenizer_file):
    return TokenEncoder(spark, tokenizer_file, end_id=2)


@pytest.fixture(scope="session")
def plain_ids(tokenizer_file):
    """Return a reference encoder that runs ``tokenizers`` on whole texts and appends an EOS token ID to each."""
    tokenizer = Tokenizer.from_file(tokenizer_file)

    def encode(texts, end_id=2):
        encodings = tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
        return [[*encoding.ids, end_id] for encoding in encodings]

    return encode
