"""The word encoder gives the tokenizer's own ids, also while it forgets words."""

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from reelstat.llm.tokens import WordEncoder

# Texts made up for the test: repeated words, odd white space, cases that change length, one very long word.
TEXTS = ["The cat, the CAT.  The\n\ncat's", "a  b\n\nC \t d ", "ΣΑΣ É é İ ß ǅ", "x" * 500 + "Y", "<|endoftext|>", "", " ", "the cat 123 the"]


@pytest.mark.parametrize("file", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@pytest.mark.parametrize("remembered", [1, 3, 1000])
def test_same_ids_as_the_tokenizer(file, remembered):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], file))
    tokenizer.encode_special_tokens = True
    expected = [np.array(e.ids, "<u4").tobytes() for e in tokenizer.encode_batch(TEXTS, add_special_tokens=False)]
    encoder = WordEncoder(tokenizer, remembered)
    assert encoder.encode(TEXTS) == expected
    assert encoder.encode(TEXTS) == expected
