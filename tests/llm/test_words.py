"""Tests for word hashing, which processes text in segments of bounded size."""

import numpy as np
import pytest

from hearthlog.llm.words import (
    LETTERS,
    LETTERS_AND_DIGITS,
    NON_WHITESPACE,
    iter_casefolded_segments,
    hash_words,
)
from tests.llm.support import make_words

WORDS = make_words(1, 100_000)


@pytest.mark.parametrize("alphabet", [NON_WHITESPACE, LETTERS, LETTERS_AND_DIGITS])
@pytest.mark.parametrize("blank", ["\n", "\t", "\N{IDEOGRAPHIC SPACE}"])
def test_long_text_is_segmented_on_any_whitespace(alphabet, blank):
    text = blank.join(WORDS)
    assert (
        max(len(codes) for codes, _ in iter_casefolded_segments([text], alphabet))
        < len(text) / 3
    )
    actual, expected = (
        hash_words(["first", body, "", "last"], alphabet)
        for body in (text, " ".join(WORDS))
    )
    assert all(map(np.array_equal, actual, expected))
