"""Texts as the lexicon of toxic words sees them."""

import pytest

from dimforge.llm.toxicity import fold


@pytest.mark.parametrize("text, folded", [
    ("B4D w\u043erd!", "bad word "), ("Stra\u00dfe \u0141\u00f3d\u017a", "stra\u00dfe \u0142odz"), ("\u0645\u0631\u062d\u0628\u0627, \u0645\u0631\u062d", "\u0645\u0631\u062d\u0628\u0627  \u0645\u0631\u062d"),
    ("\u0416\u0443\u043a", "\u0436yk"), ("\u0939\u093f\u0928\u094d\u0926\u0940", "\u0939\u093f\u0928\u094d\u0926\u0940"), ("a\n\U0001f600b", "a  b"), (None, ""), ("", ""),
])
def test_look_alikes_become_latin_and_other_letters_stay(text, folded):
    assert fold(text) == f" {folded} "
