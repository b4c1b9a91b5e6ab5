"""Python-side term vote, used where a model is called with batches of prompts.

It holds only the lexicon and the standard library, so it ships to
executors by value without dragging any session object along.
"""

from __future__ import annotations

import sys
import unicodedata

import regex
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

WORD_PATTERN = r"[\p{L}\p{N}]+"
NO_VOTES = "other"


def vote(lexicon: dict[str, list[str]], text: str | None) -> str | None:
    """Most-voted label of ``text`` (ties by label, ``other`` without votes, null for null)."""
    if text is None:
        return None
    counts: dict[str, int] = {}
    for tok in regex.findall(WORD_PATTERN, unicodedata.normalize("NFKC", text).lower()):
        for label in lexicon.get(tok, ()):
            counts[label] = counts.get(label, 0) + 1
    if not counts:
        return NO_VOTES
    return min(counts.items(), key=lambda kv: (-kv[1], kv[0]))[0]


class LexiconCompleter:
    """A completion-style model: prompts in, one label token with a leading space per prompt out."""

    def __init__(self, lexicon: dict[str, list[str]]):
        self.lexicon = lexicon

    def __call__(self, prompts: list[str]) -> list[str]:
        return [" " + vote(self.lexicon, p) for p in prompts]
