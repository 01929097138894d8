"""Weighted lexicon matching with Aho-Corasick, after normalising homoglyphs and leetspeak."""

import re
import unicodedata
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from moodline.llm.arrays import (
    TokenizedTexts,
    to_list_array,
    sizes_to_offsets,
    concat_ranges,
    split_words,
)

# Map Cyrillic and Greek homoglyphs to Latin letters, and remove invisible characters that split a word.
_HOMOGLYPHS = str.maketrans(
    "авеіјкмнорсѕтухԁ" "αβεικνορτυχ",
    "abeijkmhopcstyxd" "abeikvoptux",
    "\u00ad\u200b\u200c\u200d\u2060\ufeff",
)
# Leetspeak digits and symbols. A symbol is substituted only when directly followed by a letter or digit.
_LEET_SUBSTITUTIONS = str.maketrans("0134578@$!", "oieastbasi")
_LEET_REGEX = re.compile(r"[0134578]|[@$](?=\w)|(?<=\w)!(?=\w)")
# Fast path: most words are lowercase Latin letters with optional trailing punctuation and need no decoding.
_PLAIN_WORD_REGEX = r"^[a-zß-öø-ÿ]*[[:punct:]]*$"

STEM_WILDCARD = "*"


def normalize_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenise each text into lowercase runs of letters, replacing homoglyphs and leetspeak with plain letters."""
    tokens = split_words(texts)
    lowered = pc.utf8_lower(tokens.vocabulary)
    needs_decoding = pc.invert(pc.match_substring_regex(lowered, _PLAIN_WORD_REGEX))
    decoded = pa.array(
        map(_decode_leetspeak, lowered.filter(needs_decoding).to_pylist()), lowered.type
    )
    letters = pc.replace_substring_regex(
        pc.replace_with_mask(lowered, needs_decoding, decoded), r"[^\pL\pM]+", " "
    )
    subtokens = split_words(letters)
    sizes = np.diff(subtokens.offsets)[tokens.codes]
    codes = subtokens.codes[concat_ranges(subtokens.offsets[tokens.codes], sizes)]
    return TokenizedTexts(
        subtokens.vocabulary, codes, sizes_to_offsets(sizes)[tokens.offsets]
    )


def _decode_leetspeak(token: str) -> str:
    token = unicodedata.normalize("NFKC", token).lower().translate(_HOMOGLYPHS)
    if not any(map(str.isalpha, token)):
        return token
    return _LEET_REGEX.sub(lambda match: match[0].translate(_LEET_SUBSTITUTIONS), token)


def _join_words(words: TokenizedTexts) -> list[str]:
    flat_words = words.vocabulary.cast(pa.string()).take(words.codes)
    return pc.binary_join(to_list_array(flat_words, words.offsets), " ").to_pylist()


@dataclass(frozen=True)
class Lexicon:
    """Weighted words and phrases, plus `exceptions`: allowlisted phrases within which matches are ignored.

    Entries match whole words, or word prefixes if they end in `*`. They are normalised the same way as texts.
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = ()

    def weigh(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the total match weight, match count and word count for each text."""
        words = normalize_words(texts)
        hits = [self._hits(f" {text} ") for text in _join_words(words)]
        return (
            np.array([sum(h) for h in hits], float),
            np.array([len(h) for h in hits]),
            np.diff(words.offsets),
        )

    def _hits(self, text: str) -> list[float]:
        """Return the maximum match weight at each start position, ignoring matches inside an exception."""
        if not len(self._automaton):
            return []
        matches = sorted(
            (end - length, -end, weight)
            for end, (length, weight) in self._automaton.iter(text)
        )
        max_weights, exception_end = {}, -1
        for start, negated_end, weight in matches:
            if weight is None:
                exception_end = max(exception_end, -negated_end)
            elif -negated_end > exception_end:
                max_weights[start] = max(weight, max_weights.get(start, weight))
        return list(max_weights.values())

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        entries = [
            *sorted(self.weights.items(), key=lambda entry: entry[1]),
            *((e, None) for e in self.exceptions),
        ]
        normalized = _join_words(
            normalize_words(pa.array([entry for entry, _ in entries], pa.string()))
        )
        automaton = ahocorasick.Automaton()
        for (entry, weight), words in zip(entries, normalized):
            pattern = f" {words}" if entry.endswith(STEM_WILDCARD) else f" {words} "
            # The digit 1 is normalised to "i" but can also mean "l", so add both spellings.
            for spelling in {pattern, pattern.replace("l", "i")} if words else ():
                automaton.add_word(spelling, (len(spelling), weight))
        automaton.make_automaton()
        return automaton
