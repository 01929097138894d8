"""Unicode-aware column functions for words, hashtags and whitespace in post text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from moodline.functions import ColumnOrName, as_column

# A word is a maximal run of letters, decimal digits and underscores.
_WORD_CHARACTERS = r"\p{L}\p{Nd}_"
WORD_REGEX = f"[{_WORD_CHARACTERS}]+"

# Every character with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip_space(text: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode whitespace. Spark's `trim` only removes ASCII spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def words(text: ColumnOrName) -> Column:
    """Tokenize text into lowercase words, preserving order.

    Tokenization comes first because lowercasing can introduce combining marks, which are not letters.
    """
    return F.transform(
        F.regexp_extract_all(text, F.lit(WORD_REGEX), 0), lambda word: F.lower(word)
    )


def phrase(text: ColumnOrName) -> Column:
    """Normalize text to lowercase words separated by single spaces."""
    return F.lower(F.array_join(F.regexp_extract_all(text, F.lit(WORD_REGEX), 0), " "))


def opening(text: ColumnOrName, num_words: int) -> Column:
    """Return the first `num_words` words as a normalized phrase, or an empty string if there are fewer."""
    prefix_pattern = (
        rf"^(?:[^{_WORD_CHARACTERS}]*+[{_WORD_CHARACTERS}]++){{{num_words}}}"
    )
    return phrase(F.regexp_extract(text, prefix_pattern, 0))


def hashtags(text: ColumnOrName) -> Column:
    """Extract distinct lowercase hashtags, without the leading "#"."""
    tags = F.regexp_extract_all(text, F.lit(f"#({WORD_REGEX})"), 1)
    return F.array_distinct(F.transform(tags, lambda tag: F.lower(tag)))


def fingerprint(text: ColumnOrName) -> Column:
    """Return the SHA-256 of text or bytes, a compact shuffle key for equality checks. Nulls are preserved."""
    return F.unhex(F.sha2(as_column(text), 256))
