"""Text cleaning as column expressions.

The classes below reproduce Python's ``str.isspace`` and ``\\w`` in Java
regular expressions, so Spark gives the same result as the ``re`` module:

* WS     whitespace: ``\\s``, the Unicode separators ``\\p{Z}``, and the controls
         U+000B, U+001C..U+001F, U+0085 that Python also counts as space
* PUNCT  anything but a letter, a number, '_' or whitespace

Only HTML character-reference decoding runs in Python (``html.unescape``
implements the full HTML5 table); it is an Arrow-batched UDF that receives
only the texts containing '&', every other row passes NULL through it.
"""

from __future__ import annotations

import html

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

WS = r"\s\p{Z}\x0b\x1c-\x1f\x85"
TAG = r"<[^>]+>"
URL = rf"https?://[^{WS}]+|www\.[^{WS}]+"
SPACES = rf"[{WS}]+"
PUNCT = rf"[^\p{{L}}\p{{N}}_{WS}]"
WORD_SPLIT = r"[^\p{L}\p{N}]+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


@F.pandas_udf(StringType())
def _html_unescape(texts: pd.Series) -> pd.Series:
    return texts.map(lambda s: html.unescape(s) if isinstance(s, str) else None)


def decode_entities(c) -> Column:
    """NULL becomes ''; HTML5 character references are decoded once."""
    c = F.coalesce(_col(c), F.lit(""))
    return F.coalesce(_html_unescape(F.when(F.instr(c, "&") > 0, c)), c)


def strip_tags(c) -> Column:
    """Each tag becomes a space; script and style bodies stay."""
    return F.regexp_replace(_col(c), TAG, " ")


def strip_urls(c) -> Column:
    """Each http(s) or www URL (case-sensitive) becomes a space."""
    return F.regexp_replace(_col(c), URL, " ")


def normalize_spaces(c) -> Column:
    """Collapse whitespace runs to one space and trim."""
    return F.btrim(F.regexp_replace(_col(c), SPACES, " "), F.lit(" "))


def strip_punctuation(c) -> Column:
    """Anything but letters, numbers, '_' and whitespace becomes a space."""
    return F.regexp_replace(_col(c), PUNCT, " ")


def basic_clean(c) -> Column:
    """Entities, tags, URLs, lower case and spaces: the first cleaning steps."""
    return normalize_spaces(F.lower(strip_urls(strip_tags(decode_entities(c)))))


def clean_basic_text(c) -> Column:
    """``basic_clean`` followed by punctuation removal and space normalisation."""
    return normalize_spaces(strip_punctuation(basic_clean(c)))


def tokenize(c) -> Column:
    """Split on whitespace; '' gives []."""
    return F.array_remove(F.split(_col(c), SPACES), "")


def remove_stopwords(tokens, words: list[str]) -> Column:
    """Drop tokens equal to one of ``words`` (case-sensitive); order and repeats kept."""
    tokens = _col(tokens)
    if not words:
        return tokens
    # A long IN list becomes a hash-set lookup (InSet), not a scan per token.
    return F.filter(tokens, lambda t: ~t.isin(list(words)))


def word_tokens(c) -> Column:
    """Lower-cased words split on white space and punctuation, for the token models."""
    return F.array_remove(F.split(F.lower(F.coalesce(_col(c), F.lit(""))), WORD_SPLIT), "")


def fold_accents(c) -> Column:
    """NFKD decomposition, then every code point above U+007F dropped ('ação' -> 'acao').

    Pure-ASCII texts (and NULL) skip the Python step.
    """
    c = _col(c)
    ascii_only = c.rlike(r"^[\x00-\x7f]*\z")
    return F.coalesce(_fold_accents_udf(F.when(~ascii_only, c)), c)


@F.pandas_udf(StringType())
def _fold_accents_udf(texts: pd.Series) -> pd.Series:
    import unicodedata

    def fold(s):
        if not isinstance(s, str):
            return None
        if s.isascii():
            return s
        return unicodedata.normalize("NFKD", s).encode("ascii", "ignore").decode("ascii")

    return texts.map(fold)
