"""Text cleaning and tokenization for tags and comments."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, lower, regexp_extract_all, transform

WHITESPACE = " \t\r\n"


def strip(text: Column) -> Column:
    """Remove spaces, tabs and line breaks from both ends; plain ``trim`` removes spaces only."""
    return btrim(text, lit(WHITESPACE))


def extract_words(text: Column) -> Column:
    """Extract lowercased words (maximal runs of Unicode letters) in their original order."""
    return transform(regexp_extract_all(text, lit(r"\p{L}+"), 0), lower)


def tokenize(text: Column) -> Column:
    """Split text into lowercase words. Each emoji or character of an unspaced script is a separate token."""
    unspaced_scripts = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}"
    # Unicode script lookups are slow, so check for ASCII first.
    word_pattern = rf"[a-z[\P{{ASCII}}&&[\p{{L}}\p{{M}}]&&[^{unspaced_scripts}]]]+"
    single_char_pattern = rf"[\P{{ASCII}}&&[{unspaced_scripts}\p{{So}}]]"
    return regexp_extract_all(
        lower(text), lit(f"{word_pattern}|{single_char_pattern}"), 0
    )
