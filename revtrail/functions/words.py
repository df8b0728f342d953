"""Word-level text comparison."""

import re
import unicodedata
from collections import Counter

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

_WORD_PATTERN = re.compile(r"[^ \t\r\n]+")


def word_difference(old: Column, new: Column) -> Column:
    """Compare two strings in full and return a struct of ``same_words``, ``words_added`` and ``words_removed``.

    Text is NFC-normalized, lowercased and split on spaces, tabs and line breaks; null yields no words.
    ``same_words`` is order-sensitive, while the two counts are not. Spark has no built-in Unicode normalization, so
    this runs as a pandas UDF on Arrow batches.
    """

    def tokenize(text: str | None) -> list[str]:
        return (
            _WORD_PATTERN.findall(unicodedata.normalize("NFC", text).lower())
            if isinstance(text, str)
            else []
        )

    def compare_words(
        old_words: list[str], new_words: list[str]
    ) -> tuple[bool, int, int]:
        common_count = (Counter(old_words) & Counter(new_words)).total()
        return (
            old_words == new_words,
            len(new_words) - common_count,
            len(old_words) - common_count,
        )

    @pandas_udf("same_words boolean, words_added bigint, words_removed bigint")
    def compare_texts(old_texts: pd.Series, new_texts: pd.Series) -> pd.DataFrame:
        differences = map(
            compare_words, map(tokenize, old_texts), map(tokenize, new_texts)
        )
        return pd.DataFrame(
            differences, columns=["same_words", "words_added", "words_removed"]
        )

    return compare_texts(old, new)
