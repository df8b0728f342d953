"""Tests for CSV record parsing and word-level diffs. All inputs, including malformed ones, are synthetic."""

import csv
import io
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit
from revtrail.functions.words import word_difference

RECORDS = st.lists(
    st.text(',"\r\n\\ a\N{TEST TUBE}', max_size=6), min_size=1, max_size=5
)


def evaluate_expression(spark, expression, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "place int, text string")
    return [
        row[0] for row in df.orderBy("place").select(expression(col("text"))).collect()
    ]


def test_word_difference_ignores_case_whitespace_and_unicode_form_but_not_punctuation(
    spark,
):
    old_text = lit("Café a a b")
    new_texts = [
        " CAFE\N{COMBINING ACUTE ACCENT}\ta\r\na  b",
        "a b a café",
        "café a b, c",
        None,
        "café a\N{NO-BREAK SPACE}a b",
    ]
    assert [
        tuple(row)
        for row in evaluate_expression(
            spark, lambda text: word_difference(old_text, text), new_texts
        )
    ] == [
        (True, 0, 0),
        (False, 0, 0),
        (False, 2, 2),
        (False, 0, 4),
        (False, 1, 2),
    ]
