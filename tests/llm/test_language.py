"""Tests for language identification on held-out documents, mixed texts and edge cases. All sentences are synthetic."""

import random
import re
from collections import Counter
from itertools import groupby, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from revtrail.llm.arrays import lengths_to_offsets
from revtrail.llm.language import (
    identify_languages,
    filter_by_language_confidence,
    train_language_model,
)
from revtrail.llm.queries import document_languages
from revtrail.llm.scripts import SCRIPT_RANGES, SEGMENT_LETTERS
from revtrail.llm.viterbi import decode_best_spans
from revtrail.llm.words import HASH_MULTIPLIER
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_random_words,
    read_sample_rows,
    with_clashing_columns,
)
from tests.support import to_multiset, get_sample_folder

SENTENCES = {
    "en": "the weather was fine and the children were playing with their dog through the whole day",
    "de": "das Wetter war schön und die Kinder spielten den ganzen Tag über mit ihrem Hund",
    "ru": "погода была хорошая и дети весь день играли со своей собакой",
}

CHINESE = "今天天气很好孩子们和他们的狗玩了一整天直到妈妈叫他们回家吃晚饭"
UNSEEN_LANGUAGE_TEXTS = [
    "Sää oli kaunis ja lapset leikkivät koiransa kanssa koko päivän, kunnes äiti kutsui heidät sisälle syömään.",
    "Pogoda była piękna i dzieci przez cały dzień bawiły się ze swoim psem, dopóki matka ich nie zawołała.",
    "Hava çok güzeldi ve çocuklar bütün gün köpekleriyle oynadılar, sonunda anneleri onları eve çağırdı.",
    " ".join(
        "".join(random.Random(seed).choices("bcdfghjklmnpqrstvwxz", k=3 + seed % 7))
        for seed in range(40)
    ),
]


def training(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(rows, "lang string, text string")
    )


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        training(
            spark, [*SENTENCES.items(), (None, "abc"), ("fr", None), ("xx", "123 !")]
        )
    )


def collect_identified_languages(spark, model, texts):
    return sorted(
        identify_languages(documents(spark, enumerate(texts)), model).collect()
    )


def test_held_out_accuracy(spark):
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_sample_rows("documents", "sf0.01")
    }
    rows = document_languages(spark, get_sample_folder("sf0.01")).collect()
    assert len(rows) == len(true_labels) and all(0 <= row.score <= 1 for row in rows)
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        >= 0.98
    )


def test_mixed_language_text_is_split_into_spans(spark, model):
    parts = [
        ("de", SENTENCES["de"]),
        ("ru", "и"),
        ("en", f"{SENTENCES['en']} und {SENTENCES['en']}"),
    ]
    text = " 42 ".join(part for _, part in parts)
    (row,) = collect_identified_languages(spark, model, [text])
    assert [(span.lang, text[span.start : span.end]) for span in row.spans] == parts
    assert row.lang_pred == "en" and 0.6 < row.score < 0.75


def test_text_without_spaces_is_split_at_script_boundaries(spark):
    model = train_language_model(training(spark, [*SENTENCES.items(), ("zh", CHINESE)]))
    parts = [
        ("zh", f"「{CHINESE * 3}"),
        ("en", "iPhone15，"),
        ("zh", f"{CHINESE * 3}。"),
    ]
    text = "".join(part for _, part in parts)
    (row,) = collect_identified_languages(spark, model, [text])
    assert [(span.lang, text[span.start : span.end]) for span in row.spans] == parts
    assert row.lang_pred == "zh" and row.score > 0.95 and row.familiarity > 0.9


def test_filter_drops_unseen_languages_in_known_script(spark):
    sample_rows = read_sample_rows("documents", "sf0.01")
    model = train_language_model(
        training(spark, [(row["lang"], row["text"]) for row in sample_rows])
    )
    docs_df = documents(
        spark,
        [
            *((row["doc_id"], row["text"]) for row in sample_rows),
            *((-1, text) for text in UNSEEN_LANGUAGE_TEXTS),
        ],
    )
    assert to_multiset(
        filter_by_language_confidence(docs_df, model), "doc_id"
    ) == Counter((row["doc_id"],) for row in sample_rows)
    assert all(
        row.lang_pred in model.languages
        for row in collect_identified_languages(spark, model, UNSEEN_LANGUAGE_TEXTS)
    )


def test_model_supports_hundreds_of_languages(spark):
    words_by_lang = {
        f"l{index}": generate_random_words(index, 40) for index in range(300)
    }
    model = train_language_model(
        training(
            spark, [(lang, " ".join(words)) for lang, words in words_by_lang.items()]
        )
    )
    rows = collect_identified_languages(
        spark, model, [" ".join(words[::-4]) for words in words_by_lang.values()]
    )
    assert [row.lang_pred for row in rows] == list(words_by_lang)


def reference_segments(text):
    """Yield the first letter's offset, script, letter count and n-gram hash buckets for each segment."""

    def get_script(offset):
        return next(
            name
            for name, ranges in SCRIPT_RANGES.items()
            for low, high in ranges
            if low <= ord(text[offset]) <= high
        )

    def hash_ngram(ngram):
        hash_value = 0
        for char in ngram:
            hash_value = (hash_value + ord(char)) * int(HASH_MULTIPLIER) % 2**64
        return hash_value >> 47

    for word in re.finditer(r"[^ \n]+", text):
        for script, offsets in groupby(
            (offset for offset in range(*word.span()) if text[offset].isalpha()),
            get_script,
        ):
            offsets = list(offsets)
            for start in range(0, len(offsets), SEGMENT_LETTERS):
                padded = f" {''.join(text[offset] for offset in offsets[start : start + SEGMENT_LETTERS])} ".lower()
                ngrams = [
                    padded[i : i + n]
                    for n in (1, 2, 3, 4)
                    for i in range(len(padded) - n + 1)
                ]
                yield offsets[start], script, len(padded) - 2, [
                    bucket for bucket in map(hash_ngram, ngrams) if bucket
                ]


def reference_labels(corpus, text):
    """Return the language of each segment using n-gram probabilities and standard Viterbi decoding."""
    segments_by_lang = {
        lang: list(reference_segments(training_text))
        for lang, training_text in corpus.items()
    }
    counts_by_lang = {
        lang: Counter(bucket for *_, buckets in segments for bucket in buckets)
        for lang, segments in segments_by_lang.items()
    }
    scripts_by_lang = {
        lang: {script for _, script, *_ in segments}
        for lang, segments in segments_by_lang.items()
    }

    def compute_log_likelihood(lang, bucket):
        frequencies = {
            candidate: counts[bucket] / counts.total()
            for candidate, counts in counts_by_lang.items()
        }
        return np.log(
            0.99 * frequencies[lang] + 0.01 * np.mean(list(frequencies.values())) or 1
        )

    paths = dict.fromkeys(corpus, (0, []))
    for _, script, _, buckets in reference_segments(text):
        raw_scores = {
            lang: sum(compute_log_likelihood(lang, bucket) for bucket in buckets) / 4
            for lang in corpus
            if script in scripts_by_lang[lang]
        }
        scores = {
            lang: round(16 * max(score - max(raw_scores.values()), -8))
            for lang, score in raw_scores.items()
        }
        best_score, best_path = max(paths.values(), key=lambda path: path[0])
        for lang, (score, path) in paths.items():
            score, path = (
                (score, path)
                if score >= best_score - 16 * 12
                else (best_score - 16 * 12, best_path)
            )
            paths[lang] = score + scores.get(lang, -16 * 33), [*path, lang]
    return max(paths.values(), key=lambda path: path[0])[1]


def test_mixed_language_labels_match_reference(spark):
    corpus = {**SENTENCES, "zh": CHINESE}
    rng = random.Random(0)
    phrases = [
        text[start : start + 45]
        for text in corpus.values()
        for start in range(0, 30, 7)
    ]
    phrases = [
        phrase + separator for phrase in phrases for separator in ("", " ", "! 7\n")
    ]
    texts = ["".join(rng.choices(phrases, k=5)) for _ in range(30)]
    for row in collect_identified_languages(
        spark, train_language_model(training(spark, corpus.items())), texts
    ):
        segments, labels, letter_counts = (
            list(reference_segments(row.text)),
            reference_labels(corpus, row.text),
            Counter(),
        )
        assert [
            span.lang
            for offset, *_ in segments
            for span in row.spans
            if span.start <= offset < span.end
        ] == labels
        for (_, _, length, _), label in zip(segments, labels):
            letter_counts[label] += length
        assert row.lang_pred == max(corpus, key=letter_counts.__getitem__)


def test_long_text_is_not_truncated(spark, model):
    (row,) = collect_identified_languages(
        spark, model, [f"{SENTENCES['en']} " * 3000 + f"{SENTENCES['de']} " * 4000]
    )
    assert (row.lang_pred, len(row.spans)) == ("de", 2)


def test_handles_edge_case_texts(spark, model):
    assert model.languages == ("en", "de", "ru")
    rows = collect_identified_languages(
        spark, model, [*EDGE_CASE_TEXTS, "12 ½ 😀", "世界"]
    )
    assert [row.doc_id for row in rows if row.lang_pred == "und"] == [0, 1, 2, 7]
    assert all(
        (row.score, row.spans) == (0, []) for row in rows if row.lang_pred == "und"
    )
    assert (rows[-1].lang_pred, rows[-1].score) == ("en", 0)


def test_filter_returns_retained_rows_unchanged(spark, model):
    docs_df = documents(
        spark,
        [
            (None, SENTENCES["ru"]),
            (None, SENTENCES["ru"]),
            (1, "世界"),
            (2, None),
            (3, "42"),
        ],
    )
    assert (
        filter_by_language_confidence(docs_df, model).collect()
        == docs_df.where("doc_id IS NULL").collect()
    )


def test_handles_empty_training_set_and_empty_input(spark, model):
    empty_model = train_language_model(training(spark, []))
    assert (
        collect_identified_languages(spark, empty_model, ["word"])[0].lang_pred == "und"
    )
    assert (
        filter_by_language_confidence(
            documents(spark, [(1, "word")]), empty_model
        ).count()
        == 1
    )
    assert collect_identified_languages(spark, model, []) == []


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 200), max_size=4),
    st.integers(0, 400),
    st.integers(0, 2**32),
)
def test_vectorized_viterbi_path_score_matches_reference(lengths, switch_penalty, seed):
    offsets = lengths_to_offsets(lengths)
    scores = np.random.default_rng(seed).integers(-9, 1, (3, offsets[-1]), np.int32)
    spans = decode_best_spans(scores, offsets, switch_penalty)
    labels = np.repeat(spans.labels, spans.ends - spans.starts)
    for start, end in pairwise(offsets):
        best_scores = np.zeros(3)
        for emission_scores in scores.T[start:end]:
            best_scores = (
                np.maximum(best_scores, best_scores.max() - switch_penalty)
                + emission_scores
            )
        path = labels[start:end]
        assert (
            scores[path, np.arange(start, end)].sum()
            - switch_penalty * np.count_nonzero(np.diff(path))
            == best_scores.max()
        )
