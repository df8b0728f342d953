"""Language identification for texts that may mix languages.

Words are first split into single-script segments (see ``scripts``). Each word's script determines its candidate
languages, which are scored by character n-grams. Viterbi decoding then labels the words, with a penalty for each
language switch, which divides the text into single-language spans.

These scores only compare the trained languages with each other, so an unseen language such as Polish could be labelled
Spanish with high confidence. To detect this, each word's likelihood is also compared with that of the training data.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, sort_array, struct, when

from revtrail.llm.arrays import Ragged, row_sums
from revtrail.llm.execution import (
    BATCH_BYTES,
    Columns,
    map_batches,
    with_computed_columns,
)
from revtrail.llm.scripts import SCRIPTS, Segments
from revtrail.llm.viterbi import Spans, decode_best_spans
from revtrail.llm.words import hash_char_ngrams

UNDETERMINED = "und"

# A language is a candidate for a script if at least this share of its words is written in it.
MIN_SCRIPT_SHARE = 0.01

NGRAM_ORDERS = (1, 2, 3, 4)
NGRAM_HASH_BITS = 17
NGRAM_BUCKETS = 2**NGRAM_HASH_BITS
# Interpolation weight of the background n-gram distribution (the mean over all languages).
SMOOTHING = 0.01

# Scores are in nats. One word's evidence against a language is capped at MAX_WORD_EVIDENCE, unless its script rules
# the language out. Scores are quantized to multiples of SCORE_STEP so that the Viterbi sums are exact.
SWITCH_PENALTY = 12.0
MAX_WORD_EVIDENCE = 8.0
SCORE_STEP = 1 / 16

# A word is familiar if its mean n-gram log probability is at most this many standard deviations below the training
# mean. Probabilities are floored at MIN_PROBABILITY, so the test does not get stricter as the corpus grows.
FAMILIAR_DEVIATIONS = 0.5
MIN_PROBABILITY = 1e-6
# Pseudocount of familiar words added to every text, because short texts provide too little evidence.
PRESUMED_FAMILIAR = 3

# Task memory scales with words times languages, so the batch size is reduced above this many languages.
LANGUAGES_PER_FULL_BATCH = 2

RESULT_SCHEMA = "lang_pred string, score double, familiarity double, spans array<struct<start: long, end: long, lang: string>>"

# The n-gram hash slots of a batch of words (one row per n-gram order), and each word's offset into those rows.
NGrams = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Profile:
    """Sparse n-gram profile of one language. Only n-grams seen in training are stored.

    Attributes:
        uses_script: Whether the language is written in each script.
        slots: Hash slots of the observed n-grams.
        gains: Log likelihood ratio of each n-gram, relative to a language that lacks it.
        likelihoods: Log probability of each n-gram.
        unseen_likelihood: Log probability of an unseen n-gram.
        familiar_likelihood: Minimum mean n-gram log probability for a word to count as familiar.
    """

    uses_script: np.ndarray
    slots: np.ndarray
    gains: np.ndarray
    likelihoods: np.ndarray
    unseen_likelihood: float
    familiar_likelihood: float

    @classmethod
    def of(
        cls,
        script_counts: np.ndarray,
        slots: np.ndarray,
        counts: np.ndarray,
        background: np.ndarray,
    ) -> "Profile":
        """Build a profile from a language's counts and each slot's mean frequency across all languages."""
        frequencies = counts / counts.sum()

        def log_probability(count: np.ndarray | int) -> np.ndarray:
            return np.log(np.maximum((count + 0.5) / counts.sum(), MIN_PROBABILITY))

        # Use leave-one-out counts to estimate the likelihood of unseen text.
        held_out = log_probability(counts - 1)
        held_out_mean = frequencies @ held_out
        return cls(
            script_counts >= MIN_SCRIPT_SHARE * script_counts.sum(),
            slots,
            np.log1p(
                (1 - SMOOTHING) * frequencies / (SMOOTHING * background[slots])
            ).astype(np.float32),
            log_probability(counts).astype(np.float32),
            log_probability(0),
            held_out_mean
            - FAMILIAR_DEVIATIONS
            * np.sqrt(frequencies @ (held_out - held_out_mean) ** 2),
        )

    def score(self, ngrams: NGrams) -> np.ndarray:
        """Return each word's log likelihood, up to an additive term shared by all languages."""
        return self._sums(ngrams, self.gains, 0) / len(NGRAM_ORDERS)

    def is_familiar(self, ngrams: NGrams) -> np.ndarray:
        """Return whether each word's mean n-gram log probability meets the familiarity threshold."""
        threshold = self.familiar_likelihood
        return (
            self._sums(
                ngrams, self.likelihoods - threshold, self.unseen_likelihood - threshold
            )
            >= 0
        )

    def _sums(
        self, ngrams: NGrams, values: np.ndarray, unseen_value: float
    ) -> np.ndarray:
        lookup = np.full(NGRAM_BUCKETS, unseen_value, np.float32)
        lookup[self.slots], lookup[0] = values, 0
        return row_sums(lookup.take(ngrams[0]).sum(axis=0), ngrams[1])


@dataclass(frozen=True)
class LanguageModel:
    """The trained ``languages``, in descending order of word count, and their ``profiles``."""

    languages: tuple[str, ...]
    profiles: tuple[Profile, ...]

    def score_words(
        self, ngrams: NGrams, scripts: np.ndarray, script_penalty: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's score per language, relative to its best, and whether any language uses its script."""
        candidates = np.stack(
            [profile.uses_script[scripts] for profile in self.profiles]
        )
        scores = np.zeros(candidates.shape, np.float32)
        for language in np.flatnonzero(candidates.any(axis=1)):
            scores[language] = (
                self.profiles[language].score(ngrams) * candidates[language]
            )
        relative = np.where(
            candidates,
            np.maximum(scores - scores.max(axis=0), -MAX_WORD_EVIDENCE),
            -script_penalty,
        )
        is_known = candidates.any(axis=0)
        return np.rint(relative * is_known / SCORE_STEP).astype(np.int32), is_known


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Train a model from the script and character n-gram counts of every ``text`` that has a ``lang``.

    Any number of languages is supported, and each adds at most 1.5 MB to the model regardless of corpus size. Rows in
    which either column is null are ignored, duplicate rows count each time, and languages with no letters are
    skipped. Empty input produces a model with no languages.
    """
    partials = map_batches(
        docs.select("lang", "text").dropna(),
        _count_features,
        "lang string, slot int, count long",
    )
    totals = partials.groupBy("lang", "slot").agg(F.sum("count").alias("count"))
    word_count = F.sum(when(col("slot") >= NGRAM_BUCKETS, col("count"))).alias("words")
    slot_counts = sort_array(collect_list(struct("slot", "count"))).alias("by_slot")
    stats = totals.groupBy("lang").agg(word_count, slot_counts).toArrow()
    stats = stats.sort_by([("words", "descending"), ("lang", "ascending")])

    features, background = [], np.zeros(NGRAM_BUCKETS)
    for lang_counts in stats["by_slot"]:
        slots, counts = (
            lang_counts.values.field(name).to_numpy() for name in ("slot", "count")
        )
        is_ngram = slots < NGRAM_BUCKETS
        script_counts = np.bincount(
            slots[~is_ngram] - NGRAM_BUCKETS, counts[~is_ngram], SCRIPTS
        )
        background[slots[is_ngram]] += (
            counts[is_ngram] / counts[is_ngram].sum() / len(stats)
        )
        features.append((script_counts, slots[is_ngram], counts[is_ngram]))
    return LanguageModel(
        tuple(stats["lang"].to_pylist()),
        tuple(Profile.of(*args, background) for args in features),
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = SWITCH_PENALTY
) -> DataFrame:
    """Add or replace ``lang_pred``, ``score``, ``familiarity`` and ``spans``, based on each row's full ``text``.

    Each span gives the ``lang`` of the code points from ``start`` up to ``end``. The prediction is the language whose
    spans contain the most letters, with ties broken by training word count. The score is its share of the letters
    times its probability, among the trained languages, within its spans; letters in a script that no language uses
    lower it. Familiarity is the share of words that are typical of their span's language. It is near 1 for trained
    languages, mixed or not, and low for others.

    A text that is null or has no letters is ``und`` with both metrics 0 and no spans, as is every text if the model
    has no languages. All rows and their other columns are preserved, so empty input stays empty.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    batch_bytes = (
        BATCH_BYTES
        * LANGUAGES_PER_FULL_BATCH
        // max(len(model.languages), LANGUAGES_PER_FULL_BATCH)
    )

    def identify_batch(texts: pa.Array) -> Columns:
        return _identify(broadcast_model.value, switch_penalty, texts)

    return with_computed_columns(
        docs, identify_batch, RESULT_SCHEMA, "text", batch_bytes=batch_bytes
    )


def filter_by_language_confidence(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.25,
    min_familiarity: float = 0.4,
) -> DataFrame:
    """Return the rows, unchanged, whose text is in trained languages and meets ``min_score`` and ``min_familiarity``.

    The defaults keep texts that mix a few trained languages, and a closely related language may also pass. A model
    with no languages keeps every row.
    """
    if not model.languages:
        return docs
    predictions = identify_languages(
        docs.select(struct("*").alias("row"), "text"), model
    )
    is_confident = (col("score") >= min_score) & (col("familiarity") >= min_familiarity)
    return predictions.where((col("lang_pred") != UNDETERMINED) & is_confident).select(
        "row.*"
    )


def _count_features(languages: pa.Array, texts: pa.Array) -> Columns:
    """Count a batch's n-grams by language and hash slot. Script counts use the slots from ``NGRAM_BUCKETS`` onward."""
    lang_names, results = languages.unique(), []
    for lang_index, lang_name in enumerate(lang_names):
        segments = Segments.of(texts.filter(pc.equal(languages, lang_name)))
        segment_counts = np.bincount(
            segments.by_word.values, minlength=len(segments.letters)
        )
        slots, offsets = hash_char_ngrams(
            segments.letters, NGRAM_ORDERS, NGRAM_HASH_BITS
        )
        weights = np.tile(
            np.repeat(segment_counts, np.diff(offsets)), len(NGRAM_ORDERS)
        )
        ngram_counts = np.bincount(slots.ravel(), weights, NGRAM_BUCKETS)
        counts = np.append(
            ngram_counts, np.bincount(segments.scripts, segment_counts, SCRIPTS)
        )
        used_slots = np.flatnonzero(counts[1:]) + 1
        results.append(
            [
                np.full(len(used_slots), lang_index),
                used_slots,
                counts[used_slots].astype(np.int64),
            ]
        )
    lang_indices, slots, counts = np.concatenate(results, axis=1)
    return {"lang": lang_names.take(lang_indices), "slot": slots, "count": counts}


def _identify(model: LanguageModel, switch_penalty: float, texts: pa.Array) -> Columns:
    if not model.languages:
        defaults = {
            "lang_pred": UNDETERMINED,
            "score": 0.0,
            "familiarity": 0.0,
            "spans": [],
        }
        return {name: [value] * len(texts) for name, value in defaults.items()}
    segments = Segments.of(texts)
    letters = segments.letters
    indices = segments.by_text
    ngrams = hash_char_ngrams(letters, NGRAM_ORDERS, NGRAM_HASH_BITS)
    # Switching away from a language and back must cost less than assigning it a word in a script it does not use.
    script_penalty = 2 * switch_penalty + MAX_WORD_EVIDENCE + 1
    word_scores, is_known = model.score_words(ngrams, segments.scripts, script_penalty)
    scores = word_scores.take(indices.values, axis=1)
    spans = decode_best_spans(
        scores, indices.offsets, round(switch_penalty / SCORE_STEP)
    )

    bounds = np.append(spans.starts, len(indices.values))
    labels = Ragged(spans.labels, np.searchsorted(spans.starts, indices.offsets))
    span_letters = row_sums((letters.lengths * is_known)[indices.values], bounds)
    lang_letters = row_sums(
        span_letters * (spans.labels == np.arange(len(scores))[:, None]), labels.offsets
    )
    preds = lang_letters.argmax(axis=0)
    total_letters = row_sums(letters.lengths[indices.values], indices.offsets)
    evidence = SCORE_STEP * row_sums(
        row_sums(scores, bounds) * (spans.labels == preds[labels.owners]),
        labels.offsets,
    )
    odds = np.exp(evidence - evidence.max(axis=0))
    probability = odds[preds, np.arange(len(texts))] / odds.sum(axis=0)

    familiar = row_sums(
        _are_familiar(model, ngrams, indices.values, spans) & is_known[indices.values],
        indices.offsets,
    )
    lang_names = pa.array([*model.languages, UNDETERMINED])
    fields = [
        segments.locate(spans.starts)[0],
        segments.locate(spans.ends - 1)[1],
        lang_names.take(spans.labels),
    ]
    span_structs = pa.StructArray.from_arrays(fields, ["start", "end", "lang"])
    return {
        "lang_pred": lang_names.take(
            np.where(total_letters > 0, preds, len(model.languages))
        ),
        "score": probability * lang_letters.max(axis=0) / np.maximum(total_letters, 1),
        "familiarity": (familiar + PRESUMED_FAMILIAR)
        / (indices.lengths + PRESUMED_FAMILIAR)
        * (total_letters > 0),
        "spans": pa.ListArray.from_arrays(
            labels.offsets.astype(np.int32), span_structs
        ),
    }


def _are_familiar(
    model: LanguageModel, ngrams: NGrams, word_indices: np.ndarray, spans: Spans
) -> np.ndarray:
    """Return whether each word, given as an index into ``ngrams``, is familiar in the language of its span."""
    used_languages, span_rows = np.unique(spans.labels, return_inverse=True)
    lookup = np.zeros((len(used_languages), len(ngrams[1]) - 1), bool)
    for row, language in zip(lookup, used_languages):
        row[:] = model.profiles[language].is_familiar(ngrams)
    return lookup[np.repeat(span_rows, spans.ends - spans.starts), word_indices]
