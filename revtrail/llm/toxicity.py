"""Toxicity scores from a bidirectional gated recurrent network with attention pooling.

Each word embedding is concatenated with the pooled embeddings of the word's character n-grams, so unseen spellings of
an insult are still detected. Texts are scored in overlapping windows. The score increases with the maximum window logit
and the number of toxic windows. Clean text does not dilute it, so one abusive sentence is detected at any text length.

Labels apply to documents, not windows. Training therefore alternates between selecting each document's highest-scoring
window and fitting the network to those windows, plus random windows from clean documents.
"""

import pickle
from copy import deepcopy
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, octet_length, struct, xxhash64

from revtrail.llm.arrays import Ragged, concat_ranges, row_sums
from revtrail.llm.execution import (
    BATCH_BYTES,
    Columns,
    map_groups,
    with_computed_columns,
)
from revtrail.llm.recurrent import Adam, ForwardPass, Weights, initial_weights, sigmoid
from revtrail.llm.words import Words, hash_char_ngrams, to_code_points, hash_strings
from revtrail.operators.combine import union_by_name

WINDOW_WORDS = 32
STRIDE_WORDS = 24
WINDOWS_PER_BATCH = 256

NGRAM_ORDERS = (4, 6)
NGRAM_HASH_BITS = 20
EMBEDDING_SIZE = 8
HIDDEN_SIZE = 12
ATTENTION_SIZE = 8

# Minimum document frequency for a word or n-gram to get its own embedding.
MIN_TEXTS = 3
# Standard errors by which a feature's toxic rate must exceed the base rate to get a non-zero initial embedding.
EVIDENCE_MARGIN = 3.0
# Probability that a clean window is labelled toxic. Without this term the network memorises mislabelled windows.
LABEL_NOISE_RATE = 0.05
# Repeat a word in every Nth training window. Otherwise a long run of a harmless word would be scored as toxic.
REPEAT_AUGMENTATION_INTERVAL = 8
# Stop restarting once the training error rate is at or below this threshold.
ACCEPTABLE_ERROR_RATE = 0.002
CALIBRATION_STEPS = 1_000

_PADDING = -1


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. Training runs in a single task, on a bounded sample of untruncated labelled texts.

    Attributes:
        max_texts_per_label: Maximum number of distinct texts per label, sampled by hash.
        max_bytes_per_label: Byte budget per label. Texts that exceed the remaining budget are skipped.
        attempts: Maximum number of training runs. With few labels a run can converge on the wrong windows, so training
            restarts from fresh weights until the training error is near zero, and the best model is kept.
        passes: Number of passes, each of which reselects the highest-scoring windows.
        steps_per_pass: Gradient steps per pass.
        batch_windows: Windows per step, split equally between positives, hard negatives and random negatives.
        rate: Learning rate of the network.
        embedding_rate: Learning rate of the embeddings. They use plain SGD, so embeddings of rare words change little.
        seed: Random seed for weight initialisation and batch sampling.
    """

    max_texts_per_label: int = 4_000
    max_bytes_per_label: int = 6_000_000
    attempts: int = 4
    passes: int = 2
    steps_per_pass: int = 200
    batch_windows: int = 96
    rate: float = 0.01
    embedding_rate: float = 0.1
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """A trained toxicity classifier. Column 0 of both embedding tables is a zero vector for out-of-vocabulary features.

    Attributes:
        known_words: Sorted hashes of the words that have an embedding, preceded by 0 for out-of-vocabulary words.
        gram_columns: The ``gram_table`` column of each n-gram hash bucket.
        word_table: Word embeddings, one per column.
        gram_table: N-gram embeddings, one per column.
        weights: Network weights.
        calibration: Logistic regression coefficients that map a text's aggregated window features to its logit.
    """

    known_words: np.ndarray
    gram_columns: np.ndarray
    word_table: np.ndarray
    gram_table: np.ndarray
    weights: Weights
    calibration: np.ndarray

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic, or 0 if it has no words."""
        vocabulary, indices = _read(texts)
        windows = _build_sliding_windows(indices)
        logits = self.window_logits(
            self.embed(*self.look_up(vocabulary)), windows.values
        )
        scores = np.zeros(len(texts))
        scores[windows.lengths > 0] = sigmoid(
            _build_calibration_features(logits, windows) @ self.calibration
        )
        return scores

    def look_up(self, vocabulary: pa.Array) -> tuple[np.ndarray, Ragged]:
        """Return each word's column in ``word_table`` and the columns of its n-grams in ``gram_table``."""
        hashes = hash_strings(vocabulary)
        word_ids = np.searchsorted(self.known_words, hashes, "right") - 1
        buckets = _get_ngram_buckets(vocabulary)
        return word_ids * (self.known_words[word_ids] == hashes), Ragged(
            self.gram_columns[buckets.values], buckets.offsets
        )

    def embed(self, word_ids: np.ndarray, ngram_ids: Ragged) -> np.ndarray:
        """Return the input embeddings, with one column per word and a trailing zero column for padding."""
        embeddings = np.zeros((2 * EMBEDDING_SIZE, len(word_ids) + 1), np.float32)
        weights = _compute_ngram_weights(ngram_ids)
        embeddings[:EMBEDDING_SIZE, :-1] = self.word_table[:, word_ids]
        for pooled_row, table_row in zip(embeddings[EMBEDDING_SIZE:], self.gram_table):
            pooled_row[:-1] = (
                row_sums(table_row[ngram_ids.values], ngram_ids.offsets) * weights
            )
        return embeddings

    def window_logits(self, embeddings: np.ndarray, windows: np.ndarray) -> np.ndarray:
        """Return the toxicity logit of each window, given as a row of column indices into ``embeddings``."""
        batches = np.split(
            windows, range(WINDOWS_PER_BATCH, len(windows), WINDOWS_PER_BATCH)
        )
        return np.concatenate(
            [self.forward(embeddings, batch).logits for batch in batches]
        )

    def forward(self, embeddings: np.ndarray, windows: np.ndarray) -> ForwardPass:
        """Run a forward pass over one batch of windows."""
        return ForwardPass(
            self.weights,
            embeddings.take(windows.T, axis=1).swapaxes(0, 1),
            windows.T != _PADDING,
        )


def train_toxicity(
    docs_df: DataFrame, labels_df: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model on the ``text`` of the documents whose ``doc_id`` has a ``toxic`` label of 0 or 1.

    Null labels and texts without words are ignored. Texts are deduplicated and count as toxic if any duplicate is
    labelled toxic. With no toxic examples the model predicts clean for every text. With only toxic examples it predicts
    toxic for every text that contains a word.
    """

    def fit(
        _: pa.Array, keys: pa.Array, texts: pa.Array, is_toxic: pa.Array
    ) -> Columns:
        order = pc.sort_indices(keys)
        model = fit_network(
            texts.take(order),
            is_toxic.take(order).to_numpy(zero_copy_only=False),
            config,
        )
        return {"model": [pickle.dumps(model)]}

    sample_df = _sample_training_texts(docs_df, labels_df, config).select(
        lit("all").alias("group"), "key", "text", "is_toxic"
    )
    model_rows = map_groups(sample_df, "group", fit, "model binary").collect()
    return (
        pickle.loads(model_rows[0].model)
        if model_rows
        else fit_network(pa.array([], pa.string()), np.empty(0, bool))
    )


def fit_network(
    sample: pa.Array, is_toxic: np.ndarray, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit the network to an in-memory sample of texts."""
    vocabulary, indices = _read(sample)
    nonempty_rows = np.flatnonzero(indices.lengths)
    texts = indices.take(nonempty_rows)
    is_toxic = is_toxic[nonempty_rows]
    rng = np.random.default_rng(config.seed)
    model = _init_model(vocabulary, texts, is_toxic, rng)
    if is_toxic.all() or not is_toxic.any():
        model.weights["output"][:] = 0
        model.weights["output_bias"][:] = 10 if is_toxic.any() else -10
        return model
    windows = _build_sliding_windows(texts)
    models_by_error_count = {}
    for _ in range(config.attempts):
        candidate = deepcopy(model)
        models_by_error_count.setdefault(
            _fit(candidate, vocabulary, windows, is_toxic, config, rng), candidate
        )
        if min(models_by_error_count) <= ACCEPTABLE_ERROR_RATE * len(texts):
            break
        model.weights.update(
            initial_weights(rng, 2 * EMBEDDING_SIZE, HIDDEN_SIZE, ATTENTION_SIZE)
        )
    return models_by_error_count[min(models_by_error_count)]


def score_toxicity(docs_df: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace ``score``: the probability that the row's ``text`` is toxic, or 0 if it is null or has no words.

    Texts are not truncated. All rows and other columns are preserved, so an empty input gives an empty output.
    """
    return with_computed_columns(
        docs_df, lambda texts: {"score": model.score(texts)}, "score double", "text"
    )


def drop_toxic(
    docs_df: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows whose toxicity score is below ``threshold``, with their columns unchanged."""
    scored_df = score_toxicity(docs_df.select(struct("*").alias("row"), "text"), model)
    return scored_df.where(col("score") < threshold).select("row.*")


def _sample_training_texts(
    docs_df: DataFrame, labels_df: DataFrame, config: TrainingConfig
) -> DataFrame:
    """Sample labelled texts. Selection uses only hashes and sizes, so unsampled texts are never shuffled."""
    key_col = xxhash64("text").alias("key")
    sizes_df = docs_df.select(
        "doc_id", key_col, octet_length("text").alias("size")
    ).where(col("size") > 0)
    int_labels_df = labels_df.select("doc_id", col("toxic").cast("int"))
    labelled_df = (
        sizes_df.join(int_labels_df, "doc_id")
        .groupBy("key", "size")
        .agg(F.max("toxic").alias("toxic"))
    )
    candidates_df = union_by_name(
        labelled_df.where(col("toxic") == label)
        .orderBy("key")
        .limit(config.max_texts_per_label)
        for label in (0, 1)
    )
    labels_by_key = {}
    remaining_bytes = [config.max_bytes_per_label] * 2
    for text_key, size, label in sorted(candidates_df.collect()):
        if size <= remaining_bytes[label]:
            labels_by_key[text_key] = bool(label)
            remaining_bytes[label] -= size
    sampled_keys = pa.table(
        {
            "key": pa.array(labels_by_key, pa.int64()),
            "is_toxic": pa.array(labels_by_key.values(), pa.bool_()),
        }
    )
    return (
        docs_df.select(key_col, "text")
        .join(broadcast(docs_df.sparkSession.createDataFrame(sampled_keys)), "key")
        .distinct()
    )


def _read(texts: pa.Array) -> tuple[pa.Array, Ragged]:
    """Split texts into words and return the vocabulary and each text's word indices."""
    if len(texts) > 1 and texts.nbytes > 2 * BATCH_BYTES:
        (left_vocab, left_indices), (right_vocab, right_indices) = map(
            _read, _split_in_half(texts)
        )
        merged = pa.concat_arrays([left_vocab, right_vocab]).dictionary_encode()
        remapped_indices = merged.indices.to_numpy()[len(left_vocab) :][
            right_indices.values
        ]
        return merged.dictionary, _concat_ragged(
            left_indices, Ragged(remapped_indices, right_indices.offsets)
        )
    return Words.of(texts).vocabulary()


def _split_in_half(strings: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Split an array in half. Used recursively to process the training sample within a batch's memory budget."""
    return strings[: len(strings) // 2], strings[len(strings) // 2 :]


def _concat_ragged(first: Ragged, second: Ragged) -> Ragged:
    return Ragged.from_lengths(
        np.append(first.values, second.values), np.append(first.lengths, second.lengths)
    )


def _build_sliding_windows(texts: Ragged) -> Ragged:
    """Return each text's overlapping windows as matrix rows. The last window is aligned to the end of the text."""
    last_starts = np.maximum(texts.lengths - WINDOW_WORDS, 0)
    counts = (-(-last_starts // STRIDE_WORDS) + 1) * (texts.lengths > 0)
    rows = np.repeat(np.arange(len(texts)), counts)
    starts = np.minimum(
        concat_ranges(np.zeros_like(counts), counts) * STRIDE_WORDS, last_starts[rows]
    )
    windows = sliding_window_view(
        np.pad(texts.values, (0, WINDOW_WORDS)), WINDOW_WORDS
    )[texts.offsets[rows] + starts]
    windows[np.arange(WINDOW_WORDS) >= texts.lengths[rows, None]] = _PADDING
    return Ragged.from_lengths(windows, counts)


def _build_calibration_features(logits: np.ndarray, windows: Ragged) -> np.ndarray:
    """Return the maximum logit, log1p of the weighted toxic window count, and an intercept for each non-empty text."""
    starts = windows.offsets[:-1][windows.lengths > 0]
    toxic_counts = np.add.reduceat(sigmoid(logits) * (logits > 0), starts)
    return np.column_stack(
        [
            np.maximum.reduceat(logits, starts),
            np.log1p(toxic_counts),
            np.ones(len(starts)),
        ]
    )


def _get_ngram_buckets(vocabulary: pa.Array) -> Ragged:
    if len(vocabulary) > 1 and vocabulary.nbytes > BATCH_BYTES // 4:
        return _concat_ragged(*map(_get_ngram_buckets, _split_in_half(vocabulary)))
    buckets, offsets = hash_char_ngrams(
        to_code_points(vocabulary), NGRAM_ORDERS, NGRAM_HASH_BITS
    )
    buckets_by_word = Ragged(
        buckets.astype(np.int32).T.ravel(), offsets * len(NGRAM_ORDERS)
    )
    return buckets_by_word.where(buckets_by_word.values > 0)


def _compute_ngram_weights(ngram_ids: Ragged) -> np.ndarray:
    return np.maximum(ngram_ids.lengths, 1).astype(np.float32) ** -0.5


def _init_model(
    vocabulary: pa.Array, texts: Ragged, is_toxic: np.ndarray, rng: np.random.Generator
) -> ToxicityModel:
    """Select the words and n-grams to embed, and initialise each from its association with the toxic label."""
    buckets = _get_ngram_buckets(vocabulary)
    word_counts = np.zeros((2, len(vocabulary)))
    ngram_counts = np.zeros((2, 2**NGRAM_HASH_BITS))
    for words, label in zip(texts.distinct(), is_toxic.astype(int)):
        word_counts[label, words] += 1
        ngram_counts[label, buckets.take(words).values] += 1

    hashes = hash_strings(vocabulary)
    words, ngrams = (
        np.flatnonzero(counts.sum(axis=0) >= MIN_TEXTS)
        for counts in (word_counts, ngram_counts)
    )
    words = words[np.argsort(hashes[words])]
    ngram_columns = np.zeros(2**NGRAM_HASH_BITS, np.int32)
    ngram_columns[ngrams] = np.arange(1, len(ngrams) + 1)
    return ToxicityModel(
        np.append(np.uint64(0), hashes[words]),
        ngram_columns,
        _init_embedding_table(word_counts[:, words]),
        _init_embedding_table(ngram_counts[:, ngrams]),
        initial_weights(rng, 2 * EMBEDDING_SIZE, HIDDEN_SIZE, ATTENTION_SIZE),
        calibration=np.array([1.0, 0.0, 0.0]),
    )


def _init_embedding_table(counts: np.ndarray) -> np.ndarray:
    """Build embeddings whose first row measures how far the toxic rate's Wilson lower bound exceeds the base rate."""
    clean, toxic = counts
    total, z = clean + toxic, EVIDENCE_MARGIN
    lower_bound = (
        toxic + z**2 / 2 - z * np.sqrt(clean * toxic / total + z**2 / 4)
    ) / (total + z**2)
    base_rate = toxic.sum() / (total.sum() + 1)
    table = np.zeros((EMBEDDING_SIZE, 1 + len(total)), np.float32)
    table[0, 1:] = np.maximum(lower_bound - base_rate, 0) / (1 - base_rate)
    return table


def _fit(
    model: ToxicityModel,
    vocabulary: pa.Array,
    windows: Ragged,
    is_toxic: np.ndarray,
    config: TrainingConfig,
    rng: np.random.Generator,
) -> int:
    """Train the model in place and return the number of misclassified training texts."""
    word_ids, ngram_ids = model.look_up(vocabulary)
    optimiser = Adam(config.rate)
    samples_per_pool = config.batch_windows // 3
    targets = np.repeat(np.float32([1, 0, 0]), samples_per_pool)
    clean_windows = np.flatnonzero(~is_toxic[windows.owners])
    word_scores = model.embed(word_ids, ngram_ids)[::EMBEDDING_SIZE].sum(axis=0)
    window_scores = word_scores[windows.values].max(axis=1)
    toxic_windows = np.empty(0, np.int64)
    for _ in range(config.passes):
        top_windows = np.lexsort([window_scores, windows.owners])[
            windows.offsets[1:] - 1
        ]
        # Keep positives from earlier passes so that a partially trained network cannot drift away from toxic windows.
        toxic_windows = np.append(toxic_windows, top_windows[is_toxic])
        pools = (toxic_windows, top_windows[~is_toxic], clean_windows)
        for _ in range(config.steps_per_pass):
            batch = windows.values[
                np.concatenate([rng.choice(pool, samples_per_pool) for pool in pools])
            ]
            batch[::REPEAT_AUGMENTATION_INTERVAL] = _augment_with_repeats(
                batch[::REPEAT_AUGMENTATION_INTERVAL], word_scores, rng
            )
            batch_vocab = np.unique(batch[batch != _PADDING])
            remapped = np.where(
                batch == _PADDING, _PADDING, np.searchsorted(batch_vocab, batch)
            )
            _train_step(
                model,
                optimiser,
                config,
                word_ids[batch_vocab],
                ngram_ids.take(batch_vocab),
                remapped,
                targets,
            )
        window_scores = model.window_logits(
            model.embed(word_ids, ngram_ids), windows.values
        )
    features = _build_calibration_features(window_scores, windows)
    _calibrate(model.calibration, features, is_toxic)
    return np.count_nonzero((features @ model.calibration >= 0) != is_toxic)


def _augment_with_repeats(
    windows: np.ndarray, word_scores: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Repeat each window's highest-scoring word over a random span around it. This preserves the window's label."""
    positions = word_scores[windows].argmax(axis=1)[:, None]
    in_span = np.abs(np.arange(WINDOW_WORDS) - positions) <= rng.integers(
        1, 2 * WINDOW_WORDS, positions.shape
    )
    return np.where(in_span, np.take_along_axis(windows, positions, axis=1), windows)


def _calibrate(
    coefficients: np.ndarray, features: np.ndarray, is_toxic: np.ndarray
) -> None:
    """Fit a logistic regression in place, with a unit Gaussian prior centred on the initial coefficients.

    Each step minimises a quadratic upper bound on the loss.
    """
    prior_mean = coefficients.copy()
    inverse_curvature = np.linalg.inv(
        features.T @ features / 4 + np.eye(len(prior_mean))
    )
    for _ in range(CALIBRATION_STEPS):
        errors = sigmoid(features @ coefficients) - is_toxic
        coefficients -= inverse_curvature @ (
            errors @ features + coefficients - prior_mean
        )


def _train_step(
    model: ToxicityModel,
    optimiser: Adam,
    config: TrainingConfig,
    word_ids: np.ndarray,
    ngram_ids: Ragged,
    windows: np.ndarray,
    targets: np.ndarray,
) -> None:
    """Take one gradient step on the mean cross-entropy of a batch."""
    embeddings = model.embed(word_ids, ngram_ids)
    forward = model.forward(embeddings, windows)
    probs = sigmoid(forward.logits)
    soft_targets = targets * probs / (probs + LABEL_NOISE_RATE * (1 - probs))
    d_weights, d_inputs = forward.gradients((probs - soft_targets) / len(targets))
    optimiser.update(model.weights, d_weights)

    d_embeddings = np.zeros_like(embeddings)
    _scatter_add_columns(
        d_embeddings,
        windows.T.ravel(),
        d_inputs.swapaxes(0, 1).reshape(len(embeddings), -1),
    )
    word_updates, pooled_updates = np.split(
        -config.embedding_rate * d_embeddings[:, :-1], 2
    )
    _scatter_add_columns(model.word_table, word_ids, word_updates * (word_ids > 0))
    ngram_updates = (pooled_updates * _compute_ngram_weights(ngram_ids))[
        :, ngram_ids.owners
    ]
    _scatter_add_columns(
        model.gram_table, ngram_ids.values, ngram_updates * (ngram_ids.values > 0)
    )


def _scatter_add_columns(
    table: np.ndarray, columns: np.ndarray, updates: np.ndarray
) -> None:
    for row, row_updates in zip(table, updates):
        np.add.at(row, columns, row_updates)
