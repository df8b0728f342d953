"""Encoding and decoding with a ``tokenizers`` vocabulary file.

Token ids are stored as one binary value per text, packed as little-endian unsigned 32-bit integers. Trainers can
memory-map this format, and Spark can transfer it without processing individual ids.
"""

import json
import os
from functools import lru_cache
from itertools import chain, compress, islice, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from revtrail.llm.arrays import Ragged, lengths_to_offsets
from revtrail.llm.execution import Columns, with_computed_columns
from revtrail.llm.words import is_whitespace

TOKEN_ID = np.dtype("<u4")
TOKENIZER_FOLDER_VARIABLE = "TOKENIZER_DIR"

# Together these limits cap each worker's cache at about 100 MB.
MAX_CACHED_WORDS = 600_000
MAX_CACHED_WORD_BYTES = 48
# The tokenizer returns over a kilobyte for each text, however short.
TEXTS_PER_CALL = 100
WORDS_PER_RUN = 50

# Tokenizer steps that process each side of a word boundary independently (see ``find_word_boundaries``).
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_SPLITTING_STEPS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
)
_LOCAL_STEPS = (
    *_SPLITTING_STEPS,
    {"type": "ByteLevel", "add_prefix_space": False},
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)


def resolve_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get(TOKENIZER_FOLDER_VARIABLE)
    if not directory:
        raise FileNotFoundError(
            f"Name the folder that holds {name}, or set {TOKENIZER_FOLDER_VARIABLE}."
        )
    return Path(directory) / name


def read_tokenizer_definition(tokenizer_path: str | os.PathLike) -> str:
    """Read a vocabulary file. Its content is serialised with the tasks, so executors need no local copy."""
    return Path(tokenizer_path).read_text(encoding="utf-8")


def with_token_ids(docs_df: DataFrame, tokenizer_path: str | os.PathLike) -> DataFrame:
    """Add or replace ``token_ids`` by encoding ``text`` without special tokens, truncation or padding.

    Null text is treated as empty.
    """
    definition = read_tokenizer_definition(tokenizer_path)

    def encode(texts: pa.Array) -> Columns:
        return {
            "token_ids": codec(definition).encode(Ragged.from_bytes(texts)).to_bytes()
        }

    return with_computed_columns(docs_df, encode, "token_ids binary", "text")


def with_decoded_text(
    encoded_df: DataFrame, tokenizer_path: str | os.PathLike
) -> DataFrame:
    """Add or replace ``decoded`` by decoding ``token_ids``, including special tokens. Null is treated as empty."""
    definition = read_tokenizer_definition(tokenizer_path)

    def decode(token_ids: pa.Array) -> Columns:
        return {
            "decoded": codec(definition).decode(Ragged.from_bytes(token_ids, TOKEN_ID))
        }

    return with_computed_columns(encoded_df, decode, "decoded string", "token_ids")


class BatchTokenizer:
    """A batch tokenizer. If tokens never span a word boundary, each distinct word is encoded only once."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(definition)
        self._encodes_by_word = _respects_word_boundaries(config)
        self._spells_bytes = self._encodes_by_word and _spells_bytes(config)
        self._cache: dict[bytes, bytes] = {}
        vocab_size = max(self._tokenizer.get_vocab().values()) + 1
        self._tokens = pa.array(
            map(self._tokenizer.id_to_token, range(vocab_size)), pa.string()
        )
        self._token_lengths = pc.utf8_length(self._tokens).fill_null(0).to_numpy()

    def encode(self, text: Ragged) -> Ragged:
        """Encode each row of UTF-8 bytes to token ids."""
        boundaries = (
            find_word_boundaries(text)
            if self._encodes_by_word
            else np.unique(text.offsets)
        )
        words = Ragged(text.values, boundaries).to_bytes().dictionary_encode()
        ids = Ragged.from_bytes(
            self._encode_distinct(words.dictionary).take(words.indices), TOKEN_ID
        )
        return Ragged(
            ids.values, ids.offsets[np.searchsorted(boundaries, text.offsets)]
        )

    def decode(self, ids: Ragged) -> pa.Array:
        """Decode each row of token ids to text. If the tokenizer has no decoder, tokens are joined with spaces."""
        if self._tokenizer.decoder is None:
            tokens = pa.ListArray.from_arrays(
                ids.offsets.astype(np.int32), self._tokens.take(ids.values)
            )
            return pc.binary_join(tokens, " ")
        return pa.array(
            [
                self._tokenizer.decode(row.tolist(), skip_special_tokens=False)
                for row in ids
            ],
            pa.string(),
        )

    def _encode_distinct(self, words: pa.Array) -> pa.Array:
        if len(self._cache) > MAX_CACHED_WORDS:
            # Frequent words tend to be cached early, so evict the newer entries and keep the older half.
            self._cache = dict(islice(self._cache.items(), MAX_CACHED_WORDS // 2))
        keys = words.to_numpy(zero_copy_only=False)
        cached_ids = pa.array(list(map(self._cache.get, keys)), pa.binary())
        is_cache_miss = cached_ids.is_null()
        uncached = Ragged.from_bytes(words.filter(is_cache_miss))
        ids = (
            self._encode_joined(uncached)
            if self._spells_bytes
            else self._encode_each(uncached)
        ).to_bytes()
        entries = zip(
            keys[is_cache_miss.to_numpy(zero_copy_only=False)],
            ids.to_numpy(zero_copy_only=False),
        )
        self._cache.update(compress(entries, uncached.lengths <= MAX_CACHED_WORD_BYTES))
        return pc.replace_with_mask(cached_ids, is_cache_miss, ids)

    def _encode_joined(self, words: Ragged) -> Ragged:
        """Encode runs of concatenated words, then split the ids by word using the tokens' byte lengths.

        This costs half as much as encoding each word separately.
        """
        boundaries = find_word_boundaries(
            Ragged.from_lengths(words.values, [len(words.values)])
        )
        is_run_start = ~np.isin(words.offsets, boundaries)
        is_run_start[::WORDS_PER_RUN] = is_run_start[-1] = True
        ids = self._encode_each(
            Ragged(words.values, words.offsets[is_run_start])
        ).values
        return Ragged(
            ids,
            np.searchsorted(
                lengths_to_offsets(self._token_lengths[ids]), words.offsets
            ),
        )

    def _encode_each(self, text: Ragged) -> Ragged:
        data, ids = text.values.tobytes(), []
        texts = [
            data[start:end].decode() for start, end in pairwise(text.offsets.tolist())
        ]
        for start in range(0, len(texts), TEXTS_PER_CALL):
            batch = texts[start : start + TEXTS_PER_CALL]
            ids += (
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            )
        return Ragged.from_lengths(
            np.fromiter(chain.from_iterable(ids), TOKEN_ID), list(map(len, ids))
        )


@lru_cache(maxsize=1)
def codec(definition: str) -> BatchTokenizer:
    """Return the worker's cached tokenizer for ``definition``.

    Tokenizer parallelism is disabled by default because Spark already runs one worker per core.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return BatchTokenizer(definition)


def find_word_boundaries(text: Ragged) -> np.ndarray:
    """Return the sorted byte offsets of all text boundaries and unambiguous word ends.

    A word ends before ASCII whitespace, and between an ASCII letter and a comma or period. No boundary is added after
    a character that might itself be whitespace, which includes any with a UTF-8 lead byte of C2, E1, E2 or E3.
    """
    data = text.values
    is_space = is_whitespace(data)
    is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    is_punctuation = (data == ord(".")) | (data == ord(","))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (is_space[1:] & ~is_space[:-1]) | (
        is_punctuation[1:] & is_letter[:-1]
    )
    is_boundary[2:-1] &= data[:-2] != 0xC2
    is_boundary[3:-1] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
    is_boundary[text.offsets] = True
    return np.flatnonzero(is_boundary)


def _respects_word_boundaries(config: dict) -> bool:
    """Return whether encoding word by word is guaranteed to give the same ids as encoding the whole text."""

    def matches_any(step: dict, specs: tuple[dict, ...]) -> bool:
        return any(
            all(step.get(name) == value for name, value in spec.items())
            for spec in specs
        )

    steps = []
    for component, steps_key in (
        ("normalizer", "normalizers"),
        ("pre_tokenizer", "pretokenizers"),
    ):
        if config.get(component):
            steps += config[component].get(steps_key, [config[component]])
    added_tokens = config.get("added_tokens", [])
    contents = Ragged.from_bytes(
        pa.array([token["content"] for token in added_tokens], pa.string())
    )
    return (
        any(matches_any(step, _SPLITTING_STEPS) for step in steps)
        and all(matches_any(step, _LOCAL_STEPS) for step in steps)
        and not any(
            token[flag]
            for token in added_tokens
            for flag in ("lstrip", "rstrip", "single_word")
        )
        and len(find_word_boundaries(contents)) == len(contents.offsets)
    )


def _spells_bytes(config: dict) -> bool:
    """Return whether token characters always map one-to-one to input bytes."""
    model = config["model"]
    return (
        not config.get("normalizer")
        and config["pre_tokenizer"]["type"] == "ByteLevel"
        and model["type"] == "BPE"
        and not (
            model.get("continuing_subword_prefix") or model.get("end_of_word_suffix")
        )
        and model["vocab"].keys() >= set(ByteLevel.alphabet())
        and all(token["content"].isascii() for token in config.get("added_tokens", []))
    )
