"""Tokenize text on Spark executors using a ``tokenizers`` file."""

import hashlib
import os
import re
import struct
from collections.abc import Callable
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from dockcast.llm.words import Words, limit_arrow_batch_size, sizes_to_offsets

# Token ids are stored in binary columns as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

# Maximum number of cached words per Python worker (about 50 MB). Long words rarely repeat and are not cached.
WORD_CACHE_SIZE = 300_000
_MAX_CACHED_WORD_LENGTH = 14

_PROBE_TEXT = " It's  a\ttest,\r\n\n12 345 é ́a (ΟΔΟΣ Σ) 语 言\x0b\x0cin the end . "
_LATIN_1_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_TRAILING_PUNCTUATION = '.,;:!?)"#$%&*'
_LETTERS = re.compile(f"[{_LATIN_1_LETTERS}]+")


class TokenEncoder:
    """Encodes each text as token ids followed by ``end_id``. Null texts are treated as empty.

    Special tokens, truncation and padding are disabled. The tokenizer file is read on the driver and broadcast, so
    executors do not need access to it.

    If a probe shows that the tokenizer drops whitespace and encodes words independently, each distinct word is
    encoded only once, which is several times faster. Otherwise, full texts are passed to the tokenizer.
    """

    def __init__(self, spark: SparkSession, tokenizer_file: str, end_id: int):
        limit_arrow_batch_size(spark)
        tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
        tokenizer = _load(tokenizer_json)
        self.end_id = end_id
        self.highest_id = max(end_id, *tokenizer.get_vocab().values())
        self.digest = hashlib.sha256(tokenizer_json.encode()).hexdigest()
        self.by_word = _encode(tokenizer, _PROBE_TEXT) == b"".join(
            _encode(tokenizer, word) for word in _PROBE_TEXT.split()
        )
        # Workers reuse their copy of a broadcast value across tasks, so it doubles as a per-worker cache.
        self._shared = spark.sparkContext.broadcast({"definition": tokenizer_json})

    def load(self) -> Callable[[pa.Array], list[np.ndarray]]:
        """Return a function that encodes each text as token ids. Call this inside a task."""
        worker_state = self._shared.value
        if "tokenizer" not in worker_state:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            tokenizer = _load(worker_state["definition"])
            worker_state.update(
                tokenizer=tokenizer,
                words=_WordTokenCache(tokenizer) if self.by_word else None,
            )
        end_token = np.array([self.end_id], ID_TYPE)

        def encode(texts: pa.Array) -> list[np.ndarray]:
            if self.by_word:
                encoded = worker_state["words"].of_texts(texts)
            else:
                encoded = [
                    np.frombuffer(
                        _encode(worker_state["tokenizer"], text or ""), ID_TYPE
                    )
                    for text in texts.tolist()
                ]
            return [np.concatenate([ids, end_token]) for ids in encoded]

        return encode


class _WordTokenCache(dict[str, bytes]):
    """Lazily populated cache of serialized token ids, keyed by word.

    Most words are simple: letters with optional trailing punctuation. If a probe shows that the tokenizer lowercases
    the letters and splits off the punctuation, the two parts are looked up separately, and uncached letter sequences
    are passed directly to the tokenizer's model.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._model = tokenizer.model
        self._spelling = _build_letter_translation(tokenizer)
        probes = [
            _LATIN_1_LETTERS + _TRAILING_PUNCTUATION,
            *(f"Word{char}" for char in _TRAILING_PUNCTUATION),
        ]
        probes += [f"{letter}a{letter}" for letter in _LATIN_1_LETTERS]
        if self._of_words(pa.array(probes)).to_pylist() != [
            _encode(tokenizer, word) for word in probes
        ]:
            self._spelling = None
            self.clear()

    def __missing__(self, word: str) -> bytes:
        if self._spelling and _LETTERS.fullmatch(word):
            ids = _serialize(
                [
                    token.id
                    for token in self._model.tokenize(word.translate(self._spelling))
                ]
            )
        else:
            ids = _encode(self._tokenizer, word)
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            self[word] = ids
        return ids

    def of_texts(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token ids for each text."""
        words = Words.of(texts)
        encoded_words = self._of_words(words.vocabulary).take(words.codes)
        # Frequent words tend to be cached early, so evict the newest entries first.
        if len(self) > WORD_CACHE_SIZE:
            for _ in range(len(self) - WORD_CACHE_SIZE * 7 // 8):
                self.popitem()
        token_offsets = (
            sizes_to_offsets(pc.binary_length(encoded_words).to_numpy())[words.offsets]
            // ID_TYPE.itemsize
        )
        ids = np.frombuffer(
            encoded_words.buffers()[2] or b"", ID_TYPE, token_offsets[-1]
        )
        return [ids[start:end] for start, end in pairwise(token_offsets.tolist())]

    def _of_words(self, words: pa.Array) -> pa.Array:
        if not self._spelling:
            return self._looked_up(words)
        letters = pc.ascii_rtrim(words, _TRAILING_PUNCTUATION)
        punctuation = pc.utf8_ltrim(words, _LATIN_1_LETTERS)
        is_simple = pc.equal(
            pc.add(pc.binary_length(letters), pc.binary_length(punctuation)),
            pc.binary_length(words),
        )
        prefix_ids = self._looked_up(
            pc.if_else(is_simple, pc.utf8_lower(letters), words)
        )
        suffix_ids = self._looked_up(
            pc.if_else(is_simple, punctuation, pa.scalar("", words.type))
        )
        return pc.binary_join_element_wise(
            prefix_ids, suffix_ids, pa.scalar(b"", pa.large_binary())
        )

    def _looked_up(self, words: pa.Array) -> pa.Array:
        dict_encoded = words.dictionary_encode()
        ids = list(
            map(
                self.__getitem__, dict_encoded.dictionary.to_numpy(zero_copy_only=False)
            )
        )
        return pa.array(ids, pa.large_binary()).take(dict_encoded.indices)


def _build_letter_translation(tokenizer: Tokenizer) -> dict[int, str] | None:
    """Map each letter to its normalized, pre-tokenized form.

    Return None if the mapping is unknown or an added token could occur inside a simple word.
    """
    added_tokens = (
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    has_token_conflict = any(
        not content.strip(_LATIN_1_LETTERS + _TRAILING_PUNCTUATION)
        for content in added_tokens
    )
    if (
        has_token_conflict
        or tokenizer.normalizer is None
        or tokenizer.pre_tokenizer is None
    ):
        return None
    normalize = tokenizer.normalizer.normalize_str
    pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
    return {
        ord(letter): "".join(piece for piece, _ in pre_tokenize(normalize(letter)))
        for letter in _LATIN_1_LETTERS
    }


def _load(tokenizer_json: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _encode(tokenizer: Tokenizer, text: str) -> bytes:
    return _serialize(
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
    )


def _serialize(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
