"""Split texts into passages and encode each as a feature vector. Works for any whitespace-delimited language."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from dockcast.llm.words import Words, sizes_to_offsets, window_hashes

# UTF-8 byte classes. Each ASCII punctuation character has its own class, and control characters map to class 0.
_BYTE_CLASSES = (
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    bytes(range(0x80, 0xE0)),
    bytes(range(0xE0, 0x100)),
    *(char.encode() for char in string.punctuation),
)
_N_CLASSES = len(_BYTE_CLASSES) + 1
_BYTE_TO_CLASS = np.array(
    [
        next((i for i, members in enumerate(_BYTE_CLASSES, 1) if byte in members), 0)
        for byte in range(256)
    ],
    np.uint8,
)
_MAX_WORD_LENGTH = 16
_N_WORD_BUCKETS = 64

N_FEATURES = _N_CLASSES + _MAX_WORD_LENGTH + _N_WORD_BUCKETS + 5


def encode_passages(
    texts: pa.Array, passage_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix with one row of ``N_FEATURES`` values per passage, and the passage count of each text.

    Each text is split evenly into the fewest passages of at most ``passage_words`` words. A text with no words
    yields a single all-zero row. The features cover byte classes, word lengths, hashed word frequencies, repetition
    and passage length.
    """
    words = Words.of(texts)
    n_words = np.diff(words.offsets)
    n_passages = np.maximum(1, -(-n_words // passage_words))
    index_in_text = np.arange(n_passages.sum()) - np.repeat(
        sizes_to_offsets(n_passages)[:-1], n_passages
    )
    base_sizes, remainders = np.divmod(n_words, n_passages)
    sizes = np.repeat(base_sizes, n_passages) + (
        index_in_text < np.repeat(remainders, n_passages)
    )
    if not len(words.codes):
        return np.zeros((len(sizes), N_FEATURES), np.float32), n_passages
    passage_ids = np.repeat(np.arange(len(sizes)), sizes)

    def normalized_histogram(
        row_ids: np.ndarray, bin_ids: np.ndarray, n_bins: int
    ) -> np.ndarray:
        counts = np.bincount(
            row_ids * n_bins + bin_ids, minlength=len(sizes) * n_bins
        ).reshape(-1, n_bins)
        return counts / np.maximum(1, counts.sum(axis=1, keepdims=True))

    def word_fraction(mask: np.ndarray) -> np.ndarray:
        return np.bincount(passage_ids[mask], minlength=len(sizes)) / np.maximum(
            1, sizes
        )

    n_bytes = pc.binary_length(words.vocabulary).to_numpy()[words.codes]
    word_bytes = np.frombuffer(
        words.vocabulary.take(words.codes).buffers()[2], np.uint8, n_bytes.sum()
    )
    byte_class_freqs = normalized_histogram(
        np.repeat(passage_ids, n_bytes), _BYTE_TO_CLASS[word_bytes], _N_CLASSES
    )
    word_lengths = np.clip(
        pc.utf8_length(words.vocabulary).to_numpy(), 1, _MAX_WORD_LENGTH
    )[words.codes]
    hashes = words.hashes()
    text_ids = np.repeat(np.arange(len(texts)), n_words)
    features = np.column_stack(
        [
            np.sqrt(byte_class_freqs),
            normalized_histogram(passage_ids, word_lengths - 1, _MAX_WORD_LENGTH),
            normalized_histogram(
                passage_ids,
                (hashes % np.uint64(_N_WORD_BUCKETS)).astype(np.int64),
                _N_WORD_BUCKETS,
            ),
            np.sqrt(byte_class_freqs[:, -len(string.punctuation) :].sum(axis=1)),
            word_fraction(_is_duplicate_in_group(passage_ids, hashes)),
            word_fraction(
                _is_duplicate_in_group(
                    passage_ids, window_hashes(hashes, words.offsets, 2)
                )
            ),
            word_fraction(
                _is_duplicate_in_group(
                    text_ids, window_hashes(hashes, words.offsets, 4)
                )
            ),
            np.log1p(sizes) / np.log1p(passage_words),
        ]
    )
    return features.astype(np.float32), n_passages


def _is_duplicate_in_group(group_ids: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the hashes that occur more than once in their group."""
    codes = (
        pa.array(hashes + group_ids.astype(np.uint64))
        .dictionary_encode()
        .indices.to_numpy()
    )
    return np.bincount(codes)[codes] > 1
