"""Language-agnostic, document-level text features."""

import string

import numpy as np
import pyarrow as pa

from tailback.llm.batches import (
    GOLDEN_GAMMA,
    Texts,
    mix64,
    offsets_to_group_ids,
    find_run_starts,
)

_BYTE_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "stops": ".,;:",
    "exclamations": "!?",
    "symbols": "#*$%&<>^~=+{}[]\\",
    "bars": "|",
    "line_breaks": "\n",
}
FEATURES = (
    *_BYTE_CLASSES,
    "short_words",
    "long_words",
    "doubled_words",
    "repeated_words",
    "top_word",
    "repeated_triples",
    "brevity",
)


def compute_text_features(strings: pa.Array) -> np.ndarray:
    """Return one row of ``FEATURES`` per text, each a fraction of its bytes or words in [0, 1]."""
    texts = Texts.from_arrow(strings)
    words = texts.words()
    hashes = words.hashes(texts.data)
    lengths = words.ends - words.starts
    text_ids = offsets_to_group_ids(words.offsets)
    n_words = np.diff(words.offsets)

    def count_per_text(
        ids: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(ids, weights, minlength=len(texts))

    distinct_word_text_ids, duplicate_counts = _count_duplicate_hashes(text_ids, hashes)
    max_duplicates = np.zeros(len(texts), dtype=np.int64)
    np.maximum.at(max_duplicates, distinct_word_text_ids, duplicate_counts)
    in_same_text = text_ids[:-2] == text_ids[2:]
    trigram_hashes = mix64(
        (hashes[:-2] * GOLDEN_GAMMA + hashes[1:-1]) * GOLDEN_GAMMA + hashes[2:]
    )
    word_counts = [
        count_per_text(text_ids[lengths <= 3]),
        count_per_text(text_ids[lengths > 20]),
        count_per_text(
            text_ids[1:][(hashes[1:] == hashes[:-1]) & (text_ids[1:] == text_ids[:-1])]
        ),
        count_per_text(distinct_word_text_ids, duplicate_counts),
        max_duplicates,
        count_per_text(
            *_count_duplicate_hashes(
                text_ids[2:][in_same_text], trigram_hashes[in_same_text]
            )
        ),
        np.ones(len(texts)),
    ]
    word_ratios = np.column_stack(word_counts) / np.maximum(n_words, 1)[:, None]
    return np.hstack([_byte_class_ratios(texts), word_ratios])


def _byte_class_ratios(texts: Texts) -> np.ndarray:
    class_lookup = np.zeros(256, dtype=np.uint8)
    for class_id, characters in enumerate(_BYTE_CLASSES.values(), start=1):
        class_lookup[list(characters.encode())] = class_id
    class_ids = np.frombuffer(texts.data.tobytes().translate(class_lookup), np.uint8)
    positions = np.flatnonzero(class_ids != 0)
    bin_ids = (
        offsets_to_group_ids(np.searchsorted(positions, texts.offsets))
        * len(_BYTE_CLASSES)
        + class_ids[positions]
        - 1
    )
    counts = np.bincount(bin_ids, minlength=len(texts) * len(_BYTE_CLASSES))
    return (
        counts.reshape(-1, len(_BYTE_CLASSES)) / np.maximum(texts.lengths, 1)[:, None]
    )


def _count_duplicate_hashes(
    text_ids: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text id and duplicate count (occurrences - 1) of each distinct (text, hash)."""
    keys = np.sort((text_ids << 40) | (hashes >> np.uint64(24)).view(np.int64))
    run_starts = find_run_starts(keys)
    return keys[run_starts] >> 40, np.diff(run_starts, append=len(keys)) - 1
