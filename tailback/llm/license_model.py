"""Logistic regression that predicts a paragraph's license family from its word n-grams.

Features are binary indicators of template n-grams, so a notice scores the same in a long paragraph
as on its own line. The model is trained on noisy templates embedded in prose, with ordinary
paragraphs and hard negatives as the ``unknown`` class. 20% of the examples are held out to fit a
temperature and an offset for that class, which calibrates the probabilities on such text.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import product
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tailback.llm.batches import (
    GOLDEN_GAMMA,
    Texts,
    counts_to_offsets,
    offsets_to_group_ids,
    concat_ranges,
    find_run_starts,
)
from tailback.llm.license_templates import HARD_NEGATIVES, TEMPLATES

FAMILIES = ("unknown", *TEMPLATES)
UNKNOWN = 0
MIN_PROBABILITY = 0.5
MIN_SIMILARITY = 0.6

_MAX_NGRAM_SIZE = 3
_EXAMPLES_PER_FAMILY = 300
_EPOCHS = 6
_BATCH_ROWS = 128


@dataclass(frozen=True)
class SparseRows:
    """Binary matrix in CSR layout, holding the sorted n-gram ids of each paragraph."""

    features: np.ndarray
    offsets: np.ndarray

    def take(self, indices: np.ndarray) -> "SparseRows":
        counts = self.offsets[indices + 1] - self.offsets[indices]
        return SparseRows(
            self.features[concat_ranges(self.offsets[indices], counts)],
            counts_to_offsets(counts),
        )

    def times(self, matrix: np.ndarray) -> np.ndarray:
        result = np.zeros((len(self.offsets) - 1, matrix.shape[1]))
        non_empty = np.flatnonzero(np.diff(self.offsets))
        result[non_empty] = np.add.reduceat(
            matrix[self.features], self.offsets[non_empty]
        )
        return result


class TemplateIndex:
    """The n-gram vocabulary of all templates and its n-gram-by-template incidence matrix."""

    def __init__(self) -> None:
        notices = _as_texts(
            [notice for family in TEMPLATES.values() for notice in family]
        )
        sizes = [len(family) for family in TEMPLATES.values()]
        self.families = np.repeat(np.arange(1, len(FAMILIES)), sizes)
        hashes, text_ids = _hash_words(notices)
        self._words = np.unique(hashes)
        self.ngrams = np.unique(
            _extract_ngrams(hashes, text_ids, np.arange(len(hashes)))[0]
        )
        rows = self.features(notices)
        self.holds = np.zeros((len(self.ngrams), len(notices)), dtype=np.float32)
        self.holds[rows.features, offsets_to_group_ids(rows.offsets)] = 1

    def features(self, paragraphs: Texts) -> SparseRows:
        hashes, text_ids = _hash_words(paragraphs)
        in_vocab = np.flatnonzero(pc.is_in(hashes, pa.array(self._words)))
        keys, text_ids = _extract_ngrams(hashes[in_vocab], text_ids[in_vocab], in_vocab)
        feature_ids = np.searchsorted(self.ngrams[:-1], keys)
        n_features = len(self.ngrams)
        flat_indices = np.sort(
            (text_ids * n_features + feature_ids)[self.ngrams[feature_ids] == keys]
        )
        flat_indices = flat_indices[find_run_starts(flat_indices)]
        offsets = np.searchsorted(
            flat_indices, n_features * np.arange(len(paragraphs) + 1)
        )
        return SparseRows(flat_indices % n_features, offsets)

    def likeness(self, rows: SparseRows) -> np.ndarray:
        """Return the fraction of each template's n-grams contained in each paragraph."""
        return rows.times(self.holds) / self.holds.sum(axis=0)


@dataclass(frozen=True)
class LicenseModel:
    templates: TemplateIndex
    weights: np.ndarray
    bias: np.ndarray

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        return _softmax(rows.times(self.weights) + self.bias)

    def findings(self, paragraphs: Texts) -> Iterator[tuple[int, str, float, float]]:
        """Yield (paragraph index, family, probability, similarity to the family's best template).

        When a template confirms a finding, its n-grams are removed and the paragraph is classified
        again, since it may declare a second license.
        """
        rows = all_rows = self.templates.features(paragraphs)
        paragraph_ids = np.arange(len(paragraphs))
        while len(paragraph_ids):
            probs = self.probabilities(rows)
            detected = np.flatnonzero(1 - probs[:, UNKNOWN] >= MIN_PROBABILITY)
            rows = rows.take(detected)
            paragraph_ids = paragraph_ids[detected]
            probs = probs[detected, 1:]
            family_ids = probs.argmax(axis=1) + 1
            similarity = self.templates.likeness(all_rows.take(paragraph_ids))
            similarity *= self.templates.families == family_ids[:, None]
            names = [FAMILIES[family_id] for family_id in family_ids]
            yield from zip(
                paragraph_ids, names, probs.max(axis=1), similarity.max(axis=1)
            )

            matched_ngrams = (similarity >= MIN_SIMILARITY) @ self.templates.holds.T
            is_unmatched = (
                matched_ngrams[offsets_to_group_ids(rows.offsets), rows.features] == 0
            )
            remaining = SparseRows(
                rows.features[is_unmatched],
                counts_to_offsets(is_unmatched)[rows.offsets],
            )
            changed = np.flatnonzero(np.diff(remaining.offsets) < np.diff(rows.offsets))
            rows = remaining.take(changed)
            paragraph_ids = paragraph_ids[changed]


def fit(paragraphs: Sequence[str], seed: int = 0) -> LicenseModel:
    """Train with corpus paragraphs as negative examples, excluding any that resemble a template."""
    templates = TemplateIndex()
    similarity = templates.likeness(templates.features(_as_texts(paragraphs))).max(
        axis=1
    )
    negatives = [
        text
        for text, score in zip(paragraphs, similarity)
        if score < MIN_SIMILARITY / 2
    ]
    examples = list(_generate_examples(negatives or [""], Random(seed)))
    Random(seed).shuffle(examples)
    rows = templates.features(_as_texts([text for text, _ in examples]))
    labels = np.array([label for _, label in examples])
    held_out, training = np.split(np.arange(len(labels)), [len(labels) // 5])

    weights, bias = _fit_adagrad(
        rows.take(training), labels[training], len(templates.ngrams)
    )
    scale, offset = _fit_calibration(
        rows.take(held_out).times(weights) + bias, labels[held_out]
    )
    return LicenseModel(
        templates, (scale * weights).astype(np.float32), scale * bias + offset
    )


def _as_texts(strings: Sequence[str]) -> Texts:
    return Texts.from_arrow(pa.array(strings, pa.string()))


def _hash_words(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and text index of each alphanumeric token, after lowercasing ASCII."""
    data = np.frombuffer(texts.data.tobytes().lower(), np.uint8)
    is_letter = ((data >= ord("a")) & (data <= ord("z"))) | (data >= 0x80)
    words = texts.words(is_letter | ((data >= ord("0")) & (data <= ord("9"))))
    return words.hashes(data), offsets_to_group_ids(words.offsets)


def _extract_ngrams(
    hashes: np.ndarray, text_ids: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash key and text index of every n-gram of adjacent words."""
    has_next = np.append((np.diff(positions) == 1) & (np.diff(text_ids) == 0), False)
    keys = [hashes]
    end_indices = [np.arange(len(hashes))]
    for _ in range(1, _MAX_NGRAM_SIZE):
        can_extend = has_next[end_indices[-1]]
        end_indices.append(end_indices[-1][can_extend] + 1)
        keys.append(keys[-1][can_extend] * GOLDEN_GAMMA + hashes[end_indices[-1]])
    return np.concatenate(keys), text_ids[np.concatenate(end_indices)]


def _generate_examples(
    paragraphs: Sequence[str], rng: Random
) -> Iterator[tuple[str, int]]:
    def augment(notice: str) -> str:
        words = notice.split()
        if len(words) > 12:
            words = [word for word in words if word[0].isupper() or rng.random() > 0.1]
        prefix, suffix = (
            rng.choice(["", "", rng.choice(paragraphs)]) for _ in range(2)
        )
        return " ".join([prefix, *words, suffix])

    for label, notices in enumerate([HARD_NEGATIVES, *TEMPLATES.values()]):
        for i in range(_EXAMPLES_PER_FAMILY * (4 if label == UNKNOWN else 1)):
            yield augment(notices[i % len(notices)]), label
    for paragraph in paragraphs:
        yield paragraph, UNKNOWN


def _fit_adagrad(
    rows: SparseRows, labels: np.ndarray, n_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Minimize cross-entropy with AdaGrad. The last row of the parameters is the bias."""
    parameters = np.zeros((n_features + 1, len(FAMILIES)))
    squared_grad_sum = np.ones_like(parameters)
    for batch in _EPOCHS * np.array_split(
        np.arange(len(labels)), len(labels) // _BATCH_ROWS
    ):
        batch_rows = rows.take(batch)
        errors = _softmax(batch_rows.times(parameters) + parameters[-1])
        errors[np.arange(len(batch)), labels[batch]] -= 1
        gradient = 1e-3 * parameters
        np.add.at(
            gradient,
            batch_rows.features,
            errors[offsets_to_group_ids(batch_rows.offsets)],
        )
        gradient[-1] = errors.sum(axis=0)
        squared_grad_sum += gradient**2
        parameters -= 0.5 * gradient / np.sqrt(squared_grad_sum)
    return parameters[:-1], parameters[-1]


def _fit_calibration(
    logits: np.ndarray, labels: np.ndarray
) -> tuple[float, np.ndarray]:
    """Grid search for the logit scale and ``unknown`` offset that minimize held-out loss.

    Labels are smoothed as in Platt scaling; otherwise perfect predictions favor an unbounded scale.
    """
    one_hot = np.eye(len(FAMILIES))
    smoothing = 1 / (np.bincount(labels)[labels, None] + 2)
    targets = (1 - smoothing) * one_hot[labels] + smoothing / len(FAMILIES)

    def loss(candidate: tuple[float, np.ndarray]) -> float:
        return -(
            targets * np.log(_softmax(candidate[0] * logits + candidate[1]) + 1e-300)
        ).sum()

    offsets = np.outer(np.linspace(-2, 2, 9), one_hot[UNKNOWN])
    return min(product(np.geomspace(0.25, 4, 17), offsets), key=loss)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
