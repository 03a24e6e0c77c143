"""Language identification using error-correcting output codes (Dietterich and Bakiri, 1995).

Each language has a codeword, and each bit is predicted by a logistic classifier over hashed byte n-grams.
Loss-weighted decoding (Escalera, Pujol and Radeva, 2010) picks the nearest codeword, weighting each bit by its
accuracy for that language, so a few wrong bits are tolerated. Prediction requires no shuffle.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotflow.llm.arrays import flatten_bytes, run_offsets, chunked_udf
from slotflow.llm.frames import sample_excerpts

UNDETERMINED = "und"

_FEATURE_HASH_BITS = 13
_MAX_NGRAM_LENGTH = 4
_COUNT_CHUNK_SIZE = 1 << 20
_STEPS, _BATCH, _LEARNING_RATE = 120, 96, 0.5
_MIN_CROP_LENGTH = 12
# Non-letter ASCII bytes carry no language signal, so they are mapped to a space.
_BYTE_NORMALISATION_TABLE = np.array(
    [value if value > 127 or chr(value).isalpha() else 32 for value in range(256)],
    np.uint8,
)


@dataclass(frozen=True)
class LanguageModel:
    """A +1/-1 codeword and its decoding weights (``trust``) for each language, and classifier weights for each bit."""

    languages: tuple[str, ...]
    codewords: np.ndarray
    trust: np.ndarray
    weights: np.ndarray

    def identify(self, text: Column | str, min_lead: float = 0.2) -> Column:
        """Return a struct of ``language``, its probability ``score`` and ``ambiguous``, based only on the full text.

        A prediction is ambiguous if it leads the runner-up by less than ``min_lead``. The result is ``und``, with
        score 0 and not ambiguous, if the text is null or has no letters, or if the model has no languages.
        Ties go to the first language in code point order.
        """
        schema = "struct<language: string, score: double, ambiguous: boolean>"
        return chunked_udf(lambda texts: self._identify(texts, min_lead), schema)(
            F.make_valid_utf8(text)
        )

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Compute each language's probability from the logistic loss of its codeword, weighted by ``trust``."""
        bit_weights = self.trust * self.codewords.shape[1]
        loss = np.logaddexp(0, -margins) @ (bit_weights * (self.codewords > 0)).T
        loss += np.logaddexp(0, margins) @ (bit_weights * (self.codewords < 0)).T
        likelihoods = np.exp(loss.min(axis=1, keepdims=True) - loss)
        return likelihoods / likelihoods.sum(axis=1, keepdims=True)

    def _identify(self, texts: pa.Array, min_lead: float) -> pa.Array:
        probs = np.zeros((len(texts), len(self.languages) + 2))
        if self.languages:
            has_letter = (
                pc.match_substring_regex(texts, r"\p{L}")
                .fill_null(False)
                .to_numpy(zero_copy_only=False)
            )
            probs[:, 2:] = (
                self.decode(ngram_features(texts) @ self.weights) * has_letter[:, None]
            )
        # Round off floating-point noise, which depends on the batch shape.
        runner_up, best = np.sort(probs, axis=1)[:, -2:].round(9).T
        labels = pa.array([UNDETERMINED, UNDETERMINED, *self.languages]).take(
            probs.argmax(axis=1)
        )
        ambiguous = (best > 0) & (best - runner_up < min_lead)
        return pa.StructArray.from_arrays(
            [labels, best, ambiguous], ["language", "score", "ambiguous"]
        )


def fit_language_model(
    docs: DataFrame,
    text: str = "text",
    label: str = "lang",
    max_examples: int = 8000,
    example_chars: int = 1000,
) -> LanguageModel:
    """Fit a language identifier on the labelled rows whose text contains a letter.

    Training uses at most ``max_examples`` excerpts of ``example_chars`` characters, drawn by ``sample_excerpts``.
    The result is independent of row order, ids and other columns.
    """
    valid_text = F.when(F.col(text).rlike(r"\p{L}"), F.col(text))
    examples = sample_excerpts(
        docs, valid_text, F.col(label), max_examples, example_chars
    )
    return _train_classifiers(
        [label for label, _ in examples], [excerpt for _, excerpt in examples]
    )


def filter_identified_languages(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Filter to rows with an unambiguous language, or to rows containing a letter if the model has no languages."""
    if not model.languages:
        return docs.filter(F.col(text).rlike(r"\p{L}"))
    prediction = model.identify(text)
    return docs.filter((prediction["score"] > 0) & ~prediction["ambiguous"])


def ngram_features(texts: pa.Array) -> np.ndarray:
    """Return a unit vector for each text: the square roots of its hashed byte n-grams' relative frequencies."""
    data, offsets = flatten_bytes(pc.utf8_lower(texts))
    counts = np.zeros((len(texts), 1 << _FEATURE_HASH_BITS))
    for row, start, end in zip(counts, offsets[:-1], offsets[1:], strict=True):
        text_bytes = np.pad(
            _BYTE_NORMALISATION_TABLE[data[start:end]], 1, constant_values=32
        )
        text_bytes = text_bytes[
            np.append(True, (text_bytes[1:] != 32) | (text_bytes[:-1] != 32))
        ]
        for chunk_start in range(0, len(text_bytes), _COUNT_CHUNK_SIZE):
            chunk = text_bytes[
                chunk_start : chunk_start + _COUNT_CHUNK_SIZE + _MAX_NGRAM_LENGTH - 1
            ]
            ngram_hashes = np.zeros(len(chunk) + 1, np.uint32)
            for shift in range(_MAX_NGRAM_LENGTH):
                ngram_hashes = (ngram_hashes[:-1] + chunk[shift:]) * np.uint32(
                    0x9E3779B1
                )
                row += np.bincount(
                    ngram_hashes[:_COUNT_CHUNK_SIZE] >> (32 - _FEATURE_HASH_BITS),
                    minlength=len(row),
                )
    counts /= counts.sum(axis=1, keepdims=True)
    return np.sqrt(counts, out=counts)


def build_ecoc_codebook(num_languages: int) -> np.ndarray:
    """Build an exhaustive code for up to six languages; otherwise pick the best-separated random balanced code."""
    if num_languages <= 6:
        splits = np.arange(1, max(2, 2**num_languages // 2))
        return (splits >> np.arange(num_languages)[:, None] & 1) * 2.0 - 1
    rng = np.random.default_rng(0)
    balanced_code = np.tile(
        np.resize([1.0, -1.0], num_languages)[:, None],
        math.ceil(10 * math.log2(num_languages)),
    )
    candidates = (rng.permuted(balanced_code, axis=0) for _ in range(20))
    return min(
        candidates,
        key=lambda code: max(
            (code[:row] @ code[row]).max() for row in range(1, num_languages)
        ),
    )


def _train_classifiers(labels: Sequence[str], excerpts: Sequence[str]) -> LanguageModel:
    """Train the per-bit classifiers with AdaGrad on random crops of the excerpts, including short ones.

    ``labels`` must be sorted.
    """
    languages = tuple(dict.fromkeys(labels))
    codewords = build_ecoc_codebook(len(languages))
    weights = np.zeros((1 << _FEATURE_HASH_BITS, codewords.shape[1]))
    if len(languages) < 2:
        return LanguageModel(languages, codewords, np.ones_like(codewords), weights)
    rng = np.random.default_rng(0)
    label_offsets = run_offsets(np.array(labels, object))

    def sample_batch() -> tuple[np.ndarray, np.ndarray]:
        label_ids = rng.integers(len(languages), size=_BATCH)
        crops = []
        for index in rng.integers(
            label_offsets[label_ids], label_offsets[label_ids + 1]
        ):
            length = int(
                _MIN_CROP_LENGTH
                * max(len(excerpts[index]) / _MIN_CROP_LENGTH, 1) ** rng.random()
            )
            start = rng.integers(max(len(excerpts[index]) - length, 0) + 1)
            crops.append(excerpts[index][start : start + length])
        return ngram_features(pa.array(crops)), label_ids

    num_steps = _STEPS * math.ceil(math.sqrt(len(languages)) / 2)
    squared_grad_sum = np.full_like(weights, 1e-3)
    num_correct = np.ones_like(codewords)
    num_seen = np.full((len(languages), 1), 2.0)
    for step in range(num_steps):
        features, label_ids = sample_batch()
        signed_margins = features @ weights * codewords[label_ids]
        if 2 * step >= num_steps:
            np.add.at(num_correct, label_ids, signed_margins > 0)
            np.add.at(num_seen, label_ids, 1)
        gradient = features.T @ (
            codewords[label_ids] * np.exp(-np.logaddexp(0, signed_margins))
        )
        squared_grad_sum += gradient**2
        weights += _LEARNING_RATE * gradient / np.sqrt(squared_grad_sum)
    accuracy = num_correct / num_seen
    return LanguageModel(
        languages, codewords, accuracy / accuracy.sum(axis=1, keepdims=True), weights
    )
