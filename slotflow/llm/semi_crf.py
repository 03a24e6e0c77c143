"""Semi-Markov conditional random field (Sarawagi and Cohen, 2004) for tagging identifiers in free text.

A labelling splits the tokens into segments: single non-entity tokens, and entities of at most ``MAX_ENTITY_TOKENS``.
Its score is the sum of the span-level feature weights and the transition weights between adjacent labels, so entity
boundaries and types are predicted jointly. An entity must contain a *cue*: a digit, or a literal or obfuscated at sign.
Text outside the token window around a cue has only one possible labelling, so it is skipped without being tokenised.
"""

import re
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from slotflow.llm.arrays import splitmix64, offsets_of
from slotflow.llm.pii_rules import Span, luhn_checksum

CUE_PATTERN = r"[0-9@]|[\[({] ?(?:at|AT) ?[\])}]"
MAX_ENTITY_TOKENS = 16

_TOKEN_PATTERN = re.compile(r"[^\W_]+|\S")
_CONTEXT_TOKENS = 4
_CUE_WINDOW_PATTERN = re.compile(
    rf"(?:\s*+(?:[^\W_]++|\S)){{0,{MAX_ENTITY_TOKENS + _CONTEXT_TOKENS}}}"
)
_NUM_FEATURES = 1 << 16
_START_BATCH_SIZE = 2048
_EPOCHS, _BATCH, _LEARNING_RATE = 3, 64, 0.3
_OUTSIDE_LABEL = 0


class _TokenSequence:
    """The tokens around the cues in a batch of texts, concatenated with padding between passages."""

    def __init__(self, texts: Sequence[str]) -> None:
        padding = [(-1, 0, 0, "")] * _CONTEXT_TOKENS
        sequence = list(padding)
        cues = []
        self.passages = []
        for text_idx, text in enumerate(texts):
            for start, end, cue_offsets in _find_candidate_passages(text):
                tokens = [
                    (text_idx, *token.span(), token[0])
                    for token in _TOKEN_PATTERN.finditer(text, start, end)
                ]
                cues += list(
                    len(sequence)
                    + np.searchsorted(
                        [token[1] for token in tokens], cue_offsets, "right"
                    )
                    - 1
                )
                self.passages.append((len(sequence), len(sequence) + len(tokens)))
                sequence += tokens + padding
        *positions, words = zip(*sequence, strict=True)
        self.text, self.start, self.end = map(np.array, positions)
        features = {word: _token_features(word) for word in set(words)}
        self.word, self.shape, self.outline, digits, letters, *luhn = np.array(
            [features[word] for word in words]
        ).T
        self.is_word = digits + letters > 0
        self.may_open = np.array([word in ("+", "(") for word in words])
        self.spaced = np.append(True, self.start[1:] != self.end[:-1]) | (
            self.text != np.roll(self.text, 1)
        )
        self.digits, self.letters, self.spaces = map(
            offsets_of, (digits, letters, self.spaced)
        )
        self.cues, self.blanks = offsets_of(
            np.bincount(cues, minlength=len(words))
        ), offsets_of(self.text < 0)
        # Luhn prefix sums, one for each parity of the cumulative digit count at the end of a span.
        self.luhn = np.stack(
            [
                offsets_of(np.choose((self.digits[1:] + parity) % 2, luhn))
                for parity in (0, 1)
            ]
        )
        self.last_word = np.maximum.accumulate(
            np.where(self.is_word, np.arange(len(words)), 0)
        )

    def segments(self, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start token, exclusive end token and feature indices of each candidate entity at ``starts``."""
        starts = starts[self.is_word[starts] | self.may_open[starts]]
        token_idx = np.minimum(
            starts[:, None] + np.arange(MAX_ENTITY_TOKENS), len(self.text) - 1
        )
        has_cue = self.cues[token_idx + 1] > self.cues[starts, None]
        is_valid = (
            has_cue
            & self.is_word[token_idx]
            & (self.blanks[token_idx + 1] == self.blanks[starts, None])
        )
        spacing = self.spaced[token_idx] * (np.arange(MAX_ENTITY_TOKENS) > 0)
        shape, coarse_shape = (
            splitmix64(
                values[token_idx] * 2 + spacing, np.arange(MAX_ENTITY_TOKENS)
            ).cumsum(axis=1)[is_valid]
            for values in (self.shape, self.outline)
        )
        start = starts[np.nonzero(is_valid)[0]]
        last = token_idx[is_valid]
        end = last + 1
        digits, letters = (
            np.minimum(total[end] - total[start], 24)
            for total in (self.digits, self.letters)
        )
        spaces = self.spaces[end] - self.spaces[start + 1]
        parity = self.digits[end] % 2
        passes_luhn = (self.luhn[parity, end] - self.luhn[parity, start]) % 10 == 0
        context = np.where(
            start - self.last_word[start - 1] < _CONTEXT_TOKENS,
            self.word[self.last_word[start - 1]],
            0,
        )
        left = (self.spaced[start], self.outline[start - 1])
        right = (self.spaced[end], self.outline[end])
        templates = (
            (shape,),
            (coarse_shape,),
            (coarse_shape, digits),
            (digits, letters // 4, spaces),
            (passes_luhn, shape),
            (passes_luhn, digits, letters > 0),
            (passes_luhn & (digits > 12), letters > 0, self.spaced[start]),
            (end - start,),
            (self.word[start],),
            (self.shape[start], self.shape[last]),
            (self.word[last],),
            (context,),
            (context, coarse_shape),
            (context, end - start, self.word[start - 1]),
            left,
            (*left, self.spaced[start - 1], self.outline[start - 2]),
            (*left, coarse_shape),
            right,
            (*right, self.spaced[end + 1], self.outline[end + 1]),
            (*right, coarse_shape),
        )
        features = np.zeros((len(start), len(templates)), np.uint64)
        for i, template in enumerate(templates):
            for component in template:
                features[:, i] = splitmix64(
                    features[:, i] + component.astype(np.uint64), i
                )
        return start, end, (features % _NUM_FEATURES).astype(np.int32)


def _find_candidate_passages(text: str) -> Iterator[tuple[int, int, list[int]]]:
    """Merge overlapping token windows around cues, yielding each passage's start, end and cue offsets."""
    reversed_text = text[::-1]
    start = 0
    end = 0
    cue_offsets = []
    for cue in re.finditer(f"(?:{CUE_PATTERN})[0-9]*", text):
        window_start = (
            len(text)
            - _CUE_WINDOW_PATTERN.match(reversed_text, len(text) - cue.start()).end()
        )
        if cue_offsets and window_start > end:
            yield start, end, cue_offsets
            cue_offsets = []
        start = start if cue_offsets else window_start
        end = _CUE_WINDOW_PATTERN.match(text, cue.start()).end()
        cue_offsets.append(cue.start())
    if cue_offsets:
        yield start, end, cue_offsets


def _token_features(word: str) -> tuple[int, ...]:
    """Return a token's word, shape and coarse shape hashes, its digit and letter counts, and its two Luhn sums."""
    digits = sum(map(str.isdigit, word))
    letters = len(word) - digits if word.isalnum() else 0
    if digits and letters:
        coarse_shape = ("X" if word.isupper() else "x") + str(min(len(word), 16) // 8)
    else:
        coarse_shape = (
            "0"
            if digits
            else "a" if letters and word.lower() not in ("at", "dot") else word.lower()
        )
    shape = f"{coarse_shape}:{min(len(word), 24) if digits else word[:1].isupper()}"
    luhn = (luhn_checksum(word), luhn_checksum(f"{word}0")) if digits else (0, 0)
    forms = (shape if digits else word.lower(), shape, coarse_shape)
    return *(zlib.crc32(form.encode()) for form in forms), digits, letters, *luhn


@dataclass(frozen=True)
class SemiCrf:
    """Semi-CRF with hashed feature weights per entity type and label transition weights. Label 0 is outside (O)."""

    kinds: tuple[str, ...]
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls, examples: Sequence[tuple[str, Sequence[Span]]], kinds: Sequence[str]
    ) -> "SemiCrf":
        """Train on short, fully annotated texts by maximising the conditional likelihood with AdaGrad.

        Examples with entities the model cannot represent, such as overlapping or overlong spans, are skipped.
        """
        n_labels = len(kinds) + 1
        model = cls(
            tuple(kinds),
            np.zeros((_NUM_FEATURES, len(kinds)), np.float32),
            np.zeros((n_labels, n_labels)),
        )
        lattices = [
            _Lattice(examples[i : i + _BATCH], kinds)
            for i in range(0, len(examples), _BATCH)
        ]
        accumulators = np.full(model.weights.shape, 0.01), np.full(
            model.transitions.shape, 1.0
        )
        for lattice in lattices * _EPOCHS:
            updates = zip(
                (model.weights, model.transitions),
                accumulators,
                lattice.gradients(model),
                strict=True,
            )
            for params, accumulator, (indices, gradient) in updates:
                accumulator[indices] += gradient**2
                params[indices] += (
                    _LEARNING_RATE * gradient / np.sqrt(accumulator[indices])
                )
        return model

    def tag(self, texts: Sequence[str]) -> list[list[Span]]:
        """Return the entity spans of each text's highest-scoring labelling, ordered by position."""
        tokens = _TokenSequence(texts)
        entities = [[] for _ in texts]
        for start, end, label in self._viterbi(self._contenders(tokens)):
            span = (
                self.kinds[label - 1],
                int(tokens.start[start]),
                int(tokens.end[end - 1]),
            )
            entities[tokens.text[start]].append(span)
        return entities

    def _contenders(
        self, tokens: _TokenSequence
    ) -> Iterator[tuple[int, int, int, float]]:
        """Yield scored segments, pruning those that cannot outscore the outside label for any adjacent labels."""
        trans = self.transitions
        max_gain = (
            (trans - trans[:, [_OUTSIDE_LABEL]]).max(axis=0)
            + (trans - trans[_OUTSIDE_LABEL]).max(axis=1)
        )[1:]
        for offset in range(0, len(tokens.text), _START_BATCH_SIZE):
            start, end, features = tokens.segments(
                np.arange(offset, min(offset + _START_BATCH_SIZE, len(tokens.text)))
            )
            scores = self.weights[features].sum(axis=1)
            segment, kind = np.nonzero(scores + max_gain > 0)
            columns = end[segment], start[segment], kind + 1, scores[segment, kind]
            yield from zip(*(column.tolist() for column in columns), strict=True)

    def _viterbi(
        self, segments: Iterator[tuple[int, int, int, float]]
    ) -> list[tuple[int, int, int]]:
        """Decode the best segment sequence. Each path stores its score and its last entity with a backpointer."""
        trans = self.transitions.tolist()
        paths_by_end: dict[int, dict[int, tuple[float, tuple]]] = {}
        best_outside: tuple[float, tuple] = (0.0, ())

        def transition_to_outside(position: float) -> None:
            nonlocal best_outside
            for end in [end for end in paths_by_end if end < position]:
                for label, (score, entity) in paths_by_end.pop(end).items():
                    if score + trans[label][_OUTSIDE_LABEL] > best_outside[0]:
                        best_outside = score + trans[label][_OUTSIDE_LABEL], entity

        for end, start, label, segment_score in segments:
            transition_to_outside(start)
            for prev_label, (score, entity) in (
                (_OUTSIDE_LABEL, best_outside),
                *paths_by_end.get(start, {}).items(),
            ):
                total = score + trans[prev_label][label] + segment_score
                if (
                    label not in paths_by_end.setdefault(end, {})
                    or total > paths_by_end[end][label][0]
                ):
                    paths_by_end[end][label] = total, (start, end, label, entity)
        transition_to_outside(np.inf)
        path, entity = [], best_outside[1]
        while entity:
            path.append(entity[:3])
            entity = entity[3]
        return path[::-1]


class _Lattice:
    """Segmentation lattice for a batch of examples, with candidate segments indexed by passage, start and end."""

    def __init__(
        self, examples: Sequence[tuple[str, Sequence[Span]]], kinds: Sequence[str]
    ) -> None:
        tokens = _TokenSequence([text for text, _ in examples])
        starts, ends, features = tokens.segments(np.arange(len(tokens.text)))
        passage_start, passage_end = (
            np.array(tokens.passages, np.int64).reshape(-1, 2).T
        )
        candidate_spans = np.column_stack(
            [tokens.text[starts], tokens.start[starts], tokens.end[ends - 1]]
        ).tolist()
        span_index = {tuple(span): i for i, span in enumerate(candidate_spans)}
        targets = np.zeros((len(starts), len(kinds)))
        is_valid = np.ones(len(examples), bool)
        for example, (_, spans) in enumerate(examples):
            bounds = [
                offset
                for _, *offsets in sorted(spans, key=lambda span: span[1])
                for offset in offsets
            ]
            is_valid[example] = bounds == sorted(bounds) and all(
                (example, *span[1:]) in span_index for span in spans
            )
            for kind, start, end in spans if is_valid[example] else ():
                targets[span_index[example, start, end], kinds.index(kind)] = 1
        mask = is_valid[tokens.text[starts]]
        self.truth = targets[mask]
        self.features = features[mask]
        self.lengths = passage_end - passage_start
        self.passage = np.searchsorted(passage_start, starts[mask], "right") - 1
        self.first, self.after = (
            starts[mask] - passage_start[self.passage],
            ends[mask] - passage_start[self.passage],
        )
        self.used, self.feature_slots = np.unique(self.features, return_inverse=True)

    def gradients(self, model: SemiCrf) -> tuple[tuple, tuple]:
        """Return ``(indices, gradient)`` for weights and transitions. Gradients are observed minus expected counts."""
        marginals, expected_counts = self.expectations(
            model.weights[self.features].sum(axis=1), model.transitions
        )
        errors = np.repeat(self.truth - marginals, self.features.shape[1], axis=0).T
        weight_grad = np.stack(
            [np.bincount(self.feature_slots.ravel(), error) for error in errors], axis=1
        )
        segment, kind = np.nonzero(self.truth)
        prev_labels, next_labels = np.zeros(
            (2, len(self.lengths), self.lengths.max(initial=0) + 1), np.int64
        )
        prev_labels[self.passage[segment], self.after[segment]] = kind + 1
        next_labels[self.passage[segment], self.first[segment]] = kind + 1
        transition_grad = -expected_counts
        np.add.at(transition_grad, (prev_labels, next_labels), 1)
        transition_grad[_OUTSIDE_LABEL, _OUTSIDE_LABEL] = 0
        return (self.used, weight_grad), (..., transition_grad)

    def expectations(
        self, scores: np.ndarray, transitions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run forward-backward to get the marginals per segment and entity type, and the expected transition counts.

        An outside-to-outside transition scores 0, so padding shorter passages with outside tokens changes no scores.
        """
        steps = self.lengths.max(initial=0) + 1
        exp_transitions = np.exp(transitions)
        potentials = np.exp(np.clip(scores, -30, 30), dtype=np.float64)
        alpha, alpha_in, beta, beta_out = np.zeros(
            (4, steps + 1, len(self.lengths), len(exp_transitions))
        )
        alpha[0, :, _OUTSIDE_LABEL] = beta_out[steps, :, _OUTSIDE_LABEL] = 1
        for t in range(steps):
            alpha_in[t] = alpha[t] @ exp_transitions
            alpha[t + 1, :, _OUTSIDE_LABEL] = alpha_in[t, :, _OUTSIDE_LABEL]
            mask = self.first == t
            alpha[self.after[mask], self.passage[mask], 1:] += (
                alpha_in[t, self.passage[mask], 1:] * potentials[mask]
            )
        for t in reversed(range(steps)):
            mask = self.after == t + 1
            beta[self.first[mask], self.passage[mask], 1:] += (
                beta_out[t + 1, self.passage[mask], 1:] * potentials[mask]
            )
            beta[t, :, _OUTSIDE_LABEL] = beta_out[t + 1, :, _OUTSIDE_LABEL]
            beta_out[t] = beta[t] @ exp_transitions.T
        norm = alpha[steps, :, [_OUTSIDE_LABEL]].T
        context = (
            alpha_in[self.first, self.passage, 1:]
            * beta_out[self.after, self.passage, 1:]
        )
        return (
            context * potentials / norm[self.passage],
            np.einsum("tpi,tpj->ij", alpha / norm, beta) * exp_transitions,
        )
