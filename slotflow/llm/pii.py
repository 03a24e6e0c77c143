"""PII detection and redaction.

Rules detect identifiers with a fixed format. A semi-Markov conditional random field adds those recognisable only from
their overall shape or context: obfuscated addresses, national phone numbers, account numbers and credentials.
Fitting reads a bounded sample; tagging scans each text in full and needs no shuffle.
"""

from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotflow.llm.arrays import chunked_udf
from slotflow.llm.frames import sample_excerpts
from slotflow.llm.pii_examples import bootstrap_examples
from slotflow.llm.pii_rules import RULE_KINDS, Span, find_rule_spans
from slotflow.llm.semi_crf import CUE_PATTERN, SemiCrf

PII_KINDS = (*RULE_KINDS, "iban", "national_id", "secret")

_SPAN_TYPE = pa.struct(
    [
        ("kind", pa.string()),
        ("start", pa.int64()),
        ("end", pa.int64()),
        ("by_rule", pa.bool_()),
    ]
)


def fit_pii_model(
    docs: DataFrame,
    text: str = "text",
    max_excerpts: int = 2000,
    excerpt_chars: int = 160,
    invented: int = 4000,
) -> SemiCrf:
    """Fit the model on up to ``max_excerpts`` excerpts, sampled by text hash, plus ``invented`` synthetic examples.

    If annotated texts are available, pass them to ``SemiCrf.fit`` instead. An empty corpus still produces a model.
    """
    sample = sample_excerpts(docs, F.col(text), F.lit(""), max_excerpts, excerpt_chars)
    return SemiCrf.fit(
        bootstrap_examples([excerpt for _, excerpt in sample], invented), PII_KINDS
    )


def find_pii(text: Column | str, model: SemiCrf) -> Column:
    """Return the PII spans in each full text: ``kind``, ``start`` and ``end`` in code points, and ``by_rule``.

    Spans are ordered by kind, then start. All rule spans are included, even where different kinds overlap. A model
    span is included unless rule spans fully cover it. Null and empty texts have no spans.
    """

    def detect_batch(texts: pa.Array) -> pa.Array:
        return pa.array(_detect_spans(texts, model), pa.list_(_SPAN_TYPE))

    schema = "array<struct<kind: string, start: long, end: long, by_rule: boolean>>"
    return chunked_udf(detect_batch, schema)(F.make_valid_utf8(text))


def redact_pii(text: Column | str, model: SemiCrf) -> Column:
    """Replace each PII span with a placeholder such as ``[EMAIL]``. Overlapping spans share the first placeholder.

    Nulls and texts without PII are returned unchanged.
    """

    def redact_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            list(map(_redact, texts.to_pylist(), _detect_spans(texts, model))),
            pa.string(),
        )

    return chunked_udf(redact_batch, "string")(F.make_valid_utf8(text))


def _detect_spans(
    texts: pa.Array, model: SemiCrf
) -> list[list[tuple[str, int, int, bool]]]:
    candidates = (
        pc.if_else(pc.match_substring_regex(texts, CUE_PATTERN), texts, "")
        .fill_null("")
        .to_pylist()
    )
    kinds = [*RULE_KINDS, *model.kinds]
    detections = (
        _combine_spans(text, find_rule_spans(text), model_spans)
        for text, model_spans in zip(candidates, model.tag(candidates), strict=True)
    )
    return [
        sorted(spans, key=lambda span: (kinds.index(span[0]), *span[1:]))
        for spans in detections
    ]


def _combine_spans(
    text: str, rule_spans: Sequence[Span], model_spans: Sequence[Span]
) -> list[tuple[str, int, int, bool]]:
    covered = bytearray(len(text))
    for _, start, end in rule_spans:
        covered[start:end] = b"\1" * (end - start)
    return [(*span, True) for span in rule_spans] + [
        (*span, False) for span in model_spans if 0 in covered[span[1] : span[2]]
    ]


def _redact(
    text: str | None, spans: Sequence[tuple[str, int, int, bool]]
) -> str | None:
    parts, cursor = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda span: span[1]):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return text and "".join(parts) + text[cursor:]
