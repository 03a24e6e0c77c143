"""Detect license notices with an exact set-similarity join of text blocks and templates, using only built-in functions.

A token is a word bigram. A block matches a template if it contains a given fraction of the template's tokens. Tokens
are ordered by corpus frequency, rarest first, and a pair is verified only if it passes the prefix, length and
positional filters of Xiao, Wang, Lin and Yu (2008), none of which produces false negatives.

Tokens outside the template vocabulary cannot contribute to a match and are dropped during the single scan, so no text
is shuffled. Only the templates are broadcast, and their size is validated.
"""

import json
import math
import re
from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotflow.llm.frames import lower_ascii
from slotflow.llm.license_notices import PHRASES, TEMPLATES
from slotflow.operators.joins import join_dimension
from slotflow.sources.folders import materialize, materialized

Templates = Mapping[str, Sequence[str]]

DEFAULT_CONTAINMENT_THRESHOLD = 0.85

# All ASCII except digits and lowercase letters. Listed individually because Java's regex engine uses a lookup table
# for single characters but tests ranges one by one.
_WORD_SEPARATOR_PATTERN = (
    "["
    + "".join(
        rf"\x{code:02x}" for code in range(128) if not re.match("[0-9a-z]", chr(code))
    )
    + "]+"
)
_MAX_TEMPLATE_BYTES = 1 << 22
_VOCABULARY_SCHEMA = {"word": "string", "next_word": "string", "token": "int"}
_TOKEN_SET_SCHEMA = {
    "label": "string",
    "wording": "int",
    "token": "array<int>",
    "needed": "int",
}


def scan_licenses(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    templates: Templates = TEMPLATES,
    threshold: float = DEFAULT_CONTAINMENT_THRESHOLD,
    phrases: Mapping[str, str] = PHRASES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words`` and the licenses mentioned anywhere in its text.

    A word is a run of ASCII letters, digits and non-ASCII characters; only A to Z are lowercased. ``n_base`` counts
    the matches of ``phrases``, ``first_word`` and ``last_word`` are the zero-based positions of the first and last
    match (null if none), and ``base_labels`` holds their labels. ``labels`` adds those from ``find_notices``; both are
    deduplicated, sorted and comma-separated. ``score`` is the highest containment: 1 for a phrase, 0 for no match.

    Null text is treated as empty. Rows with a null or duplicate id, and duplicate rows, each get the result for their
    own text. Other columns are ignored, and empty input produces empty output.
    """
    phrase_matches = F.flatten(
        F.array(
            *(_find_phrase_matches(phrase, label) for phrase, label in phrases.items()),
            _empty_matches(),
        )
    )
    matcher = _TemplateJoin(docs.sparkSession, templates, threshold)
    hits = materialize(
        matcher.hits(
            _tokenise_documents(docs, doc_id, text),
            n_words=F.size("words"),
            places=phrase_matches,
        )
    )
    notices = (
        matcher.matches(hits)
        .groupBy("document")
        .agg(
            F.collect_set("label").alias("noticed"),
            F.max("containment").alias("containment"),
        )
    )

    def format_labels(labels: Column | str) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    return join_dimension(
        hits.filter("place = 0"), notices, ["document"], ["noticed", "containment"]
    ).select(
        "document.doc_id",
        F.col("n_words").cast("long"),
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places.start").alias("first_word"),
        F.array_max("places.start").alias("last_word"),
        format_labels("places.label").alias("base_labels"),
        format_labels(F.concat("places.label", F.coalesce("noticed", F.array()))).alias(
            "labels"
        ),
        F.when(F.size("places") > 0, 1.0)
        .otherwise(F.zeroifnull("containment"))
        .alias("score"),
    )


def find_notices(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    templates: Templates = TEMPLATES,
    threshold: float = DEFAULT_CONTAINMENT_THRESHOLD,
) -> DataFrame:
    """Return every block that contains at least a ``threshold`` fraction of a template's distinct tokens.

    The block stride is the longest template's token count, and each block spans two strides, so a notice always fits in
    one block regardless of line breaks. The columns are ``doc_id``, the block's ``first_word``, ``label``, ``wording``
    (the template's zero-based index within its label) and ``containment``. Duplicate rows are reported once.
    """
    matcher = _TemplateJoin(docs.sparkSession, templates, threshold)
    with materialized(matcher.hits(_tokenise_documents(docs, doc_id, text))) as hits:
        return matcher.matches(hits).select("document.doc_id", "*").drop("document")


class _TemplateJoin:
    """A set-similarity join against templates, each stored as a set of token ids and a minimum overlap (``needed``)."""

    def __init__(
        self, spark: SparkSession, templates: Templates, threshold: float
    ) -> None:
        if (
            sum(
                len(template.encode())
                for variants in templates.values()
                for template in variants
            )
            > _MAX_TEMPLATE_BYTES
        ):
            raise ValueError(
                f"templates are broadcast, so scan for at most {_MAX_TEMPLATE_BYTES} bytes at a time"
            )
        template_bigrams = {
            (label, index): list(pairwise(_split_words(template)))
            for label, variants in templates.items()
            for index, template in enumerate(variants)
        }
        if not (
            0 < threshold <= 1 and template_bigrams and all(template_bigrams.values())
        ):
            raise ValueError(
                "give a threshold above 0 and up to 1, and templates of two words or more"
            )
        token_ids = {
            bigram: token
            for token, bigram in enumerate(
                sorted(set().union(*template_bigrams.values()))
            )
        }
        token_sets = {
            key: sorted({token_ids[bigram] for bigram in bigrams})
            for key, bigrams in template_bigrams.items()
        }
        min_overlaps = {
            key: max(math.ceil(threshold * len(tokens) - 1e-9), 1)
            for key, tokens in token_sets.items()
        }
        self._vocabulary = _create_literal_df(
            spark,
            [(*bigram, token) for bigram, token in token_ids.items()],
            _VOCABULARY_SCHEMA,
        )
        self._sets = _create_literal_df(
            spark,
            [(*key, token_sets[key], min_overlaps[key]) for key in token_sets],
            _TOKEN_SET_SCHEMA,
        )
        self._tokens = len(token_ids)
        self._least_needed = min(min_overlaps.values())
        self._stride = max(map(len, template_bigrams.values()))

    def hits(self, tokenised_df: DataFrame, **doc_cols: Column) -> DataFrame:
        """Return the position (``place``) of every occurrence of a template ``token``.

        Position 0 is always included, and is the only row on which ``doc_cols`` are populated.
        """
        bigrams = F.arrays_zip(
            F.col("words").alias("word"),
            F.slice("words", 2, F.size("words")).alias("next_word"),
        )
        exploded_df = tokenised_df.withColumns(doc_cols).select(
            "document", *doc_cols, F.posexplode_outer(bigrams)
        )
        joined_df = exploded_df.select(
            "document", *doc_cols, F.zeroifnull("pos").alias("place"), "col.*"
        ).join(F.broadcast(self._vocabulary), ["word", "next_word"], "left")
        first_row_exprs = (
            f"IF(place = 0, {name}, NULL) AS {name}" for name in doc_cols
        )
        return joined_df.filter("place = 0 OR token IS NOT NULL").selectExpr(
            "document", "place", "token", *first_row_exprs
        )

    def matches(self, hits: DataFrame) -> DataFrame:
        """Return the matching (block, template) pairs, given the materialized ``hits`` for the whole corpus."""
        stride = self._stride
        token_counts = self._vocabulary.join(
            hits.groupBy("token").count(), "token", "left"
        )
        blocks = hits.selectExpr(
            "*", f"explode(array(place div {stride} - 1, place div {stride})) AS block"
        )
        template_tokens = self._sets.withColumn("token", F.explode("token"))
        with materialized(
            token_counts.selectExpr(
                "token", f"zeroifnull(count) * {self._tokens} + token AS rank"
            )
        ) as ranks:
            matches_df = _containment_join(
                _to_sorted_ranks(
                    blocks.filter("block >= 0"), ranks, ["document", "block"], "held"
                ),
                _to_sorted_ranks(
                    template_tokens, ranks, ["label", "wording", "needed"], "wanted"
                ),
                self._least_needed,
            )
            first_word = f"block * {stride} AS first_word"
            return materialize(
                matches_df.selectExpr(
                    "document", first_word, "label", "wording", "containment"
                )
            )


def _containment_join(
    blocks: DataFrame, templates: DataFrame, min_overlap: int
) -> DataFrame:
    """Join blocks to templates where the sorted rank arrays ``held`` and ``wanted`` share at least ``needed`` tokens.

    The rarest shared token of a matching pair is followed by ``needed - 1`` more on both sides, so it appears in both
    prefixes. Each pair is verified only at that token, so it is reported once.
    """
    prefix_index = templates.selectExpr(
        "label",
        "wording",
        "needed",
        "explode(slice(wanted, 1, size(wanted) - needed + 1)) AS rank",
    )
    probes = blocks.filter(F.size("held") >= min_overlap).selectExpr(
        "*",
        f"posexplode(slice(held, 1, size(held) - {min_overlap} + 1)) AS (position, rank)",
    )
    length_filter = F.size("held") >= F.col("needed")
    positional_filter = F.size("held") - F.col("position") >= F.col("needed")
    candidates = probes.join(F.broadcast(prefix_index), "rank").filter(
        length_filter & positional_filter
    )
    return (
        candidates.join(F.broadcast(templates.drop("needed")), ["label", "wording"])
        .withColumn("shared", F.array_intersect("held", "wanted"))
        .filter("array_min(shared) = rank AND size(shared) >= needed")
        .withColumn("containment", F.size("shared") / F.size("wanted"))
    )


def _to_sorted_ranks(
    tokens: DataFrame, ranks: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Collect each group's distinct token ranks into a sorted array, rarest first."""
    ranked_df = tokens.join(F.broadcast(ranks), "token")
    return ranked_df.groupBy(*keys).agg(
        F.sort_array(F.collect_set("rank")).alias(output_col)
    )


def _tokenise_documents(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Split each row's text into ``words``, with a composite ``document`` key of its id and text hash."""
    normalised_df = docs.select(
        F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text")
    )
    document_key = F.struct("doc_id", F.xxhash64("text").alias("digest"))
    words = F.array_remove(F.split(lower_ascii("text"), _WORD_SEPARATOR_PATTERN), "")
    return normalised_df.select(document_key.alias("document"), words.alias("words"))


def _split_words(text: str) -> list[str]:
    return [
        word
        for word in re.split(_WORD_SEPARATOR_PATTERN, text.encode().lower().decode())
        if word
    ]


def _find_phrase_matches(phrase: str, label: str) -> Column:
    """Find the start positions of a phrase in ``words``. Only texts that contain all of its words are scanned."""
    phrase_words = _split_words(phrase)

    def match_at(word: Column, start: Column) -> Column:
        is_match = (word == phrase_words[0]) & (
            F.slice("words", start + 1, len(phrase_words)) == F.lit(phrase_words)
        )
        return F.when(
            is_match,
            F.struct(start.cast("long").alias("start"), F.lit(label).alias("label")),
        )

    has_all_words = F.forall(
        F.lit(phrase_words), lambda word: F.array_contains("words", word)
    )
    return F.when(
        has_all_words, F.array_compact(F.transform("words", match_at))
    ).otherwise(_empty_matches())


def _empty_matches() -> Column:
    return F.array().cast("array<struct<start: long, label: string>>")


def _create_literal_df(
    spark: SparkSession, rows: Sequence[tuple], schema: Mapping[str, str]
) -> DataFrame:
    """Create a DataFrame whose rows are embedded in the query plan as a literal."""
    rows_json = json.dumps([dict(zip(schema, row, strict=True)) for row in rows])
    fields = ", ".join(f"{name}: {data_type}" for name, data_type in schema.items())
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(rows_json), f"array<struct<{fields}>>"))
    )
