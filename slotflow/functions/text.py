"""Cleaning functions for manually entered text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from slotflow.functions import ColumnOrName, as_column, built_once

# In a place name, a word starts after whitespace or one of these punctuation characters.
_WORD_START_PATTERN = r"(?<=[\s\-.,/()])"
# A Dutch place name may end in a space and a two-letter province code.
_PROVINCE_CODE_PATTERN = r" [A-Z]{2}\z"


def is_full_match(text: ColumnOrName, pattern: str) -> Column:
    """Return whether the entire string, including any trailing newline, matches the regular expression."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def null_unless_match(text: ColumnOrName, pattern: str) -> Column:
    """Return the string if it fully matches the pattern, otherwise null.

    Use this to validate input before casting, as Spark's casts tolerate padding and missing parts.
    """
    return F.when(is_full_match(text, pattern), as_column(text))


def normalize_text(text: ColumnOrName) -> Column:
    """Trim spaces, convert to lowercase, and collapse each run of ASCII whitespace into one space."""
    return F.regexp_replace(F.lower(F.trim(text)), r"\s+", " ")


@built_once
def parse_yes_no(text: ColumnOrName) -> Column:
    """Parse Dutch ``ja`` and ``nee`` as a boolean, ignoring case and padding. Any other value is null, not false."""
    normalized = F.lower(F.trim(text))
    return F.when(normalized == "ja", True).when(normalized == "nee", False)


@built_once
def title_case_places(text: ColumnOrName) -> Column:
    """Convert an all-uppercase place name to title case: ``IJVERLAAR NB`` becomes ``IJverlaar NB``.

    Names containing a lowercase letter are assumed to be cased correctly and are left unchanged.
    """
    text = as_column(text)
    words = F.split(
        F.regexp_replace(text, _PROVINCE_CODE_PATTERN, ""), _WORD_START_PATTERN
    )
    capitalized_words = F.transform(
        words,
        lambda word: F.concat(word.substr(1, 1), F.lower(F.substr(word, F.lit(2)))),
    )
    name = F.regexp_replace(F.array_join(capitalized_words, ""), "^Ij", "IJ")
    return F.when(
        F.upper(text) == text,
        F.concat(name, F.regexp_extract(text, _PROVINCE_CODE_PATTERN, 0)),
    ).otherwise(text)


@built_once
def extract_resource_number(label: ColumnOrName) -> Column:
    """Parse the last character of a label such as ``Baan 3`` as a number; null if it is not a digit."""
    digit = F.ascii(F.substring(label, -1, 1)) - ord("0")
    return F.when(digit.between(0, 9), digit)


def sanitize_headers(headers: ColumnOrName) -> Column:
    """Convert an array of file headers to column names: two ``E-mail`` headers become ``e_mail`` and ``e_mail_1``."""

    def sanitize(header: Column) -> Column:
        return F.btrim(F.regexp_replace(F.lower(header), "[^a-z0-9]+", "_"), F.lit("_"))

    def suffix_duplicates(names: Column) -> Column:
        def add_suffix(name: Column, index: Column) -> Column:
            prior_count = index - F.size(F.array_remove(F.slice(names, 1, index), name))
            return F.concat_ws(
                "_", name, F.when(prior_count > 0, prior_count.cast("string"))
            )

        return F.transform(names, add_suffix)

    # The single-element array binds the sanitized names once, so they are not recomputed for every header.
    return F.transform(F.array(F.transform(headers, sanitize)), suffix_duplicates)[0]
