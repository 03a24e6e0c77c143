"""Labelled training examples for the PII model, for corpora without annotations.

Corpus excerpts are labelled by the rules. Synthetic identifiers in formats the rules miss are inserted into corpus
text, along with similar-looking non-PII numbers as hard negatives. All generated values are random, not real PII.
"""

import random
import re
import string
from collections.abc import Sequence

from slotflow.llm.pii_rules import Span, luhn_checksum, find_rule_spans
from slotflow.llm.semi_crf import CUE_PATTERN

# Template placeholders: # digit, % nonzero digit, ~ hex digit, ^ uppercase letter, ? uppercase letter or digit,
# * letter or digit, & word, ! number up to 255, and a trailing = for a Luhn check digit. Each entry is
# (kind, context prefixes, value templates), with alternatives separated by "|".
_PII_TEMPLATES = (
    (
        "email",
        "||mail |contact: ",
        "&@&.com|&.&@&.org|&.%#@&#.&.net|&_&#@&-&.de|& @ &.com|&(at)&.fr|&.& [at] &.com",
    ),
    (
        "email",
        "||mail |contact: ",
        "& [at] & [dot] com|&[at]&[dot]org|& (at) & (dot) net|&## {AT} & {DOT} es",
    ),
    (
        "ip",
        "||host |IP: ",
        "!.!.!.!|![.]![.]![.]!|2001:db8::~~~~:~~~~|fe80::~~~~:~~~:~~~~|2~~~"
        + ":~~~~" * 7,
    ),
    (
        "card",
        "|card ",
        "%### #### #### ###=|%###-####-####-###=|%###.####.####.###=|3### ###### ####=",
    ),
    ("card", "|||||card |Visa |carte |tarjeta |Karte ", "%##############="),
    (
        "phone",
        "||call |Tel. ",
        "+% (%##) ###-####|(%##) %##-####|%##-%##-####|%##.%##.####|1-%##-%##-####",
    ),
    (
        "phone",
        "||call |Tel. ",
        "+%# %# #### ####|0%# #### ####|0% ## ## ## ##|0%##/#######|0%-########",
    ),
    (
        "phone",
        "phone: |Tel. |tel: |call |fax |mobile |Telefon: ",
        "%#########|%## ### ###|%##-####",
    ),
    (
        "iban",
        "|IBAN ",
        "DE## #### #### #### #### ##|NL## ^^^^ #### #### ##|GB## ^^^^ #### #### #### ##",
    ),
    (
        "iban",
        "IBAN |IBAN: |account ",
        "DE####################|NL##^^^^##########|ES######################",
    ),
    ("national_id", "|SSN |SSN: ", "%##-##-####"),
    ("secret", "", "AKIA????????#???????"),
    (
        "secret",
        "password=|password: |passwd=|secret: ",
        "~~~~~~~#~~~~~~~~|&%#|****#*****",
    ),
    (
        "secret",
        'token = "|token=|api_key=|key = "|Bearer ',
        f"{'~' * 31}#|{'~' * 39}#|{'*' * 23}#",
    ),
)
_NON_PII_TEMPLATES = (
    None,
    "||||version |page |order |No. |in |id=|size = |commit |ISBN |$|(",
    "#|%#|%##|19##|20##|%####|%#######|%#########|%###############|%.#|%.##|%.#.##|v%.#.#|%,###,###|%.###,##|% ### ###|"
    "20##-0%-1#|0%/1#/20##|1#.0%.20##|1#:3#|1#:3#:0#|19##-20##|%#-%##|%## %## %## %##|%# %# %# %# %#|978-#-###-#####-#|"
    f"^^-####|^#|&#|%#px|%th|~~~~~~#|{'~' * 39}#|^^ ^^-^^ %.0|@&|& @ %.##|&_#.&|%#.####, %.####|[%#]",
)
_PLACEHOLDER_ALPHABETS = {
    "#": string.digits,
    "%": string.digits[1:],
    "~": "0123456789abcdef",
    "^": string.ascii_uppercase,
    "?": string.ascii_uppercase + string.digits,
    "*": string.ascii_letters + string.digits,
    "!": [str(number) for number in range(256)],
}


def bootstrap_examples(
    excerpts: Sequence[str], num_synthetic: int, seed: int = 0
) -> list[tuple[str, list[Span]]]:
    """Return rule-labelled excerpts whose spans cover every cue, shuffled with ``num_synthetic`` synthetic examples."""
    rng = random.Random(seed)
    labelled = [
        (text, spans)
        for text in excerpts
        if (spans := find_rule_spans(text)) and _spans_cover_all_cues(spans, text)
    ]
    words = [
        word
        for text in excerpts
        for word in text.split()
        if not re.search(CUE_PATTERN, word)
    ]
    words += [_fill_template("&", rng) for _ in range(100)]
    examples = labelled + [
        _generate_synthetic_example(words, rng) for _ in range(num_synthetic)
    ]
    rng.shuffle(examples)
    return examples


def _spans_cover_all_cues(spans: Sequence[Span], text: str) -> bool:
    return all(
        any(start <= cue.start() < end for _, start, end in spans)
        for cue in re.finditer(CUE_PATTERN, text)
    )


def _generate_synthetic_example(
    words: Sequence[str], rng: random.Random
) -> tuple[str, list[Span]]:
    def sample_context() -> str:
        start = rng.randrange(len(words))
        return "".join(
            f"{word} " for word in words[start : start + rng.choice((0, 1, 2, 2, 3))]
        )

    text, spans = "", []
    for _ in range(rng.randint(1, 3)):
        kind, prefixes, templates = (
            rng.choice(_PII_TEMPLATES) if rng.random() < 0.55 else _NON_PII_TEMPLATES
        )
        prefix = rng.choice(prefixes.split("|"))
        value = _fill_template(rng.choice(templates.split("|")), rng)
        text += sample_context() + prefix
        if kind:
            spans.append((kind, len(text), len(text) + len(value)))
        text += value + (
            '" '
            if prefix.endswith('"')
            else rng.choice((" ", " ", " ", ". ", ", ", ".\n"))
        )
    return text + sample_context(), spans


def _fill_template(template: str, rng: random.Random) -> str:
    def fill_placeholder(symbol: str) -> str:
        if symbol == "&":
            return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 9)))
        return rng.choice(_PLACEHOLDER_ALPHABETS.get(symbol, symbol))

    value = "".join(map(fill_placeholder, template.removesuffix("=")))
    return (
        f"{value}{-luhn_checksum(f'{value}0') % 10}"
        if template.endswith("=")
        else value
    )
