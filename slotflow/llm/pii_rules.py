"""Regex and checksum rules for high-confidence PII detection. Each scan is linear in the text length."""

import re
import string
from collections.abc import Iterator

Span = tuple[str, int, int]

RULE_KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP_PATTERN = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def find_rule_spans(text: str) -> list[Span]:
    """Return each kind's leftmost non-overlapping matches that pass validation, as ``(kind, start, end)``."""
    spans = list(_find_emails(text))
    for kind, pattern, is_valid in (
        ("ip", _IP_PATTERN, _is_ip),
        ("card", _CARD_PATTERN, _is_card),
        ("phone", _PHONE_PATTERN, _is_phone),
    ):
        spans += [
            (kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        ]
    return spans


def luhn_checksum(text: str) -> int:
    """Return the Luhn checksum of the digits in ``text``, which is 0 for a valid card number."""
    digits = _extract_digits(text)
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10


def _find_emails(text: str) -> Iterator[Span]:
    """Yield email spans, searching outwards from ``@`` to avoid rescanning a long word from each character."""
    prev_end = 0
    for domain in _EMAIL_DOMAIN_PATTERN.finditer(text):
        min_start = max(prev_end, text.rfind("@", prev_end, domain.start()))
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_PART_CHARS)
        )
        if start < domain.start():
            yield "email", start, domain.end()
            prev_end = domain.end()


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _is_ip(text: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in text.split("."))


def _is_card(text: str) -> bool:
    return 13 <= len(_extract_digits(text)) <= 19 and luhn_checksum(text) == 0


def _is_phone(text: str) -> bool:
    return 9 <= len(_extract_digits(text)) <= 15
