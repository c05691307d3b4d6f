"""Regex detectors for PII that is identifiable by format alone. Each runs in linear time."""

import re
import string
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc

from kerbline.llm.spans import Span

_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def passes_luhn(digits: str) -> bool:
    doubled = (2 * int(digit) for digit in digits[-2::-2])
    return (
        sum(map(int, digits[::-2])) + sum(n // 10 + n % 10 for n in doubled)
    ) % 10 == 0


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Scan backwards from each domain, since trying every start in a long word is quadratic."""
    cursor = 0
    for domain in _DOMAIN.finditer(text):
        start = cursor + len(text[cursor : domain.start()].rstrip(_MAILBOX_CHARACTERS))
        cursor = domain.start() + 1
        if start < domain.start():
            cursor = domain.end()
            yield start, cursor


def _find_ips(text: str) -> Iterator[tuple[int, int]]:
    for match in _IP.finditer(text):
        if all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in match[0].split(".")):
            yield match.span()


def _find_cards(text: str) -> Iterator[tuple[int, int]]:
    for match in _CARD.finditer(text):
        if 16 <= len(digits := _digits(match[0])) <= 19 and passes_luhn(digits):
            yield match.span()


def _find_phones(text: str) -> Iterator[tuple[int, int]]:
    return (
        match.span()
        for match in _PHONE.finditer(text)
        if 8 <= len(_digits(match[0])) <= 15
    )


# Maps each PII kind to its detector and a prefilter regex that rules out texts that cannot match.
_DETECTORS = {
    "email": (_find_emails, "@"),
    "ip": (_find_ips, r"\.[0-9]+\.[0-9]"),
    "card": (_find_cards, "(?:[0-9][ -]?){16}"),
    "phone": (_find_phones, r"\+[0-9]"),
}
KINDS = tuple(_DETECTORS)


def find_matches(texts: pa.Array) -> list[list[Span]]:
    """Return each text's matches, ordered by kind then start. Matches of one kind never overlap."""
    matches: list[list[Span]] = [[] for _ in range(len(texts))]
    for kind, (detector, prefilter) in _DETECTORS.items():
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, prefilter)
        ).to_pylist():
            matches[row] += (Span(kind, *span) for span in detector(texts[row].as_py()))
    return matches
