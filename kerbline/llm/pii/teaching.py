"""Synthetic training data for an unlabelled corpus.

Pattern matches provide some labels. For the rest, synthetic person names, numbers and non-person
names are inserted into the texts: first with a context cue that identifies them, then again
without one. Names are also generated in lists, signatures and headings.
"""

import random
import re
import string
from collections.abc import Sequence

import pyarrow as pa

from kerbline.llm.pii import patterns
from kerbline.llm.spans import Span

# Phrases that introduce a person or a phone number, in English, German, French and Spanish.
NAME_CUES = (
    "my name is",
    "dear",
    "Dear",
    "Mr.",
    "Mrs.",
    "Ms.",
    "Dr.",
    "Prof.",
    "name:",
    "signed by",
    "written by",
    "please contact",
    "regards,",
    "mein Name ist",
    "Herr",
    "Frau",
    "je m'appelle",
    "Monsieur",
    "Madame",
    "me llamo",
    "Señor",
    "Señora",
)
PHONE_CUES = (
    "phone:",
    "call me at",
    "call",
    "tel.",
    "mobile:",
    "fax:",
    "Telefon:",
    "teléfono:",
)
# Phrases that introduce non-PII names and numbers (negative examples).
NON_PERSON_CUES = (
    "in",
    "the",
    "near",
    "under the",
    "of",
    "and",
    "is",
    "by",
    "von",
    "der",
    "de",
    "la",
)
NUMBER_CUES = ("order", "version", "page", "invoice", "since", "no.", "item", "total:")
# Titles used in name lists and signatures, and the phrases that introduce each.
TITLES = ("Mr.", "Mrs.", "Ms.", "Dr.", "Prof.", "Herr", "Frau", "Madame", "Señor")
LIST_CUES = (
    "Dear",
    "To:",
    "Cc:",
    "Authors:",
    "written by",
    "signed by",
    "please contact",
)
CLOSINGS = (
    "Regards,",
    "Kind regards,",
    "Sincerely,",
    "Grüße",
    "Cordialement,",
    "Saludos,",
)

_SYLLABLES = [onset + vowel for onset in "bcdfghjklmnprstvwz" for vowel in "aeiou"]

# (cue, value, kind). The kind is None if the value is not PII or the patterns will label it.
_Mention = tuple[str, str, str | None]
# A mention whose cue starts with one of these directly follows the previous one, cue unchanged.
_CONTINUATION_CHARS = (",", ";", " ", "\n")


def generate_training_examples(
    base_texts: Sequence[str], seed: int = 0
) -> list[tuple[str, list[Span]]]:
    """Insert synthetic mentions into each base text and return it with its PII spans."""
    rng = random.Random(seed)
    inline_generators = (
        _person_mentions,
        _person_mentions,
        _non_person_mentions,
        _non_person_mentions,
        _phone_mentions,
        _number_mentions,
        _pattern_mentions,
        _repeated_word_mentions,
    )
    block_generators = (
        _person_list_mentions,
        _person_list_mentions,
        _non_person_list_mentions,
        _signature_mentions,
        _heading_mentions,
    )
    examples = [
        _insert_mentions(
            base_text,
            [
                rng.choice(generators)(rng)
                for generators in (*[inline_generators] * 4, block_generators)
            ],
            rng,
        )
        for base_text in base_texts
    ]
    matches = patterns.find_matches(
        pa.array([text for text, _ in examples], pa.string())
    )
    return [
        (text, spans + pattern_spans)
        for (text, spans), pattern_spans in zip(examples, matches)
    ]


def generate_filler_text(rng: random.Random, n_sentences: int = 12) -> str:
    """Generate random sentences to use as a base text when the corpus has too few texts."""
    sentences = (
        [_random_word(rng) for _ in range(rng.randint(3, 14))]
        for _ in range(n_sentences)
    )
    return " ".join(" ".join(sentence).capitalize() + "." for sentence in sentences)


def _insert_mentions(
    base_text: str, mention_lists: list[list[_Mention]], rng: random.Random
) -> tuple[str, list[Span]]:
    positions = [match.start() for match in re.finditer(r"[.,]?\s", base_text)]
    rng.shuffle(positions)
    insertions: list[tuple[int, list[_Mention]]] = []
    for groups in map(_group_mentions, mention_lists):
        insertions += zip(sorted(positions[: len(groups)]), groups)
        del positions[: len(groups)]

    text, spans, cursor = "", [], 0
    for position, group in sorted(insertions):
        position += base_text[position] in ".," and rng.random() < 0.5
        text = text + base_text[cursor:position]
        cursor = position
        for cue, value, kind in group:
            text += cue + value
            if kind:
                spans.append(Span(kind, len(text) - len(value), len(text)))
    return text + base_text[cursor:], spans


def _group_mentions(mentions: list[_Mention]) -> list[list[_Mention]]:
    """Group contiguous mentions and pad the first cue of each group with spaces."""
    groups: list[list[_Mention]] = []
    for cue, value, kind in mentions:
        if cue.startswith(_CONTINUATION_CHARS):
            groups[-1].append((cue, value, kind))
        else:
            groups.append([(f" {cue}{' ' * bool(cue)}", value, kind)])
    return groups


def _random_word(rng: random.Random) -> str:
    return "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))).capitalize()


def _random_digits(rng: random.Random, template: str) -> str:
    return re.sub("#", lambda _: rng.choice(string.digits), template)


def _repeat_mentions(
    rng: random.Random, variants: Sequence[str], kind: str | None
) -> list[_Mention]:
    return [
        ("", rng.choice(variants), kind)
        for _ in range(rng.choice((0, 0, 1, 1, 2, 3, 6)))
    ]


def _proper_name_mentions(
    rng: random.Random, cue: str, kind: str | None
) -> list[_Mention]:
    words = [_random_word(rng) for _ in range(rng.choice((1, 2, 2)))]
    return [
        (cue, " ".join(words), kind),
        *_repeat_mentions(rng, [*words, " ".join(words)], kind),
    ]


def _person_mentions(rng: random.Random) -> list[_Mention]:
    return _proper_name_mentions(rng, rng.choice(NAME_CUES), "name")


def _non_person_mentions(rng: random.Random) -> list[_Mention]:
    return _proper_name_mentions(
        rng, rng.choice(("", rng.choice(NON_PERSON_CUES))), None
    )


def _random_words(rng: random.Random, min_words: int, max_words: int) -> str:
    return " ".join(_random_word(rng) for _ in range(rng.randint(min_words, max_words)))


def _list_mentions(
    rng: random.Random, cue: str, kind: str | None, titled: bool
) -> list[_Mention]:
    separator = rng.choice((", ", ", ", ", ", "; ", ",\n"))
    last_separator = rng.choice(
        (separator, " and ", rng.choice((", and ", " und ", " et ", " y ")))
    )
    names = [
        _proper_name_mentions(rng, prefix + f"{rng.choice(TITLES)} " * titled, kind)
        for prefix in (
            " " * bool(cue),
            *[separator] * rng.randint(0, 4),
            last_separator,
        )
    ]
    opening = [("", cue, None)] * bool(cue)
    return [*opening, *(name[0] for name in names), *rng.choice(names)[1:]]


def _person_list_mentions(rng: random.Random) -> list[_Mention]:
    return _list_mentions(rng, rng.choice(LIST_CUES), "name", titled=rng.random() < 0.3)


def _non_person_list_mentions(rng: random.Random) -> list[_Mention]:
    return _list_mentions(
        rng, rng.choice(("", rng.choice(NON_PERSON_CUES))), None, titled=False
    )


def _signature_mentions(rng: random.Random) -> list[_Mention]:
    """Generate a signature: a closing, a name, and lines for a job title, company or address."""
    title = rng.choice(("", f"{rng.choice(TITLES)} "))
    name, *repeats = _proper_name_mentions(
        rng, rng.choice(("\n", "\n", "\n\n")) + title, "name"
    )
    lines = [("\n", _random_words(rng, 1, 3), None) for _ in range(rng.randint(0, 3))]
    return [("", rng.choice(CLOSINGS), None), name, *lines, *repeats]


def _heading_mentions(rng: random.Random) -> list[_Mention]:
    """Generate a heading of capitalised words, sometimes followed by a person's name."""
    heading = _random_words(rng, 3, 12)
    if rng.random() < 0.5:
        return [
            ("", heading, None),
            *_proper_name_mentions(rng, f" {rng.choice(TITLES)} ", "name"),
        ]
    return [("", rng.choice((heading, heading.upper())), None)]


def _repeated_word_mentions(rng: random.Random) -> list[_Mention]:
    word = _random_word(rng) + rng.choice(("", "", ",", "."))
    return [("", " ".join([word] * rng.randint(2, 6)), None)]


def _phone_mentions(rng: random.Random) -> list[_Mention]:
    local_number = _random_digits(
        rng, rng.choice(("###-####", "### ####", "###-###-####", "#######"))
    )
    if rng.random() < 0.4:
        first_mention = (
            "",
            _random_digits(rng, rng.choice(("+# (###) ", "+## "))) + local_number,
            None,
        )
    else:
        first_mention = rng.choice(PHONE_CUES), local_number, "phone"
    return [first_mention, *_repeat_mentions(rng, [local_number], "phone")]


def _number_mentions(rng: random.Random) -> list[_Mention]:
    templates = (
        "###-####",
        "### ####",
        "###-###-####",
        "#######",
        "####",
        "#.#.##",
        "#" * 16,
    )
    number = _random_digits(rng, rng.choice(templates))
    cue = rng.choice(("", rng.choice(NUMBER_CUES)))
    return [(cue, number, None), *_repeat_mentions(rng, [number], None)]


def _pattern_mentions(rng: random.Random) -> list[_Mention]:
    """Generate pattern-detectable PII, plus repeat mentions of the card's last four digits."""
    card_prefix = _random_digits(rng, "4" + "#" * 14)
    card = next(
        card_prefix + digit
        for digit in string.digits
        if patterns.passes_luhn(card_prefix + digit)
    )
    return [
        (
            "",
            f"{_random_word(rng)}.{_random_word(rng)}@{_random_word(rng)}.example".lower(),
            None,
        ),
        ("", ".".join(str(rng.randrange(256)) for _ in range(4)), None),
        ("", rng.choice(("", " ", "-")).join(re.findall("....", card)), None),
        *_repeat_mentions(rng, [card[-4:]], "card"),
    ]
