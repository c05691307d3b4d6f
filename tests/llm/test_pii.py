"""Tests for PII detection and redaction. All names, addresses and numbers are synthetic."""

import hashlib
import itertools
import random
import re
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from kerbline.llm import queries
from kerbline.llm.pii import patterns, teaching
from kerbline.llm.pii.crf import Edges, Graph, RandomField
from kerbline.llm.pii.tagger import Tagger
from tests.building import make_df
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    generate_text,
    read_rows,
    with_conflicting_columns,
)


def is_luhn_valid(digits: list[int]) -> bool:
    return (
        sum(sum(divmod(d * (1 + n % 2), 10)) for n, d in enumerate(reversed(digits)))
        % 10
        == 0
    )


def extract_digits(text: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", text)]


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda ip: max(map(int, ip.split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda c: 16 <= len(extract_digits(c)) <= 19
        and is_luhn_valid(extract_digits(c)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda phone: 8 <= len(extract_digits(phone)) <= 15,
    ),
}


def find_reference_spans(text: str) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def make_training_examples(seed: int, count: int) -> list[tuple]:
    rng = random.Random(seed)
    return teaching.generate_training_examples(
        [teaching.generate_filler_text(rng) for _ in range(count)], seed
    )


def added(tagger: Tagger, texts: list[str]) -> list[list[tuple]]:
    return tagger.added(texts, patterns.find_matches(pa.array(texts)))


@pytest.fixture(scope="module")
def tagger() -> Tagger:
    return Tagger.fit(make_training_examples(seed=1, count=600))


def test_patterns_match_reference_regexes():
    rng = random.Random(0)
    parts = [
        *"@@...+- (a",
        "é",
        "1",
        "25",
        "256",
        "007",
        "1.2.",
        "4111111111111111",
        "b.c",
        "+1",
    ]
    texts = ["".join(rng.choices(parts, k=30)) for _ in range(4000)]
    expected = [find_reference_spans(text) for text in texts]
    assert patterns.find_matches(pa.array(texts)) == expected
    assert {span[0] for spans in expected for span in spans} == set(patterns.KINDS)


def test_patterns_handle_long_character_runs():
    text = "a" * 500_000 + "@ " + "0" * 500_000 + " x " + "0" * 5000 + "1.2.3.4"
    assert patterns.find_matches(pa.array([text])) == [
        [("ip", len(text) - 5007, len(text))]
    ]


@pytest.mark.parametrize("looped, tolerance", [(False, 1e-5), (True, 0.02)])
def test_belief_propagation_matches_brute_force_marginals(looped, tolerance):
    rng = np.random.default_rng(0)
    weights = rng.normal(size=(3, 4))
    couplings = rng.normal(size=(2, 3, 3)) / 2
    crf = RandomField(np.arange(4), weights, couplings, sweeps=8)
    skip_edges = np.array([[0], [3]])[:, : int(looped)]
    edges = [Edges(np.arange(3), np.arange(1, 4), False), Edges(*skip_edges, True)]

    exact = np.zeros((3, 4))
    for labels in map(np.array, itertools.product(range(3), repeat=4)):
        edge_scores = (
            t[labels[e.left], labels[e.right]].sum()
            for t, e in zip(crf.couplings, edges)
        )
        exact[labels, range(4)] += np.exp(
            crf.weights[labels, range(4)].sum() + sum(edge_scores)
        )
    marginals = crf.marginals(Graph(np.zeros(4, int), np.arange(4)[None], edges))
    assert marginals == pytest.approx(exact / exact.sum(axis=0), abs=tolerance)


def test_detects_held_out_spans_and_recall_depends_on_skip_edges(tagger):
    held_out = make_training_examples(seed=2, count=300)
    texts = [text for text, _ in held_out]
    expected = {
        (n, s)
        for n, (t, spans) in enumerate(held_out)
        for s in {*spans} - {*find_reference_spans(t)}
    }

    def precision_and_recall(model: Tagger) -> tuple[float, float]:
        predicted = {
            (n, span) for n, spans in enumerate(added(model, texts)) for span in spans
        }
        return len(predicted & expected) / len(predicted), len(
            predicted & expected
        ) / len(expected)

    chain_only = (
        tagger.field.couplings * np.array([1, 1, 0, 0], np.float32)[:, None, None]
    )
    assert min(precision_and_recall(tagger)) > 0.88
    assert (
        precision_and_recall(Tagger(replace(tagger.field, couplings=chain_only)))[1]
        < 0.5
    )


def test_name_labels_propagate_only_within_a_document(tagger):
    suffix = (
        f"{generate_text(1, 3000)} then Ostravel left, and later Östravel came back"
    )
    texts = [
        f"they met Dr. Ilinca Ostravel there {suffix}",
        f"they met in Ostravel there {suffix}",
    ]
    tagged = [
        [text[a:b] for _, a, b in spans]
        for text, spans in zip(texts, added(tagger, texts))
    ]
    assert tagged == [["Ilinca Ostravel", "Ostravel", "Östravel"], []]


def extract_tagged_text(tagger: Tagger, text: str) -> list[str]:
    return [text[start:end] for _, start, end in added(tagger, [text])[0]]


def test_detects_every_name_in_a_list(tagger):
    # These names are fictional.
    assert extract_tagged_text(tagger, "Dear Mr. John Smith, Mrs. Jane Doe") == [
        "John Smith",
        "Jane Doe",
    ]
    names = [
        "Ilinca Ostravel",
        "Tamsin Velloway",
        "Corvin Maddox",
        "Petra Lindqvist",
        "Oren Halv",
    ]
    assert (
        extract_tagged_text(
            tagger, f"written by {', '.join(names[:-1])} and {names[-1]} at home"
        )
        == names
    )
    assert extract_tagged_text(tagger, f"To: {'; '.join(names)}") == names


@pytest.mark.parametrize("title", ["Dr. ", ""])
def test_detects_name_in_signature_block_and_later_mentions(tagger, title):
    # This signature is fictional.
    signature = f"Regards,\n{title}Ilinca Ostravel\nSenior Engineer\nAcme Corp"
    assert extract_tagged_text(tagger, signature) == ["Ilinca Ostravel"]
    text_with_mention = f"{signature}\n{generate_text(1, 300)} then Ostravel left"
    assert extract_tagged_text(tagger, text_with_mention) == [
        "Ilinca Ostravel",
        "Ostravel",
    ]


def test_tags_only_person_names_in_long_capitalised_sequences(tagger):
    # This heading and the person named are fictional.
    heading = "Annual Report Of The Northern Harbour Transport Authority"
    places = "we saw Paris, Berlin, Madrid, Rome, Vienna, Lisbon, Oslo and Prague"
    assert added(tagger, [heading, heading.upper(), places]) == [[], [], []]
    assert extract_tagged_text(tagger, f"{heading} Honours Herr Corvin Maddox") == [
        "Corvin Maddox"
    ]


def test_redact_handles_duplicate_null_and_empty_rows(spark, tagger):
    rows = [(1, "😀 write to a@b.example now")] * 2 + [
        (None, "at 10.0.0.1"),
        (2, None),
        (3, ""),
    ]
    docs = with_conflicting_columns(make_df(spark, DOCUMENT_SCHEMA, rows + [(4, "?!")]))
    redacted = tagger.redact(docs.repartition(6)).orderBy("doc_id")
    assert redacted.columns == docs.columns
    texts = [row.text for row in redacted.collect()]
    assert texts == ["at [IP]", *["😀 write to [EMAIL] now"] * 2, None, "", "?!"]


def test_tagger_trains_from_labelled_dataframe(spark):
    names = [generate_text(n, 1).capitalize() + "ov" for n in range(60)]
    rows = [
        (f"the patient {name} rests", [("name", 12, 12 + len(name))]) for name in names
    ]
    rows += [(f"the river {name} flows", None) for name in names]
    schema = "text STRING, spans ARRAY<STRUCT<kind: STRING, start: INT, end: INT>>"
    model = Tagger.from_labels(make_df(spark, schema, rows))
    texts = ["the patient Quill rests", "the river Quill flows"]
    assert added(model, texts) == [[("name", 12, 17)], []]


def test_pii_query_preserves_base_spans_with_few_false_positives(spark, medium_dir):
    rows_by_id = {
        row.doc_id: row for row in queries.personal_data(spark, medium_dir).collect()
    }
    docs_with_extra_spans = 0
    for document in read_rows(medium_dir):
        base_spans = [
            ":".join(map(str, span)) for span in find_reference_spans(document["text"])
        ]
        row = rows_by_id[document["doc_id"]]
        assert (
            row.base_sha256 == hashlib.sha256(",".join(base_spans).encode()).hexdigest()
        )
        assert sum(row[1:5]) == len(base_spans) and set(base_spans) <= set(
            row.spans.split(",")
        )
        docs_with_extra_spans += row.spans != ",".join(base_spans)
    assert docs_with_extra_spans <= len(rows_by_id) / 200
