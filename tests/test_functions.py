"""Tests comparing column functions with Python's stdlib parsers. Malformed inputs are synthetic."""

import json
import math
import random
from datetime import datetime
from urllib.parse import unquote

import pytest
from pyspark.sql import Column
from pyspark.sql.functions import array

from kerbline.functions import clock, geo, json_text, urls
from kerbline.transit import parsing
from tests.building import make_df

JSON_TEXTS = [
    '{"a": 1, "b": [1.5e3, -0.2, {"c": "x"}], "d": "q\\"\\u00e9\\\\", "e2": null, "f": false}',
    '[{"id": 10}, "12", 12, null, [], "", true, "a\\nb"]',
    ' {"k": {"k": "v: 1"}, "": -10} ',
]


def evaluate(spark, texts: list[str | None], column: Column) -> list:
    rows = (
        make_df(spark, "text STRING", [(text,) for text in texts])
        .select(column)
        .collect()
    )
    return [row[0] for row in rows]


def generate_mutated_json(count: int) -> list[str]:
    """Return JSON samples with up to two single-character edits each, plus fixed invalid cases."""
    rng, texts = random.Random(1), []
    for _ in range(count):
        text = rng.choice(JSON_TEXTS)
        for _ in range(rng.randrange(3)):
            index = rng.randrange(len(text) + 1)
            inserted = rng.choice(["", *'"\\{}[],:.-+e01 \tx'])
            text = text[:index] + inserted + text[index + rng.randrange(2) :]
        texts.append(text)
    return [
        *texts,
        "",
        "NaN",
        '{"a": NaN}',
        '{"a": 1,}',
        "[1,]",
        "{} {}",
        "{},{}",
        "[],[]",
        "][",
    ]


def parse_strict_json(text: str) -> object:
    """Parse ``text`` as strict JSON, returning None if it is malformed."""
    try:
        return json.loads(text, parse_constant=int)
    except ValueError:
        return None


def json_type(value: object) -> str:
    type_names = {
        type(None): "null",
        bool: "boolean",
        str: "string",
        list: "array",
        dict: "object",
    }
    return type_names.get(type(value), "number")


def test_parse_timestamp_accepts_only_supported_formats(spark):
    valid_cases = {
        "2025-11-03T08:05:09Z": datetime(2025, 11, 3, 8, 5, 9),
        "2025-11-03 23:59:59": datetime(2025, 11, 3, 23, 59, 59),
        "2024-02-29T00:00:00.5": datetime(2024, 2, 29, 0, 0, 0, 500_000),
        "1969-12-31 23:59:59.999999Z": datetime(1969, 12, 31, 23, 59, 59, 999_999),
    }
    invalid_inputs = [
        *(
            None,
            "",
            "2025-11-03",
            "2025-11-03T08:05",
            "2025-02-29T08:00:00",
            "2025-1-03T08:00:00",
        ),
        *("2025-11-03T24:00:00", "2025-11-03T08:00:60", "2025-11-03T08:00:00.1234567"),
        *("2025-11-03T08:00:00.", "2025-11-03T08:00:00+02:00", "2025-11-03t08:00:00z"),
        *(" 2025-11-03T08:00:00", "2025-11-03T08:00:00\n", "2025-11-03T08:00:00ZZ"),
    ]
    timestamps = evaluate(
        spark, [*valid_cases, *invalid_inputs], clock.parse_timestamp("text")
    )
    assert timestamps == [*valid_cases.values(), *[None] * len(invalid_inputs)]


def test_operating_hours_run_from_6am_to_1am(spark):
    times = ["00:59:59.999999", "01:00:00", "05:59:59", "06:00:00", "23:59:59"]
    is_operating = clock.in_operating_hours("to_timestamp_ntz('2025-11-03 ' || text)")
    assert evaluate(spark, times, is_operating) == [True, False, False, True, True]


def test_weekend_flag_and_hhmm_formatting(spark):
    days = ["2025-11-07", "2025-11-08", "2025-11-09", "2025-11-10", None]
    assert evaluate(spark, days, clock.is_weekend("date(text)")) == [0, 1, 1, 0, 0]
    minutes = ["0", "485", "1460"]
    assert evaluate(spark, minutes, clock.format_hhmm("int(text)")) == [
        "00:00",
        "08:05",
        "24:20",
    ]


@pytest.mark.parametrize(
    "places, degrees",
    [
        ((0, 179.5, 0, -179.5), 1),
        ((89, 0, 89, 180), 2),
        ((47.1, 28.8, -47.1, -151.2), 180),
    ],
)
def test_distance_handles_antimeridian_pole_and_antipodes(spark, places, degrees):
    pair_df = make_df(spark, "a DOUBLE, b DOUBLE, c DOUBLE, d DOUBLE", [places])
    metres = pair_df.select(
        geo.distance_m(geo.Position("a", "b"), geo.Position("c", "d"))
    ).first()[0]
    assert metres == pytest.approx(6_371_000 * math.radians(degrees))


def test_object_and_array_checks_accept_only_valid_json(spark):
    texts = generate_mutated_json(1500)
    checks = array(
        json_text.is_object("text"),
        json_text.object_fields("text", "a INT").isNotNull(),
        json_text.is_array("text"),
    )
    for text, actual in zip(texts, evaluate(spark, texts, checks)):
        value_type = json_type(parse_strict_json(text))
        assert actual == [
            value_type == "object",
            value_type == "object",
            value_type == "array",
        ], text


def test_array_elements_preserves_values(spark):
    texts = [
        text
        for text in generate_mutated_json(600)
        if isinstance(parse_strict_json(text), list)
    ]
    texts += [text.replace("[", "[" + "[" * 30 + "]" * 30 + ",", 1) for text in texts]
    for text, elements in zip(
        texts, evaluate(spark, texts, json_text.array_elements("text"))
    ):
        assert [json.loads(element) for element in elements] == json.loads(text), text


@pytest.mark.parametrize("depth", [0, 1, 2, 30])
def test_array_elements_preserves_precision_at_any_sibling_depth(spark, depth):
    nested = '[1.50, {"k": ' * depth + '"],{"' + " } ]" * depth
    elements = [
        '{"x": 0.12345678901234567890123, "s": "]}"}',
        nested,
        '{"y":1e400}',
        '"\\u0219"',
    ]
    text = f" [ {' , '.join(elements)} ]\n"
    assert evaluate(spark, [text, "[ ]"], json_text.array_elements("text")) == [
        elements,
        [],
    ]


def test_string_field_preserves_non_string_values_verbatim(spark):
    values = [
        "8.10",
        "1e2",
        "1762243200.5",
        "-0",
        "1e400",
        "-1E-2",
        '[1.0, {"s": [2.50, 3]}]',
    ]
    texts = [
        f'{{"s": 1.0, "o": {{"s": 2.0}}, "\\u0073" : {value} , "S": 3.0}}'
        for value in values
    ]
    texts += ['{"s": "8.10"}', '{"s": "\\"\\u0219"}']
    actual = evaluate(spark, texts, json_text.object_fields("text", "s STRING")["s"])
    assert actual == [*values, "8.10", '"ș']


def test_object_members_preserves_values(spark):
    texts = [
        t
        for t in ["{ }", *generate_mutated_json(600)]
        if isinstance(parse_strict_json(t), dict)
    ]
    for text, members in zip(
        texts, evaluate(spark, texts, json_text.object_members("text"))
    ):
        assert {key: json.loads(value) for key, value in members.items()} == json.loads(
            text
        ), text


def test_mask_values_preserves_validity_keys_and_types(spark):
    def infer_types(text: str) -> object:
        value = parse_strict_json(text)
        if isinstance(value, dict):
            return {key: json_type(field) for key, field in value.items()}
        return json_type(value)

    texts = generate_mutated_json(3000)
    for text, masked in zip(
        texts, evaluate(spark, texts, json_text.mask_values("text"))
    ):
        assert infer_types(masked) == infer_types(text), text
    same_schema_texts = ['{"a": "x", "b": -1.5e3}', '{"a": "", "b": 20}']
    assert set(evaluate(spark, same_schema_texts, json_text.mask_values("text"))) == {
        '{"a": "0", "b": 0}'
    }


def test_type_mismatch_nulls_only_the_affected_field(spark):
    cases = {
        '{"n": 1, "x": 2, "s": "\\u0219"}': (1, 2.0, "ș"),
        '{"n": "1", "x": "2.5", "s": 12}': (None, None, "12"),
        '{"n": 1.0, "x": "NaN", "s": false}': (None, None, "false"),
        '{"n": 1e2, "x": 1e999, "s": [1,{"a":2}]}': (None, None, '[1,{"a":2}]'),
        '{"n": 2147483648, "x": {"x": 1}, "s": ""}': (None, None, ""),
        '{"n": [5], "x": -1e-2, "S": "other case"}': (None, -0.01, None),
        '{"inner": {"n": 3}, "x": "", "s": null}': (None, None, None),
    }
    raw_df = make_df(spark, "raw_json STRING", [(text,) for text in cases])
    parsed_df = parsing.with_parsed_fields(raw_df, "n INT, x DOUBLE, s STRING").filter(
        "is_object"
    )
    assert {row.raw_json: (row.n, row.x, row.s) for row in parsed_df.collect()} == cases


def test_links_resolve_against_the_site_root(spark):
    cases = {
        "a/b.pdf": "https://x.org/a/b.pdf",
        "/a/./b/../c.pdf?v=../1#p": "https://x.org/a/c.pdf?v=../1#p",
        "../../A%20b.PDF": "https://x.org/A%20b.PDF",
        "//cdn.org/a/..": "https://cdn.org/",
        "http://y.org/a//b/../c": "http://y.org/a//c",
        "mailto:someone@example.org": "mailto:someone@example.org",
        "?file=a.pdf": "https://x.org/?file=a.pdf",
        "a/..b/.c": "https://x.org/a/..b/.c",
    }
    assert evaluate(spark, [*cases], urls.resolve("'https://x.org'", "text")) == [
        *cases.values()
    ]


def test_file_names_are_percent_decoded_once(spark):
    rng = random.Random(2)
    tokens = [
        "a",
        "+",
        "/",
        "%",
        "%2",
        "%20",
        "%2F",
        "%25",
        "%C8%99",
        "%C8",
        "%ED%A0%80",
        "ș",
        "?",
    ]
    hrefs = ["".join(rng.choices(tokens, k=5)) for _ in range(500)]
    expected_names = [unquote(href.rpartition("/")[2]) for href in hrefs]
    assert evaluate(spark, hrefs, urls.file_name("text")) == expected_names
