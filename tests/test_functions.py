import json
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, isnotnull

from tests.support import json_value
from voltlake.functions.digests import json_digest, row_digest
from voltlake.functions.exact_json import canonical_json, parse_lossless
from voltlake.functions.json_values import parsed, with_parsed_json
from voltlake.functions.names import country_from_file_name, country_from_locale
from voltlake.functions.numbers import parse_number
from voltlake.functions.times import from_micros, parse_timestamp, to_micros


@pytest.fixture
def evaluate(spark):
    def evaluate_column(column, texts):
        df = with_parsed_json(
            spark.createDataFrame([(text,) for text in texts], "text string"), "text"
        )
        return dict(df.select("text", column).collect())

    return evaluate_column


def test_integer_parsing_is_exact_and_rounds_half_away_from_zero(evaluate):
    expected = {
        " 230 ": 230,
        "+016": 16,
        "22.5": 23,
        "-0.5": -1,
        "0.4999999999999999999999": 0,
        "1e2": 100,
        "0e99": 0,
        "1e-999999999": 0,
        "9007199254740993.0": 9007199254740993,
        "9223372036854775807.4": 2**63 - 1,
        **dict.fromkeys(
            [
                "9223372036854775807.5",
                "1e999999999999",
                "",
                "7,4",
                "400 V",
                "1\n",
                "\t1",
                "١",
                "0x10",
                None,
            ]
        ),
    }
    assert evaluate(parse_number(col("text"), "bigint"), expected) == expected


def test_doubles_are_finite_or_null(evaluate):
    expected = {
        "7.4": 7.4,
        "-1E-2": -0.01,
        **dict.fromkeys(["NaN", "Infinity", "inf", "1e400", "1d", "0x1p3", "true"]),
    }
    assert evaluate(parse_number(col("text"), "double"), expected) == expected


def test_parser_accepts_only_a_single_strict_json_value(evaluate):
    valid = ["{}", " [1]\r\n", "null", '"text"', "0"]
    # Synthetic examples of malformed JSON that lenient parsers accept.
    malformed = [
        None,
        "",
        "[1",
        "[1]]",
        "[1],2",
        "{} {}",
        "[1,]",
        "{'a':1}",
        "[NaN]",
        "[01]",
        "[01e5]",
        '{"a":1,1e400:2}',
        '{},"voltlake: end of text"] junk',
        "\ufeff[]",
        '["\t"]',
        "[]\0",
    ]
    expected = dict.fromkeys(valid, True) | dict.fromkeys(malformed, False)
    assert evaluate(isnotnull("parsed"), expected) == expected


def test_blank_values(evaluate):
    blank = ["null", '""', "0", "0.00", "-0", "0e5", "false", "[]", "{ }"]
    non_blank = ['"0"', '" "', '"false"', '"[]"', '"null"', "-1", "true", "[0]"]
    expected = dict.fromkeys(blank, True) | dict.fromkeys(non_blank, False)
    assert evaluate(parsed().is_blank(), expected) == expected


def test_field_lookup_is_case_sensitive_and_supports_special_characters(evaluate):
    key = 'it\'s "a.b" `[0]`'
    expected = {
        json.dumps({key: {"id": 1, "ID": 2}}): "2",
        json.dumps({key: [{"ID": 2}]}): None,
        "5": None,
    }
    assert evaluate(parsed().at(key, "ID").text(), expected) == expected


def test_only_json_booleans_read_as_booleans(evaluate):
    expected = {"true": True, "false": False, '"true"': None, "1": None, "null": None}
    assert evaluate(parsed().read("boolean"), expected) == expected


def test_timestamp_round_trip_preserves_wall_clock_time(evaluate):
    expected = {
        "2025-03-30T02:30:00Z": datetime(2025, 3, 30, 2, 30),
        "1500-01-01T00:00:01Z": datetime(1500, 1, 1, 0, 0, 1),
        **dict.fromkeys(
            [
                "2023-02-29T00:00:00Z",
                "2024-01-01T24:00:00Z",
                "2024-01-01",
                "2024-01-01T00:00:00+01:00",
            ]
        ),
    }
    assert (
        evaluate(from_micros(to_micros(parse_timestamp(col("text")))), expected)
        == expected
    )


def test_extracts_country_codes_from_file_names_and_locales(evaluate):
    files = {
        "pois_DE.json": "DE",
        **dict.fromkeys(
            ["pois_de.json", "pois_all.json", "pois_DE.json.tmp", "pois_DE.json\n"]
        ),
    }
    assert evaluate(country_from_file_name("text"), files) == files
    locales = {
        "de_DE": "DE",
        "zh_Hant_TW": "TW",
        "C": "C",
        "de_DE.UTF-8": "DE.UTF-8",
        "fr_": None,
        "": None,
        None: None,
    }
    assert evaluate(country_from_locale("text"), locales) == locales


def test_json_digest_ignores_only_formatting_differences(evaluate):
    groups = [
        [
            '{"a":100,"b":"é/"}',
            '{ "b": "\\u00e9\\/", "a": 1e2 }',
            '{"a":100.000,"b":"é/"}',
        ],
        ["[10000000,0.0000001,0]", "[1E7,1e-7,-0e0]", "[1.0e+7,0.00000010,-0.0]"],
        ["[1" + "0" * 45 + "]", "[1e45]"],
        *(
            [text]
            for text in (
                '["1.0E7"]',
                '["10000000"]',
                '["\\"1.0"]',
                '["\\"1"]',
                "[1,2]",
                "[2,1]",
                '["2",1]',
            )
        ),
        *(
            [text]
            for text in (
                "{}",
                '{"a":null}',
                "[9007199254740993]",
                "[9007199254740992]",
                "[true]",
                "[1]",
            )
        ),
    ]
    digests = evaluate(
        json_digest("text"), [text for group in groups for text in group]
    )
    assert [len({digests[text] for text in group}) for group in groups] == [1] * len(
        groups
    )
    assert len(set(digests.values())) == len(groups)


NUMBERS = st.integers(-(10**15), 10**15) | st.floats(
    allow_nan=False, allow_infinity=False
)
JSON_VALUES = st.recursive(
    st.none() | st.booleans() | NUMBERS | st.text(),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(st.text(max_size=3), children, max_size=3),
    max_leaves=8,
)


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(values=st.lists(JSON_VALUES, min_size=30, max_size=30))
def test_canonical_json_preserves_value(spark, values):
    df = spark.createDataFrame(
        [(json.dumps(value),) for value in values], "text string"
    )
    for text, canonical in df.select(
        "text", canonical_json(parse_lossless("text"))
    ).collect():
        assert json_value(canonical) == json_value(text)


def test_equal_numbers_share_one_lossless_canonical_form(evaluate):
    texts = [
        f"{sign}{digits}{fraction}{exponent}"
        for sign in ("", "-")
        for digits in ("0", "1", "10", "9" * 38, "1" + "0" * 38)
        for fraction in ("", ".0", ".10", "." + "0" * 37 + "1", "." + "0" * 38 + "1")
        for exponent in ("", "e0", "E+1", "e-1", "e37", "e38", "e-38", "e-39", "e-400")
    ]
    canonical = evaluate(canonical_json(parse_lossless("text")), texts)
    assert all(json_value(canonical[text]) == json_value(text) for text in texts)
    assert len(set(canonical.values())) == len(set(map(json_value, texts)))


def test_row_digest_depends_on_values_but_not_on_column_order_or_json_formatting(spark):
    timestamp = datetime(2025, 1, 1)
    rows = [
        ("x", None, '{"a":1,"b":2}', timestamp),
        ("x", None, '{"b": 2, "a": 1.0}', timestamp),
        (None, "x", '{"a":1,"b":2}', timestamp),
        ("x", None, '{"a":1,"b":2}', timestamp.replace(microsecond=1)),
    ]
    df = spark.createDataFrame(
        rows, "a string, b string, raw_json string, at timestamp_ntz"
    )
    digests, reordered_digests = zip(
        *df.select(row_digest(df.columns), row_digest(df.columns[::-1])).collect()
    )
    assert digests == reordered_digests
    assert digests[0] == digests[1] and len(set(digests)) == 3
