"""Tests for parsing JSON lines into documents and reviews. Inputs are synthetic and often deliberately malformed."""

from __future__ import annotations

import json
import random

import pytest
from pyspark.errors import PySparkException

from liftline.operators import documents, feedback, tags
from tests.builders import A, B, make_feedback_export, make_dataframe
from tests.comparison import assert_rows, collect_rows


def make_feedback_lines_df(spark, texts):
    return make_dataframe(spark, "feedback_lines", make_feedback_export(texts))


def get_reference_status(text: str) -> str:
    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    try:
        return (
            "loaded"
            if isinstance(json.loads(text, parse_constant=reject_constant), dict)
            else "not_object"
        )
    except ValueError:
        return "malformed" if text.strip(" \t\r\n") else "blank"


def test_line_status_matches_python_json_parser(spark):
    rng = random.Random(0)
    fragments = [
        '{"a":1}',
        '{"a":',
        *"{}[],:",
        '"a"',
        '"',
        *"1-0",
        ".5",
        "e3",
        "null",
        "NaN",
        " ",
        "\n",
        "\\",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(5))) for _ in range(6000)]
    texts += ['{"a":1,"a":{"b":1,"b":2}}', "{'a':1}", '{"a":1,}', '{"a":"\t"}']
    texts += ["\ufeff{}", "\x0c", "{} // note", '{"":1e999}']
    parsed_df = documents.parse_lines(make_feedback_lines_df(spark, texts)).select(
        "line_text", "status"
    )
    assert_rows(parsed_df, [(text, get_reference_status(text)) for text in texts])


def read_field(spark, name: str, values: list[str]) -> list:
    reviews_df = documents.parse_reviews(
        make_feedback_lines_df(spark, [f'{{"{name}": {value}}}' for value in values])
    )
    return [
        value for _, value in sorted(collect_rows(reviews_df.select("line_id", name)))
    ]


FIELD_CASES = {
    "star_rating": {
        "4": 4,
        '"4"': 4,
        "2.5": 3,
        "-2.5": -3,
        '"3.5"': 4,
        "0.49999999999999994": 0,
        "2.4999999999999999999": 2,
        "1e2": 100,
        '"1e-999999999"': 0,
        "2147483647.4": 2147483647,
        "2147483647.5": None,
        "-2147483648": -2147483648,
        "1e999": None,
        '" 4"': None,
        '"4\\n"': None,
        '"+4"': None,
        '"4d"': None,
        '"five"': None,
        "true": None,
        "[4]": None,
        "null": None,
        '1, "star_rating": 2, "Star_Rating": 3': 2,
    },
    "time_to_convert_seconds": {
        "7": 7.0,
        '"7.25"': 7.25,
        "1.7415653007238884E+09": 1741565300.7238884,
        "0.1234567890123456789012345": 0.12345678901234568,
        "1e999": None,
        '"Infinity"': None,
        '"NaN"': None,
        '{"$numberDouble": "NaN"}': None,
    },
    "comment_text": {
        r'" café 😀\n\\"': " café \U0001f600\n\\",
        '""': "",
        '"null"': "null",
        "null": None,
        "4.0": "4.0",
        "1e400": "1e400",
        "-0.0001": "-0.0001",
        '[10.0001, "0.0001 \\" 1e400", 123456789.5]': '[10.0001,"0.0001 \\" 1e400",123456789.5]',
        "false": "false",
        '{"z": 1, "a": [true, null]}': '{"z":1,"a":[true,null]}',
        '"first", "comment_text": null': None,
        '"first", "comment_text": [2]': "[2]",
    },
    "tags": {
        '["a", null, "a", ""]': ["a", None, "a", ""],
        '[404, 1.0, true, ["x"], {"k": "v"}]': [
            "404",
            "1.0",
            "true",
            '["x"]',
            '{"k":"v"}',
        ],
        "[]": [],
        "[0.0001, [1e400]]": ["0.0001", "[1e400]"],
        "[null]": [None],
        '"a,b"': None,
        '"[\\"a\\"]"': None,
        '{"a": 1}': None,
        '["a"], "tags": "b"': None,
        '"b", "tags": [1]': ["1"],
    },
}


@pytest.mark.parametrize("name", FIELD_CASES)
def test_casts_fields_leniently(spark, name):
    cases = FIELD_CASES[name]
    assert dict(zip(cases, read_field(spark, name, list(cases)))) == cases


@pytest.mark.parametrize(
    "document",
    [{"star_rating": "five"}, {"time_to_convert_seconds": [1]}, {"tags": "fast"}],
)
def test_strict_mode_reports_invalid_field(spark, document):
    with pytest.raises(PySparkException, match=f"cannot read {next(iter(document))}"):
        documents.parse_reviews(
            make_feedback_lines_df(spark, [document]), strict=True
        ).collect()


def test_strict_mode_accepts_missing_and_null_fields(spark):
    lines_df = make_feedback_lines_df(
        spark,
        [{}, {"star_rating": None, "tags": None}, {"star_rating": "4", "tags": [1]}],
    )
    assert_rows(
        documents.parse_reviews(lines_df, strict=True),
        collect_rows(documents.parse_reviews(lines_df)),
    )


def test_schema_profile_unescapes_keys_and_keeps_last_duplicate(spark):
    profile_df = documents.profile_schema(
        make_feedback_lines_df(
            spark, ['{"a": 1, "\\u0061": "1", "A": 1.5, "": []}', "{}", "[1]"]
        )
    )
    expected = [("a", "string", 1, 0.5), ("A", "number", 1, 0.5), ("", "array", 1, 0.5)]
    assert_rows(profile_df.drop("first_seen", "last_seen"), expected)


def test_ratings_include_untagged_reviews_and_weight_reviews_equally(spark):
    reviews_df = documents.parse_reviews(
        make_feedback_lines_df(
            spark,
            [
                {
                    "test_version": A,
                    "star_rating": 5,
                    "tags": ["tidy", "fast", "fast"],
                    "time_to_convert_seconds": 3,
                },
                {"test_version": A, "star_rating": 2, "tags": []},
                {"test_version": A, "tags": ["plain", None]},
                {"test_version": B},
            ],
        )
    )
    assert_rows(
        feedback.summarise_ratings(reviews_df), [(A, 3.5, 3.0, 3), (B, None, None, 1)]
    )
    assert_rows(
        tags.count_tags(reviews_df),
        [(A, "fast", 2, 1), (A, "plain", 1, 2), (A, "tidy", 1, 3), (A, None, 1, 4)],
    )
