import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    format_string,
    map_keys,
    map_values,
    transform,
)
from pyspark.sql.types import DoubleType, StringType

from layerlake.functions import json, text
from layerlake.functions.rows import row_hash
from layerlake.schemas import schema_of
from layerlake.session import create_local_df


@pytest.fixture
def check(spark):
    """Return a helper asserting that a string column function maps each key in `cases` to its expected value."""

    def assert_cases(column_fn, cases: dict) -> None:
        input_df = create_local_df(
            spark, [(case,) for case in cases], schema_of(text=StringType())
        )
        assert (
            dict(input_df.select("text", column_fn(F.col("text"))).collect()) == cases
        )

    return assert_cases


def test_parses_only_well_formed_arrays_of_objects(check):
    # The malformed payloads are synthetic.
    invalid = [
        None,
        "",
        " ",
        "[",
        "null",
        "{}",
        "[1]",
        "[null]",
        '[""]',
        "[[]]",
        "[{},]",
        "[] []",
        "[],[]",
        "[]]",
    ]
    invalid += [
        '[{"id":"a"}],null] <html>',
        "[],null]",
        '[],[{"\ufdd1":"0"}]]',
        '[{"a":"',
    ]
    nonstandard = [
        "[{'id':1}]",
        '[{"id":NaN}]',
        '[{"id":01}]',
        '[{"id":"a\tb"}]',
        '[{"id":"\\q"}]',
        "[{id:1}]",
    ]
    valid = {"[]": 0, " [\n] ": 0, "[{}]": 1, '[{"a":[1,{"b":"]"}]}, {"a":null}]': 2}
    check(json.object_count, dict.fromkeys(invalid + nonstandard) | valid)
    for parse in (json.objects_as_maps, json.objects_as_tagged_maps):
        check(
            lambda body: array_size(parse(body)),
            dict.fromkeys([*invalid, *nonstandard, "[{1:2}]"]) | valid,
        )


def test_number_parsing_follows_json_grammar(check):
    valid = {"1": 1.0, "-1.5": -1.5, "1.5E2": 150.0, "0": 0.0}
    invalid = [
        None,
        "",
        "n/a",
        "12,5",
        "NaN",
        "Infinity",
        "01",
        "+1",
        "1.",
        ".5",
        "1d",
        " 1",
        "1\n",
        "0x10",
    ]
    check(json.number_from_text, valid | dict.fromkeys(invalid))


def test_undeclared_fields_preserve_source_text(check):
    cases = {
        "4.50": "4.50",
        "-1e3": "-1e3",
        "12345678901234567890123": "12345678901234567890123",
        "true": "true",
        "null": None,
        '"a \\"7\\" \\u00e9\\\\"': 'a "7" é\\',
        '{ "z": [1.10, "2 x"], "a": {} }': '{"z":[1.10,"2 x"],"a":{}}',
        '"' + "9 " * 50_000 + '"': "9 " * 50_000,
    }
    check(
        lambda value: json.source_text(
            json.objects_as_maps(format_string('[{"k1":%s}]', value))[0]["k1"]
        ),
        cases,
    )


def test_quoted_values_are_always_inferred_as_strings(check):
    types = {
        "7": "bigint",
        "7.0": "double",
        "7e0": "double",
        "false": "boolean",
        "[]": "array",
        "{}": "struct",
    }
    cases = (
        types
        | {f'"{value}"': "string" for value in [*types, ""]}
        | {"null": None, "9" * 30: "bigint"}
    )
    bodies = {
        f'[{{"k":{value}}}]': expected_type for value, expected_type in cases.items()
    }
    check(
        lambda body: json.infer_value_type(json.objects_as_tagged_maps(body)[0][" k"]),
        bodies,
    )


def test_duplicate_json_keys_keep_last_value(check):
    body = '[{"a":1,"b":2,"a":3}]'
    check(lambda col: json.parse_objects_as_structs(col, ["a"])[0]["a"], {body: "3"})
    check(
        lambda col: transform(
            map_values(json.objects_as_maps(col)[0]), json.source_text
        ),
        {body: ["2", "3"]},
    )


def test_tagging_preserves_field_names(check):
    def get_first_field_name(body):
        return json.field_name(map_keys(json.objects_as_tagged_maps(body)[0])[0])

    check(
        get_first_field_name,
        {'[{"":1}]': "", '[{" a":1}]': " a", '[{"a\\" \\"b":1}]': 'a" "b'},
    )


def test_phone_key_returns_null_for_placeholders(check):
    # The phone numbers are fake.
    cases = {"(555) 010-2030": "5550102030", "1111112": "1111112"}
    check(
        text.phone_key,
        cases | dict.fromkeys([None, "n/a", "123456", "000-000-0000", "١٢٣٤٥٦٧"]),
    )


def test_website_host_extracts_normalized_hostname(check):
    cases = {
        " HTTPS://WWW.A.example:8/x ": "a.example",
        "www.www.b.example#c": "www.b.example",
        "ftp://c.example": "ftp",
    }
    check(text.website_host, cases)


def test_spelling_key_normalizes_only_unicode_form_case_and_spaces(check):
    check(
        text.spelling_key,
        {" KÖR   X ": "kör x", "Kor\tX": "kor\tx", "01": "01", None: None},
    )


def test_row_hash_distinguishes_nulls_and_field_boundaries(spark):
    distinct_rows = [
        ("a", None, 1.0),
        (None, "a", 1.0),
        ("a", "", 1.0),
        ("", "a", 1.0),
        ("a", None, None),
    ]
    equal_rows = [("x", "y", 0.0), ("x", "y", -0.0)]
    df = create_local_df(
        spark,
        distinct_rows + equal_rows,
        schema_of(a=StringType(), b=StringType(), c=DoubleType()),
    )
    assert (
        df.select(row_hash(["a", "b", "c"])).distinct().count()
        == len(distinct_rows) + 1
    )
