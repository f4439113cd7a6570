import unicodedata
from datetime import date

import pytest
from pyspark.sql.functions import col

from careloom.extracts.stays import is_blocked
from careloom.functions import text
from careloom.functions.concepts import decode_sex
from careloom.functions.dates import repair_interval
from careloom.functions.labs import is_abnormal, parse_verbatim_number
from careloom.functions.ordering import first_by
from careloom.schemas import (
    DATE,
    DOUBLE,
    INT,
    LONG,
    TEXT,
    conform_to_schema,
    literal_table,
    schema_of,
)
from tests.hospitals import INFINITY, NAN

EARLY, LATE = date(2024, 1, 1), date(2024, 1, 2)


def evaluate(spark, rows, schema, *columns):
    return [
        tuple(row)
        for row in literal_table(spark, rows, schema).select(*columns).collect()
    ]


def assert_maps_text(spark, transform, expected):
    actual = evaluate(
        spark, [(key,) for key in expected], schema_of(x=TEXT), transform("x")
    )
    assert dict(zip(expected, (value for (value,) in actual), strict=True)) == expected


def test_repair_interval_swaps_dates_when_reversed_or_one_is_null(spark):
    intervals = [
        (EARLY, LATE),
        (LATE, EARLY),
        (EARLY, None),
        (None, EARLY),
        (None, None),
    ]
    repaired = evaluate(
        spark, intervals, schema_of(a=DATE, b=DATE), *repair_interval("a", "b")
    )
    assert repaired == [
        (EARLY, LATE),
        (EARLY, LATE),
        (None, EARLY),
        (EARLY, None),
        (None, None),
    ]


def test_clean_text_strips_whitespace_then_quotes(spark):
    expected = {
        '\t\xa0""a"b" \n': 'a"b',
        '" a "': " a ",
        '""': None,
        " ": None,
        "007": "007",
    }
    assert_maps_text(spark, text.clean_text, {**expected, None: None})


def test_code_normalisation_strips_dots_and_uppercases_only_ascii(spark):
    assert_maps_text(spark, text.strip_code_dots, {"a0.0.1 ": "a001 "})
    assert_maps_text(spark, text.tidy_code, {" a0.0 1": "A001", "é\t": "é\t"})


def test_concept_label_returns_prefix_for_null_code(spark):
    assert_maps_text(
        spark, lambda code: text.concept_label("x_", code), {"a": "x_a", None: "x_"}
    )


def test_fold_name_normalises_case_accents_and_unicode_forms(spark):
    spellings = [
        "Urée (sérum)",
        "  URÉE   SÉRUM ",
        unicodedata.normalize("NFD", "urée - sérum"),
    ]
    assert_maps_text(spark, text.fold_name, dict.fromkeys(spellings, "uree serum"))
    kana = ["ガンマ", unicodedata.normalize("NFD", "ガンマ"), "ｶﾞﾝﾏ"]
    expected = dict.fromkeys(kana, "カンマ") | {
        "ＣＲＰ": "crp",
        "ﬁbrine": "fibrine",
        None: None,
    }
    assert_maps_text(spark, text.fold_name, expected)


def test_only_known_sex_codes_are_decoded(spark):
    sex_codes = [(1,), (2,), (3,), (9,), (None,)]
    decoded = evaluate(spark, sex_codes, schema_of(x=INT), decode_sex(col("x")))
    assert decoded == [("GENDER:M",), ("GENDER:F",), ("GENDER:I",), (None,), (None,)]


def test_parse_verbatim_number_requires_full_match(spark):
    valid_cases = {"<0,5": ("<", 0.5), " >= -1.25 ": (">=", -1.25), "7": ("=", 7.0)}
    expected = valid_cases | dict.fromkeys(
        ["1\n", "1,", "1e3", "=<1", "- 1", "", None], (None, None)
    )
    rows = [(raw_value,) for raw_value in expected]
    parsed = evaluate(spark, rows, schema_of(x=TEXT), *parse_verbatim_number("x"))
    assert parsed == list(expected.values())


def test_only_finite_values_outside_finite_bounds_are_abnormal(spark):
    normal = [
        (1.0, 1.0, 2.0),
        (NAN, 1.0, 2.0),
        (INFINITY, 1.0, 2.0),
        (5.0, NAN, -INFINITY),
    ]
    abnormal = [(0.5, 1.0, None), (3.0, None, 2.0), (1.5, 2.0, 1.0)]
    schema = schema_of(value=DOUBLE, norm_lower=DOUBLE, norm_upper=DOUBLE)
    flags = evaluate(spark, normal + abnormal, schema, is_abnormal())
    assert flags == [(False,)] * len(normal) + [(True,)] * len(abnormal)


def test_first_by_sorts_null_keys_last_without_skipping_them(spark):
    schema = schema_of(key=INT, label=TEXT)
    first_label = first_by("label", "key", "label")
    assert evaluate(spark, [(None, "a"), (2, "b"), (1, None)], schema, first_label) == [
        (None,)
    ]
    assert evaluate(spark, [(None, "b"), (None, "a")], schema, first_label) == [("a",)]


def test_blocklist_matches_on_composite_key(spark):
    stay_keys = [("A_B", "C"), ("A", "B_C"), ("A_B", "D")]
    predicates = is_blocked([("A_B", "C"), ("E", "D")]), is_blocked([])
    actual = evaluate(spark, stay_keys, schema_of(idpat=TEXT, sej=TEXT), *predicates)
    assert actual == [(True, False), (False, False), (False, False)]


def test_conform_to_schema_resolves_columns_by_name_and_casts(spark):
    df = literal_table(spark, [("7", "extra", 1)], schema_of(b=TEXT, c=TEXT, a=INT))
    assert conform_to_schema(df, schema_of(a=TEXT, b=LONG)).first() == ("1", 7)
    assert conform_to_schema(df, schema_of(z=DATE), fill_missing=True).first() == (
        None,
    )
    with pytest.raises(ValueError, match="'z'"):
        conform_to_schema(df, schema_of(z=DATE))
