"""Tests for column functions, using explicit cases and fuzzing against a Python reference."""

import math
import random
from datetime import date
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from coverledger.errors import InputError
from coverledger.functions import cells, names, periods, policy_fields
from coverledger.functions.efficiency import (
    BandLimits,
    efficiency_band,
    efficiency_ratio,
)
from coverledger.operators.reshape import order_months
from tests.support import plain
from tests.support.builders import make_df, collect_sorted

CASES = {
    cells.clean_text: {
        " Pune\xa0": "Pune",
        None: "",
        "nan": "",
        " nan ": "nan",
        "NaN": "NaN",
    },
    cells.coerce_int: {
        "12.7": 12,
        "-12.7": -12,
        "-0.5": 0,
        "1e2": 100,
        "ten": 0,
        None: 0,
    },
    cells.coerce_amount: {
        "12.5": Decimal("12.5"),
        "-0.005": Decimal("-0.01"),
        "1,200": 0,
        None: 0,
    },
    cells.is_bad_amount: {
        None: False,
        "NAN": False,
        " 1 ": False,
        " ": True,
        "12d": True,
    },
    cells.parse_date: {
        "2025-04-01": date(2025, 4, 1),
        " 2024-02-29 23:59:59": date(2024, 2, 29),
        "3/4/2025": date(2025, 3, 4),
        "2025-02-30": None,
        "2025-04-01 24:00:00": None,
        "2025-4-1": None,
        "0000-01-01": None,
    },
    cells.parse_month: {
        "Jun-25": date(2025, 6, 1),
        "jun-2025": date(2025, 6, 1),
        "JUNE 2025": date(2025, 6, 1),
        "Dec-99": date(2099, 12, 1),
        "2025-06-15": date(2025, 6, 15),
        "June-25": None,
        "2025-06": None,
    },
    policy_fields.normalize_id: {
        "100234.0": "100234",
        "00123": "123",
        "12.50": "12.5",
        "1e3": "1000",
        "-0": "0",
        " C-9": " C-9",
        "NaN": "",
        None: "",
        "09007199254740993": "09007199254740993",
    },
    policy_fields.stringify_id: {"1.0": "1.0", "nan": "", None: ""},
    policy_fields.add_load_marker: {"123": "~123", "": "", None: ""},
    policy_fields.strip_load_marker: {"~1~2": "12", None: None},
    policy_fields.recode_direct: {
        "DIRECT": "0",
        "direct": "direct",
        "INDIRECT": "INDIRECT",
    },
    policy_fields.null_placeholders: {
        "": None,
        "blank": None,
        "empty": None,
        "Blank": "Blank",
    },
    policy_fields.zero_nop: {"5": 0, "-1": 0, "0": 0, "nan": None, None: None},
    policy_fields.is_personal_code: {
        "7": True,
        "0": False,
        "Direct": False,
        None: False,
    },
    policy_fields.validate_pincode: {
        " 400001 ": "400001",
        "040001": None,
        "400001\n": None,
    },
    names.safe_branch_name: {"A/B": "A_B", "A B": "A_B", "A\\B": "A_B", None: None},
    names.file_stem: {
        "a.b/c.v2.xlsx": "c.v2",
        "a.b/c": "c",
        "a/.xlsx": ".xlsx",
        "a/b.": "b",
    },
    names.file_extension: {
        "a.b/c.v2.XLS": "XLS",
        "a.b/c": "",
        "a/.xlsx": "",
        "a/..x": "x",
    },
}


def apply_to_texts(spark, function, texts):
    df = make_df(spark, "text string", [(text,) for text in texts])
    return dict(df.repartition(1).select("text", function("text")).collect())


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_column_functions_return_expected_values(spark, function):
    assert apply_to_texts(spark, function, CASES[function]) == CASES[function]


def generate_fuzz_cells():
    """Generate valid and slightly malformed number, date and month strings."""
    padding = ["", "", "", " ", "\t", "\xa0", "\n", "\x1f", "x"]
    patterns = [
        [
            ["", "", "-", "+", "--"],
            ["", "0", "007", "12", "9" * 15, "1" + "0" * 15, "٣"],
            [
                "",
                "",
                ".",
                ".0",
                ".005",
                ".994999",
                "." + "9" * 30,
                "." + "0" * 40 + "1",
                "..",
            ],
            ["", "", "", "e0", "E+2", "e-3", "e14", "e99", "e-99", "e100", "e", "d"],
        ],
        [
            ["2024-", "2025-", "0001-", "25-"],
            ["02-", "2-", "12-", "13-"],
            ["01", "29", "31", "1"],
            ["", "", " 00:00:00", " 23:59:60", "T00:00:00", " 1:00:00"],
        ],
        [
            ["2/", "02/", "12/", "13/", "0/"],
            ["1/", "29/", "31/"],
            ["2024", "2025", "25", "0000"],
        ],
        [
            ["Jun", "june", "MAY", "Sept", "Mar"],
            ["-", " ", "  "],
            ["05", "25", "2025", "202"],
        ],
    ]
    rng = random.Random(0)
    return {
        "".join(map(rng.choice, [padding, *pattern, padding]))
        for pattern in [*patterns, patterns[0]] * 2500
    }


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("function", "counterpart"),
    [
        (cells.stripped, plain.strip),
        (cells.parse_amount, plain.cents),
        (cells.plain_number, plain.plain_form),
        (cells.coerce_int, lambda text: int(plain.number(text) or 0)),
        (cells.parse_date, plain.day),
        (cells.parse_month, plain.month),
    ],
)
def test_parsers_match_python_reference(spark, set_conf, function, counterpart, ansi):
    set_conf("spark.sql.ansi.enabled", ansi)
    results = apply_to_texts(spark, function, generate_fuzz_cells())
    assert {
        text: value for text, value in results.items() if value != counterpart(text)
    } == {}


def test_normalize_id_is_idempotent(spark):
    normalized = set(
        apply_to_texts(
            spark, policy_fields.normalize_id, generate_fuzz_cells()
        ).values()
    )
    assert apply_to_texts(spark, policy_fields.normalize_id, normalized) == {
        text: text for text in normalized
    }


def test_strict_amount_fails_on_non_numeric_text(spark):
    with pytest.raises(PySparkException, match="Not an amount: abc"):
        apply_to_texts(spark, cells.strict_amount, ["1", None, "abc"])


def test_ascii_output_names_are_unique(spark):
    branches = ["Café 1", "Cafè 1", "Caf_/1", "", None]
    outputs = apply_to_texts(
        spark, lambda name: names.branch_output_name(name, ascii_only=True), branches
    )
    assert len(set(outputs.values())) == len(branches)
    assert {output.partition("-")[0] for output in outputs.values()} == {
        "Caf__1",
        "unnamed",
    }


def test_composite_keys_collide_without_separator(spark):
    df = make_df(spark, "a string, b string", [("12", "3"), ("1", "23"), (None, "2")])
    keys_df = df.select(
        policy_fields.composite_key("a", "b"),
        policy_fields.composite_key("a", "b", separator="|"),
    )
    assert keys_df.collect() == [("123", "12|3"), ("123", "1|23"), ("2", "|2")]


def test_efficiency_is_rounded_half_to_even_before_banding(spark):
    expected = {
        (500, 0): (0.0, "poor"),
        (-50, 100): (-0.5, "poor"),
        (-4, 1000): (0.0, "poor"),
        (125, 1000): (0.12, "average"),
        (1015, 1000): (1.01, "average"),
        (1994, 1000): (1.99, "average"),
        (1996, 1000): (2.0, "good"),
    }
    df = make_df(spark, "retention decimal(18,2), salary decimal(18,2)", list(expected))
    efficiency = efficiency_ratio("retention", "salary")
    results = df.select(efficiency, efficiency_band(efficiency)).collect()
    assert results == list(expected.values())
    assert math.copysign(1, results[2][0]) == 1

    strict_band = efficiency_band(lit(2.0), BandLimits(poor_up_to=2, good_above=3))
    assert df.select(strict_band).first()[0] == "poor"


def ordered_months(spark, labels):
    df = make_df(spark, "label string", [(label,) for label in labels])
    return [
        label
        for _, label in collect_sorted(order_months(df, "label"), "month_no", "label")
    ]


def test_months_are_ordered_by_value_then_text(spark):
    labels = ["12", "May", "April", "APRIL", "Apr-25", "11"]
    assert ordered_months(spark, labels) == [
        "Apr-25",
        "APRIL",
        "April",
        "May",
        "11",
        "12",
    ]


@settings(deadline=None)
@given(st.sets(st.text(max_size=4) | st.sampled_from(periods.MONTH_NAMES)))
def test_order_months_preserves_all_labels_and_calendar_order(spark, labels):
    ordered = ordered_months(spark, labels)
    assert sorted(ordered) == sorted(labels)
    month_names = [label for label in ordered if label in periods.MONTH_NAMES]
    assert month_names == [name for name in periods.MONTH_NAMES if name in labels]


def test_name_truncation_is_minimal_and_preserves_prefix_and_suffix(spark):
    expected = {
        "क" * 47 + "_cleaned": "क" * 47 + "_cleaned",
        "x" * 235 + "_cleaned": "x" * 235 + "_cleaned",
        "क" * 80 + "_cleaned": "क" * 78 + "_cleaned",
        "cleaned_" + "%" * 100: "cleaned_" + "%" * 78,
    }
    actual = apply_to_texts(
        spark, lambda name: names.sanitize_path_element(name, reserved=12), expected
    )
    assert actual == expected


def test_period_labels_include_partial_months():
    assert periods.Period(date(2024, 12, 31), date(2025, 2, 1)).labels == [
        "Dec-24",
        "Jan-25",
        "Feb-25",
    ]
    with pytest.raises(InputError):
        periods.Period(date(2025, 2, 1), date(2025, 1, 31))
