"""Column expressions at their edges."""

import json
import random
from datetime import date, datetime, timezone
from fractions import Fraction

import pytest
from pyspark.sql.functions import array_size, lit

from tests.compare import collect_rows
from wardlens import lookups
from wardlens.functions import aggregates, labels, numeric, text
from wardlens.functions.dates import parse_date, utc_date
from wardlens.functions.documents import objects_in, parse_json


@pytest.fixture
def check(table):
    """Require that a function maps each key of ``cases`` to exactly its value."""

    def run(function, kind, cases):
        inputs = table(f"x {kind}", *zip(cases))
        assert [value for value, in collect_rows(inputs.select(function("x")))] == list(
            cases.values()
        )

    return run


def test_keys_are_padded_but_never_cut_or_trimmed(check):
    cases = {"417": "000417", "01003F": "01003F", "1234567": "1234567", "17 ": "00017 "}
    check(text.pad_key, "string", {**cases, "": "000000", None: None})


def test_plain_decimals_are_numbers(check):
    cases = {"4": 4, "+14": 14, ".25": 0.25, "5.": 5, "1.2e3": 1200, " -1E-2 ": -0.01}
    check(text.parse_number, "string", {**cases, "1" + "0" * 40: 1e40})


def test_all_other_text_is_no_number(check):
    words = [
        "Not Available",
        "1,204",
        "12%",
        "1d",
        "1f",
        "1_000",
        "NaN",
        "inf",
        "0x1p3",
        "٤",
    ]
    near_misses = [
        "",
        " ",
        ".",
        "+",
        "1e",
        "1 2",
        "4\n",
        "\t4",
        "1e999",
        "9" * 400,
        None,
    ]
    check(text.parse_number, "string", dict.fromkeys(words + near_misses))


def test_headers_get_the_same_standard_name_in_columns_and_schemas(check):
    cases = {
        "Hospital Name": "hospital_name",
        "STATE": "state",
        "Score (%)": "score",
        "Measure ID #": "measure_id",
        "Excess  Readmission   Ratio": "excess_readmission_ratio",
        "__Observación__2": "observación_2",
        "#": "",
    }
    check(text.normalize_header, "string", cases)
    assert {header: text.normalize_name(header) for header in cases} == cases
    assert all(text.normalize_name(name) == name for name in cases.values())


def test_code_lists_are_complete():
    assert len(lookups.STATE_REGION) == 55
    assert set(lookups.STATE_REGION.values()) == {f"Region {n}" for n in range(1, 11)}
    assert (len(lookups.OWNER_CATEGORY), len(lookups.CATEGORY_OWNERS)) == (10, 5)


def test_lookups_match_exactly(check):
    misses = dict.fromkeys(["MP", "tx", "proprietary", "OP_18B", "", None])
    check(
        labels.map_region,
        "string",
        {**lookups.STATE_REGION, "WA": "Region 10", **misses},
    )
    check(labels.map_ownership, "string", {**lookups.OWNER_CATEGORY, **misses})
    check(labels.describe_measure, "string", {**lookups.KEY_MEASURES, **misses})


def test_tiers_include_their_upper_edge(check):
    below, average, above, excellent = lookups.TIER_LABELS
    cases = {
        0: below,
        2: below,
        2.5: average,
        3: average,
        4: above,
        4.01: excellent,
        5: excellent,
    }
    check(labels.quality_tier, "double", {**cases, -1: None, 5.5: None, None: None})


def test_flags_are_false_for_missing_input(check):
    check(labels.flag_above, "double", {1.0001: True, 1.0: False, None: False})
    check(
        labels.flag_yes, "string", {"yEs": True, "Yes ": False, "Y": False, None: False}
    )
    check(
        lambda x: labels.flag_membership(x, "ab"),
        "string",
        {"a": True, "A": False, None: False},
    )


def test_the_two_roundings_differ_at_halves(check):
    check(lambda x: numeric.round_half_even(x, 2), "double", {0.125: 0.12, 0.375: 0.38})
    away = {
        0.125: 0.13,
        -0.125: -0.13,
        1.0049999999999997: 1.01,
        1.0049: 1.0,
        1e300: 1e300,
    }
    check(lambda x: numeric.round_half_away(x, 2), "double", away)


def test_division_by_zero_gives_null(check):
    check(lambda x: numeric.rounded_ratio(lit(20), x), "double", {300: 0.0667, 0: None})
    check(
        lambda x: numeric.safe_percent(lit(1), x, 1),
        "double",
        {16: 6.3, 0: None, None: None},
    )


@pytest.mark.parametrize(
    "values, mean",
    [
        ([1.1, 0.9], 1.0),
        ([0.1, 0.2, 0.3, None], 0.2),
        ([0.9871, 1.0377, 0.9752], 1.0),
        ([1.2437747, 0.7562253], 1.0),
        ([0.123456789012345, 1.876543210987655], 1.0),
        ([1e300, 3e300], 2e300),
        ([1e-30, 1e-30], 1e-30),
        ([None], None),
    ],
)
def test_the_exact_mean_has_no_binary_noise_and_never_overflows(table, values, mean):
    figures = table("x double", *zip(values)).repartition(3)
    assert figures.agg(aggregates.exact_mean("x")).first()[0] == mean


def test_means_of_long_figures_are_rounded_once(table):
    rng = random.Random(4)
    groups = [
        [
            f"{rng.uniform(-3, 3):.{rng.randint(1, 14)}f}"
            for _ in range(rng.randint(1, 7))
        ]
        for _ in range(300)
    ]
    rows = table(
        "n int, x double", *[(n, float(x)) for n, own in enumerate(groups) for x in own]
    )
    means = dict(collect_rows(rows.groupBy("n").agg(aggregates.exact_mean("x"))))
    assert means == {
        n: float(sum(map(Fraction, own)) / len(own)) for n, own in enumerate(groups)
    }


def test_nulls_are_outside_a_true_share_and_inside_a_category_share(table):
    rows = table(
        "flag boolean, kind string",
        (True, "a"),
        (False, "b"),
        (None, None),
        (None, None),
    )
    shares = rows.agg(
        aggregates.true_fraction("flag"), aggregates.category_fraction("kind", "a")
    )
    assert collect_rows(shares) == [(0.5, 0.25)]


def test_json_must_be_valid_to_its_end(check):
    invalid = [
        None,
        "",
        "null",
        "{}",
        "[1",
        "[1] x",
        "[1]]",
        "[],[]",
        "['a']",
        "[NaN]",
        "[1,]",
    ]
    invalid += [
        '[{"facility_id":"1"}],"count":1',
        '[1],"is_whole":true}',
        '1,"document":[2]',
    ]
    cases = {" [ ] ": 0, '[1, null, {"a": []}]': 3, **dict.fromkeys(invalid)}
    check(lambda x: array_size(parse_json(x, "array<string>")), "string", cases)


def test_json_is_valid_exactly_when_python_reads_it(check):
    rng = random.Random(2)
    pieces = [*"[]{},:\"\\' \n", '"a"', ',"b":1', "1", "01", "null", "x", "\\u12", ""]
    cases = {}
    for _ in range(3_000):
        characters = list(rng.choice(['[1,{"a":[null,"b"]}]', '["a\\n",[]]', "[]"]))
        for _ in range(rng.randint(1, 3)):
            place = rng.randint(0, len(characters))
            characters[place : place + rng.randint(0, 1)] = rng.choice(pieces)
        body = "".join(characters)
        try:
            document = json.loads(body)
        except ValueError:
            document = None
        cases[body] = len(document) if isinstance(document, list) else None
    check(lambda x: array_size(parse_json(x, "array<string>")), "string", cases)


def test_a_string_that_looks_like_an_object_is_not_one(check):
    body = json.dumps(['{"a":"9"}', {"a": '"}'}, 1, None], separators=(",", ":"))
    check(objects_in, "string", {body: [None, '{"a":"\\"}"}', None, None], "{}": None})


def test_dates_are_taken_in_utc(check):
    cases = {
        datetime(2025, 3, 1, 23, 59, 59, tzinfo=timezone.utc): date(2025, 3, 1),
        datetime(1969, 12, 31, 23, 59, 59, 500, tzinfo=timezone.utc): date(
            1969, 12, 31
        ),
    }
    check(utc_date, "timestamp", cases)


def test_period_dates_are_read_in_both_spellings(check):
    spelled = dict.fromkeys(
        ["06/30/2025", " 6/30/2025 ", "2025-06-30"], date(2025, 6, 30)
    )
    others = [
        None,
        "",
        "2025",
        "06/31/2025",
        "30/06/2025",
        "06/30/25",
        "2025-06-30 x",
        "today",
    ]
    check(parse_date, "string", {**spelled, **dict.fromkeys(others)})
