"""Edge-case tests for column expressions. The malformed inputs here are synthetic."""

import math
import random
import statistics
import time
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from pyspark.sql import functions as F

from lakewright.functions import formatting, markup, numbers, parsing, text, vectors
from lakewright.functions.moments import Moments
from lakewright.session import create_small_df


@pytest.fixture
def check(spark):
    """Return a helper that asserts an expression maps each input to its expected value."""

    def assert_expression(expression, cases, input_type="string"):
        cases = list(cases.items() if isinstance(cases, dict) else cases)
        input_df = create_small_df(
            spark, [(value,) for value, _ in cases], f"value {input_type}"
        )
        actual = [
            row[0] for row in input_df.select(expression(F.col("value"))).collect()
        ]
        assert actual == [expected for _, expected in cases]

    return assert_expression


def test_text_functions_handle_unicode_whitespace(check):
    padded = "\xa0\t a\u2003\u2003b \n c\u0085"
    check(
        text.strip,
        {
            padded: "a\u2003\u2003b \n c",
            " ": "",
            "\x1fa\u200b": "\x1fa\u200b",
            None: None,
        },
    )
    check(text.normalize_space, {padded: "a b c", "a\nb": "a b", "a b": "a b", "": ""})
    check(text.words, {"Ünï\xa0CODE  x": ["ünï", "code", "x"], " ": []})
    check(text.has_content, {"\u3000\n": False, "": False, ".": True})


def test_invalid_utf8_decodes_to_null(check):
    check(
        text.utf8_text,
        {"é".encode(): "é", b"\xff": None, b"\xed\xa0\x80": None, b"": ""},
        "binary",
    )


def test_urls_are_sanitized_to_object_names(check):
    cases = {
        "https://a.org/x?y=1": "a.org_x_y_1.txt",
        "HTTP://a.org/größe": "HTTP___a.org_größe.txt",
        "a.org/http://b": "a.org_http___b.txt",
        "http://" + "𝒵" * 300: "𝒵" * 250 + ".txt",
    }
    check(text.url_to_object_name, cases)


def test_numbers_and_dates_are_parsed_strictly(check):
    rejected = dict.fromkeys(
        ["", "n/a", "--", "1d", "0x10", "NaN", "inf", "1e999", None]
    )
    check(
        parsing.parse_finite,
        {"  55.4 ": 55.4, "-.5e1": -5.0, "9999.9": 9999.9} | rejected,
    )
    check(
        parsing.parse_whole,
        {" 007": 7, "-3": -3, "1.0": None, "9" * 20: None} | rejected,
    )
    bad_dates = dict.fromkeys(
        ["2023-02-29", "2024", "2024-1-5", "2024-01-05 x", "0000-01-01"]
    )
    check(parsing.parse_date, {"2024-02-29": date(2024, 2, 29)} | bad_dates | rejected)
    bad_timestamps = dict.fromkeys(
        ["2024-03-01", "2024-03-01 24:00:00", "2024-03-01T10:00:00"]
    )
    check(
        parsing.parse_timestamp,
        {"2024-03-01 23:59:59": datetime(2024, 3, 1, 23, 59, 59)} | bad_timestamps,
    )


def test_parse_json_rejects_injection_and_accepts_long_keys(check):
    # Crafted to close the wrapper object used to validate the JSON text.
    injection = '{"a":"x"},"last":"end of the JSON text"} garbage'
    key, value = 'é\\"n' * 30_000, "v" * 60_000
    cases = {
        injection: None,
        f'{{"{key}" : {{"{key}":1}}, "a": "{value}"}}': value,
        f'{{"{key}\\q": 1, "a": "x"}}': None,
        f'{{"{key}\n": 1, "a": "x"}}': None,
    }
    check(lambda column: parsing.parse_json(column, "a string")["a"], cases)


def test_json_must_be_a_single_complete_value(check):
    invalid = [
        '{"a":"x"} junk',
        '{"a":"x"}{"a":"y"}',
        '{"a":"x"},1',
        '{"a":"x"}]',
        "{'a':'x'}",
        '{"a":"x"',
        "",
        None,
    ]
    cases = {
        ' {"a": "x"}\r\n': "x",
        '{"a": null}': None,
        '{"a": 7}': "7",
    } | dict.fromkeys(invalid)
    check(lambda value: parsing.parse_json(value, "a string")["a"], cases)
    check(
        parsing.is_json,
        dict.fromkeys(["1", "null", '"a"', "[]"], True)
        | dict.fromkeys([*invalid, "NaN"], False),
    )


def test_parse_json_accepts_large_and_deeply_nested_documents(spark):
    long_string = F.concat(
        F.lit('{"a":"'),
        F.repeat(F.lit("x"), F.col("id").cast("int") + 21_000_000),
        F.lit('"}'),
    )
    elements = F.repeat(F.lit(f'"{"x" * 997}",'), F.col("id").cast("int") + 140_000)
    long_array = F.concat(F.lit('{"b":['), elements, F.lit('0],"a":"end"}'))
    nested_with_long_number = F.lit(
        '{"b":' + "[" * 1500 + "]" * 1500 + ',"a":' + "9" * 1500 + "}"
    )
    documents = long_string, long_array, nested_with_long_number
    lengths = (
        F.length(parsing.parse_json(document, "a string")["a"])
        for document in documents
    )
    assert spark.range(1).select(F.array(*lengths)).first()[0] == [21_000_000, 3, 1500]


def test_amounts_round_half_away_from_zero(check):
    cases = [
        (1.005, Decimal("1.01")),
        (-2.675, Decimal("-2.68")),
        (1e13, None),
        (math.nan, None),
        (math.inf, None),
    ]
    check(numbers.to_amount, cases, "double")


@pytest.mark.parametrize("places", [0, 2, 6])
def test_rounded_ratio_is_exact(spark, places):
    rng = random.Random(places)
    pairs = [
        tuple(Decimal(rng.randint(-(10**9), 10**9)) / 100 for _ in "ab")
        for _ in range(300)
    ]
    just_below_half = (Decimal(5 * 10**13 - 1), Decimal(10 ** (14 + places)))
    pairs += [
        just_below_half,
        (Decimal(-5), Decimal(10 ** (places + 1))),
        (Decimal(1), Decimal(0)),
        (None, Decimal(1)),
    ]
    df = create_small_df(spark, pairs, "top decimal(25,2), bottom decimal(25,2)")
    with localcontext(prec=60):
        step = Decimal(1).scaleb(-places)
        expected = [
            (num / denom).quantize(step, ROUND_HALF_UP) if num and denom else None
            for num, denom in pairs
        ]
    assert [
        row[0]
        for row in df.select(numbers.rounded_ratio("top", "bottom", places)).collect()
    ] == expected


def test_tier_thresholds_are_exclusive(check):
    cases = {3000.01: "Gold", 3000.0: "Silver", 1500.0: "Bronze", None: "Bronze"}
    check(
        lambda value: numbers.tier(value, [(1500, "Silver"), (3000, "Gold")], "Bronze"),
        cases,
        "double",
    )


def test_weighted_moments_match_moments_of_repeated_values(spark):
    groups = {
        "mixed": [(3, 2), (-8, 5), (None, 9)],
        "equal": [(2**31 - 1, 10**9), (2**31 - 1, 7)],
        "lone": [(4, 1)],
    }
    rows = [
        (name, value, weight)
        for name, entries in groups.items()
        for value, weight in entries
    ]
    moments = Moments("value")
    merged_df = (
        create_small_df(spark, rows, "name string, value int, times bigint")
        .groupBy("name", "times")
        .agg(*moments.of("value"))
        .groupBy("name")
        .agg(*moments.repeated("times"))
    )
    actual = {
        name: stats
        for name, *stats in merged_df.select(
            "name", moments.mean, moments.stddev
        ).collect()
    }
    repeated_values = [3] * 2 + [-8] * 5
    assert actual["mixed"] == pytest.approx(
        [statistics.mean(repeated_values), statistics.stdev(repeated_values)]
    )
    assert actual["equal"][1] == 0.0
    assert actual["lone"] == [4.0, None]


def test_formats_durations_currency_and_padded_numbers(check):
    durations = {
        0: "0ms",
        999: "999ms",
        1000: "1.00s",
        2345: "2.35s",
        59_999: "60.00s",
        87_000: "1.5m",
    }
    check(formatting.duration_text, durations | {60_000_000: "1000.0m"}, "bigint")
    check(
        formatting.currency_text,
        {Decimal("-1234.5"): "-$1,234.50", None: None},
        "decimal(9,2)",
    )
    check(
        lambda value: formatting.zero_pad(value, 3), {7: "007", 12345: "12345"}, "int"
    )


def test_fill_template_preserves_braces_in_values(check):
    check(
        lambda value: formatting.fill_template("{{%s}} {a}!", {"a": value}),
        {"{a}": "{%s} {a}!", None: "{%s} !"},
    )
    with pytest.raises(ValueError, match="places"):
        formatting.fill_template("{b}", {"a": F.lit("")})


def test_html_to_text_extracts_visible_text(check):
    cases = {
        "<HEAD><title>t</title></HEAD><header>a<B>b</B></header>c": "ab c",
        "<script>var s = '</p></head>';</script>x<!-- <p>y</p> -->z": "xz",
        "<head><title>t</title><body><p>unclosed<p>elements": "unclosed elements",
        '<a title="1 > 0">in</a>line<br>1 < 2 &lt;b&gt; &amp;amp;&nbsp;&#233;': "inline 1 < 2 <b> &amp; é",
        "<style>p{}</style>": "",
        '<a href="x" onclick="if(i<3)f()">here</a><p title=\'<!-- <script>\'>and<p>there -->': "here and there -->",
        '<p class="open>one<p>two<script>three': "one two three",
        None: None,
    }
    check(markup.html_to_text, cases)


def test_html_to_text_handles_very_long_tags(check):
    check(
        markup.html_to_text,
        {"<p " + 'a="b" ' * 50_000 + ">" + "x " * 50_000: ("x " * 50_000).strip()},
    )


def test_html_blocks_handles_angle_bracket_in_quoted_attribute(check):
    check(
        markup.html_blocks,
        {'<div title="a < b">one</div>two': [("div", "one"), (None, "two")], None: []},
    )


@pytest.mark.parametrize(
    "opener", ["<!-- ", "<script>", "<style ", "<head>", '<a x="', "<a x='\"", "<a"]
)
def test_large_unclosed_markup_parses_within_time_limit_without_text_loss(
    spark, opener
):
    repeat_count = 2**20 // (len(opener) + 6)
    page_df = create_small_df(
        spark, [(f"{opener} word " * repeat_count,)], "html string"
    )
    start_time = time.monotonic()
    page_text, (block,) = page_df.select(
        markup.html_to_text(F.col("html")), markup.html_blocks(F.col("html"))
    ).first()
    assert time.monotonic() - start_time < 30
    assert page_text.count("word") == block.text.count("word") == repeat_count


def test_vector_validation_and_argmax(check):
    cases = [
        ([1.0, 2.0], True),
        ([1.0], False),
        ([1.0, None], False),
        ([1.0, math.nan], False),
        (None, False),
    ]
    check(lambda value: vectors.is_valid_vector(value, 2), cases, "array<float>")
    check(vectors.argmax, [([0.1, 0.7, 0.7], 1)], "array<double>")
