import csv
import io
import random
from datetime import date, datetime
from decimal import Decimal
from functools import partial

import pytest
from pyspark.sql import functions as F

from lanetally.functions import addresses, dates, delimited, markup, numbers, text
from lanetally.functions.registry import SQL_FUNCTIONS, register_sql_functions
from tests.builders import create_df

PARSER_CASES = {
    text.trimmed: {
        "\xa0\t a  b\u3000\r\n": "a  b",
        "\x85": "",
        "x": "x",
        "\u200bx": "\u200bx",
    },
    text.cleaned: {" a\nb ": "a\nb", " \xa0": None},
    text.leading_code: {
        "1014 - E North Ave": "1014",
        "0042 x": "42",
        "9" * 25: "9" * 25,
        "All Locations": None,
        "000": None,
        " 7": None,
    },
    numbers.whole_number: {
        "\xa01,234 ": 1234,
        "-007": -7,
        "9" * 15: 10**15 - 1,
        "9" * 16: None,
        **dict.fromkeys(["", ",", "-", "+1", "1.0", "1 2", "n/a", "\u0663"]),
    },
    numbers.decimal_number: {
        "0.83": 0.83,
        "1,000": 1000.0,
        ".5": None,
        "1e3": None,
        "NaN": None,
    },
    numbers.truncated_number: {
        "3,853.0": 3853,
        "-2.9": -2,
        "999999999999999.9999": 10**15 - 1,
        "12.": None,
    },
    numbers.accounting_amount: {
        "$1,234.56": Decimal("1234.56"),
        " ($1,234.56)\xa0": Decimal("-1234.56"),
        "-$0.005": Decimal("-0.01"),
        "9999999999.994": Decimal("9999999999.99"),
        "9999999999.995": None,
        "$ 5": 5,
        "($ 5)": None,
        "$": None,
        "(-5)": None,
        "see note": None,
        "  ": 0,
        None: 0,
    },
    dates.numeric_date: {
        " 2/29/2024\t": date(2024, 2, 29),
        **dict.fromkeys(
            ["2/29/2023", "1/2/24", "001/2/2024", "1/2/0000", "2024-01-02", ""]
        ),
    },
    dates.posting_date: {
        "1/2/2024 99:99 PM": date(2024, 1, 2),
        "1/2/2024x": None,
        "open": None,
    },
    dates.numeric_time: {
        "3/10/2024 02:30:00": datetime(2024, 3, 10, 2, 30),
        "3/10/2024 24:00:00": None,
        "3/10/2024 2:30:00": None,
    },
    dates.named_date: {
        "Jul 4, 2021": date(2021, 7, 4),
        "July 4, 2021": None,
        "to be set": None,
    },
    dates.named_time: {
        "Nov 5, 2023 01:30:09": datetime(2023, 11, 5, 1, 30, 9),
        "\xa0": None,
    },
    dates.twelve_hour_time: {
        "Nov  1 2020  5:30PM ": datetime(2020, 11, 1, 17, 30),
        "Jan 1 1900 12:00AM": datetime(1900, 1, 1),
        "Mar 10 2024  2:30AM": datetime(2024, 3, 10, 2, 30),
        "Dec 31 2023 12:05AM": datetime(2023, 12, 31, 0, 5),
        "Dec 31 2023 12:05PM": datetime(2023, 12, 31, 12, 5),
        **dict.fromkeys(
            ["Feb 30 2024  1:00PM", "Abc  1 2020  1:30PM", "Nov  1 2020  1:60PM"]
        ),
        **dict.fromkeys(
            ["Feb 30 2024 1:00PM", "Nov 1 2020 13:30PM", "Abc 1 2020 1:30PM", "###"]
        ),
    },
    numbers.any_integer: {
        str(2**63 - 1): 2**63 - 1,
        " -1,200.9": -1200,
        str(2**63): None,
    },
    numbers.any_double: {
        "5.0E-4": 0.0005,
        "1,200.": 1200,
        "-inf": float("-inf"),
        "1d": None,
    },
    dates.any_time: {
        "2024-01-08 17:30:00.000": datetime(2024, 1, 8, 17, 30),
        " 2024-03-10T02:30:00.25": datetime(2024, 3, 10, 2, 30, 0, 250_000),
        "1/8/2024 5:30:00 PM": datetime(2024, 1, 8, 17, 30),
        "Jan  8 2024  5:30PM": datetime(2024, 1, 8, 17, 30),
        "01/08/2024": datetime(2024, 1, 8),
        "2024": None,
    },
    addresses.standard_address: {
        "4000 blk Quarry Hwy WB": "4000 QUARRY HWYY",
        "100 N. Elm St": "100 NORTH ELM ST",
        "7 Block S Ebony Straße": "7 SONY STRASSE",
        " W Oak": " WEST OAK",
        "W Oak": "W OAK",
        "Jones Falls Expwy": "I-83 EXPWY",
        "79 BLKLOCH Rd": "79 LOCH RD",
    },
    addresses.query_address: {"1 E Ash Hw NB": "1 EAST ASH HWY, Verrowick, ZQ"},
    markup.text_of: {
        '<a title="1 > 0">A&amp;B</a><BR/>&nbsp;&amp;lt;': "A&B\xa0&lt;",
        "1 < 2 &gt; 0": "1 < 2 > 0",
    },
}


def evaluate(spark, function, values: list) -> list:
    df = create_df(spark, "value string", [(value,) for value in values])
    return [result for (result,) in df.select(function(F.col("value"))).collect()]


@pytest.mark.parametrize(
    "function", PARSER_CASES, ids=lambda function: function.__name__
)
def test_parsers_return_expected_values(spark, function):
    expected = {None: None} | PARSER_CASES[function]
    assert dict(zip(expected, evaluate(spark, function, list(expected)))) == expected


def test_whole_word_address_normalization_ignores_substrings(spark):
    normalize_whole_words = partial(addresses.standard_address, whole_words=True)
    streets = ["4000 blk Quarry Hwy WB", "7 S Ebony Hw"]
    assert evaluate(spark, normalize_whole_words, streets) == [
        "4000 QUARRY HWY",
        "7 SOUTH EBONY HWY",
    ]


def test_calendar_helpers(spark):
    day = F.lit(date(2020, 11, 30))
    dst_gap_timestamp = F.lit("2024-03-10 02:59:59.5").cast("timestamp_ntz")
    result_df = spark.range(1).select(
        dates.month_range(day, F.lit(date(2021, 2, 1))),
        dates.format_date(day),
        dates.format_date(day, short_year=True),
        dates.truncate_to_hour(dst_gap_timestamp),
    )
    months = [date(2020, 11, 1), date(2020, 12, 1), date(2021, 1, 1), date(2021, 2, 1)]
    assert tuple(result_df.first()) == (
        months,
        "11/30/2020",
        "11/30/20",
        datetime(2024, 3, 10, 2),
    )


def test_finds_elements_by_attributes(spark):
    pages = {
        "<TABLE BORDER=1 CLASS=detail>a</TABLE>": "a",
        "<table title='x>y' class=\"wide detail\"\nborder = '1'>b</table>": "b",
        '<table><tr><td><table class="detail" border="1">c</table></td></tr></table>': "c",
        '<table class="details" border="1">d</table>': None,
        '<table class="detail" data-border="1">e</table>': None,
        '<table class="detail" title=" border=1 ">f</table>': None,
    }
    find = partial(
        markup.first_element, tag="table", having={"class": "detail", "border": "1"}
    )
    assert evaluate(spark, find, list(pages)) == list(pages.values())


def test_extracts_elements_without_closing_tags(spark):
    def extract_options(html):
        return markup.extract_elements(markup.strip_html_comments(html), "option")

    assert evaluate(
        spark, extract_options, ["<option>a<!-- <option>x --><option>b"]
    ) == [["a", "b"]]


def parse_csv(body):
    return F.transform(delimited.split_csv_records(body), delimited.csv_fields)


def test_csv_parsing_matches_standard_library(spark):
    # Fuzz the parser with random, mostly malformed CSV.
    rng = random.Random(1)
    fragments = ["a", "é", " ", ",", ",", '"', '""', "\n", "\r\n", "\\"]
    bodies = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(2000)]
    expected = [
        list(filter(None, csv.reader(io.StringIO(body, newline="")))) for body in bodies
    ]
    assert evaluate(spark, parse_csv, bodies) == expected


def test_parses_large_documents_without_truncation(spark):
    notes = 'a "quoted" line\n' * 50_000
    body = 'id,"' + notes.replace('"', '""') + '",end'
    assert evaluate(spark, parse_csv, [body]) == [[["id", notes, "end"]]]

    page = f'<input value="{"x" * 10**6}"><p>{"<b>1</b>" * 100_000}</p>'
    actual = evaluate(
        spark, lambda html: markup.text_of(markup.first_element(html, "p")), [page]
    )
    assert actual == ["1" * 100_000]


def test_sql_functions_match_column_functions(spark):
    register_sql_functions(spark)
    for function in SQL_FUNCTIONS:
        expected = PARSER_CASES[function]
        sql_expr = F.expr(f"{function.__name__}(value)")
        assert evaluate(spark, lambda _: sql_expr, list(expected)) == list(
            expected.values()
        )
