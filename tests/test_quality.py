"""Tests that heuristic data quality reports flag the expected rows without false positives."""

from quartermill.operators.quality import find_mistyped_symbols
from tests.support.comparison import collect_sorted_tuples
from tests.support.made_up import make_timestamp, make_dataframe


def test_only_case_and_whitespace_mismatches_are_flagged_as_mistyped(spark):
    companies_df = make_dataframe(
        spark, "symbol string", [("ABC",), ("DEF",), ("def",)]
    )
    symbols_df = make_dataframe(
        spark,
        "symbol string",
        [("ABC",), ("abc",), ("abc",), ("DEF ",), ("def",), ("ABD",), ("ABC\t\r",)],
    )
    assert collect_sorted_tuples(
        find_mistyped_symbols({"list": symbols_df}, companies_df)
    ) == [
        ("list", "ABC\t\r", "ABC", 1),
        ("list", "DEF ", "DEF", 1),
        ("list", "abc", "ABC", 2),
    ]
