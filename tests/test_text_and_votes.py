import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from gleanery.functions import text, votes
from tests.support import apply_column_function


def test_clean_field(spark):
    cases = {
        None: "",
        " \t a\tb\nc\r\nd \n": "a b c d",
        "\xa0\u3000x\u2003y\u2028": "x\u2003y",
        "\u200bx": "\u200bx",
    }
    assert apply_column_function(spark, text.clean_field, cases) == cases


def test_normalize_whitespace(spark):
    cases = {"  a \xa0\n b\tc\u3000": "a b c", "a b": "a b", "\n": "", None: None}
    assert apply_column_function(spark, text.normalize_whitespace, cases) == cases


def test_tokenize_splits_on_all_but_basic_letters_and_digits(spark):
    cases = {
        "Ёлка ещё für C++ 3.14 Map_Reduce Слово": "лка ещ f r c 3 14 map reduce слово".split(),
        "?!": [],
        None: None,
    }
    assert apply_column_function(spark, text.tokenize, cases) == cases


def test_word_counts_match_python_counter(spark):
    rng = random.Random(1)
    texts = [" ".join(rng.choices("a b ab я 1".split(), k=size)) for size in range(40)]
    actual = apply_column_function(
        spark, lambda col: text.word_counts(text.tokenize(col)), [*texts, None]
    )
    assert not actual.pop(None)
    for value, counts in actual.items():
        assert list(map(tuple, counts)) == sorted(Counter(value.split()).items())


@pytest.mark.parametrize(
    ("data_type", "cases"),
    [
        (
            "int",
            {" 4 ": 4, "+5": 5, "007": 7, "-2147483648": -(2**31), "2147483648": None},
        ),
        (
            "int",
            dict.fromkeys(
                ["3.0", "1e2", "", " ", "\t4", "4\n", "3d", "+ 1", "٣", None]
            ),
        ),
        ("bigint", {"4294967295": 4294967295, "99999999999999999999": None}),
    ],
)
def test_parse_integer(spark, data_type, cases):
    assert (
        apply_column_function(
            spark, lambda col: votes.parse_integer(col, data_type), cases
        )
        == cases
    )


def test_lenient_vote_parsing(spark):
    cases = {
        "3.7": 3.0,
        "1e2": 100.0,
        "-2.5": -2.0,
        ".5": 0.0,
        "3.": 3.0,
        "+1E+1": 10.0,
    }
    cases |= dict.fromkeys(
        ["", "nan", "1,024", "3d", "0x10", "1_0", ".", "1e", None], 0.0
    )
    cases |= dict.fromkeys(["inf", "-Infinity", "+INF", "1e999"])
    actual = apply_column_function(
        spark, lambda col: votes.coerce_votes(votes.parse_number(col)), cases
    )
    assert actual == cases


def test_half_even_percentage_matches_python_round(spark):
    totals_df = spark.range(1).select(
        F.explode(F.lit([0, 3, 32, 160, 800, 4000, 20000])).alias("n")
    )
    pairs_df = totals_df.select("n", F.explode(F.sequence(F.lit(0), "n")).alias("part"))
    for n, part, percentage in pairs_df.select(
        "*", votes.percentage("part", "n", "half_even")
    ).collect():
        assert percentage == (round(part / n * 100, 2) if n else 0.0)


def test_half_up_and_half_even_rounding_differ_on_tie(spark):
    percentage_cols = [
        votes.percentage(F.lit(1), F.lit(32), mode) for mode in ("half_up", "half_even")
    ]
    assert tuple(spark.range(1).select(*percentage_cols).first()) == (3.13, 3.12)
