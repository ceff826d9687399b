import csv
import io
import random
from datetime import UTC, date, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from haulstats.functions.csv_cells import cell_value, ends_inside_quotes, split_cells
from haulstats.functions.keys import folder_name
from haulstats.functions.text import strip, words
from haulstats.functions.values import (
    as_date,
    as_float,
    as_integer,
    as_minutes,
    as_number,
    utc_date,
)
from haulstats.session import session_settings
from tests.awkward_tables import BOM, SPACES, TYPES
from tests.support import frame

PARSER_CASES = {
    as_integer: {
        "+7": 7,
        "007": 7,
        " -3 ": -3,
        str(-(2**63)): -(2**63),
        **dict.fromkeys(
            [str(2**63), "", "2.0", "1e2", "\t1", "1\n", "- 1", "1_0", None]
        ),
    },
    as_number: {
        "5.": 5.0,
        " .5 ": 0.5,
        "-1E+2": -100.0,
        "9.9e37": 9.9e37,
        "1e-999": 0.0,
        "0" * 50 + "1": 1.0,
        **dict.fromkeys(
            [
                "",
                ".",
                "1,5",
                "3 kg",
                "NaN",
                "inf",
                "1d",
                "0x10",
                "1e38",
                "-1e999",
                "9" * 39,
                "1e",
            ]
        ),
    },
    as_float: {
        "144449.04": 144449.046875,
        "0.1": float(np.float32(0.1)),
        "1f": None,
        "2e38": None,
    },
    as_minutes: {
        "0:45": 45,
        "25:10": 1510,
        "1:75": 135,
        "-1:30": -30,
        " 1 : -5 ": 55,
        f"0:{2**31 - 1}": 2**31 - 1,
        f"{2**63 // 60 + 1}:{-(2**63)}": 52,
        **dict.fromkeys(
            ["90", "1:", ":1", "1:30:00", f"0:{2**31}", f"{2**62}:0", f"0:{2**64}"]
        ),
    },
    as_date: {
        "2024-02-29": date(2024, 2, 29),
        "0001-01-01": date(1, 1, 1),
        "9999-12-31": date(9999, 12, 31),
        **dict.fromkeys(
            [
                "2023-02-29",
                "0000-01-01",
                "2024-1-05",
                "2024-01-05 00:00",
                " 2024-01-05",
                "2024",
            ]
        ),
    },
}


def apply_column_function(spark, column_fn, texts) -> dict:
    df = frame(spark, "text string", [(text,) for text in texts])
    return dict(df.select("text", column_fn(F.col("text"))).collect())


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("parse", PARSER_CASES)
def test_parsers_convert_valid_text_and_return_null_otherwise(spark, parse, ansi):
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert (
            apply_column_function(spark, parse, PARSER_CASES[parse])
            == PARSER_CASES[parse]
        )


def test_whitespace_handling_matches_python(spark):
    characters = [
        *SPACES,
        BOM,
        "\N{ZERO WIDTH SPACE}",
        "\N{MONGOLIAN VOWEL SEPARATOR}",
        "\0",
        "\x1b",
    ]
    texts = ["", *(f"{c}a{c}{c}b{c}" for c in characters), "a" + " " * 200_000 + "b"]
    assert apply_column_function(spark, words, texts) == {
        text: text.split() for text in texts
    }
    assert apply_column_function(spark, strip, texts) == {
        text: text.strip() for text in texts
    }


def test_csv_cells_are_unquoted_but_not_trimmed(spark):
    expected = {
        "a, b ,,": ["a", " b ", None, None],
        '"a,b","",c': ["a,b", None, "c"],
        '"say ""5""",""""': ['say "5"', '"'],
        '5" pipe,"\\"': ['5" pipe', "\\"],
    }
    assert (
        apply_column_function(
            spark, lambda line: F.transform(split_cells(line), cell_value), expected
        )
        == expected
    )


def test_csv_cells_from_python_writer_round_trip(spark):
    rng, expected = random.Random(0), {}
    for _ in range(3000):
        cells = [
            "".join(rng.choices('a ,""\\\n', k=rng.randrange(5)))
            for _ in range(rng.randint(1, 5))
        ]
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        ).writerow(cells)
        expected[buffer.getvalue().removesuffix("\r\n")] = [
            cell or None for cell in cells
        ]
    assert (
        apply_column_function(
            spark, lambda line: F.transform(split_cells(line), cell_value), expected
        )
        == expected
    )


def test_distinguishes_unclosed_quoted_cell_from_literal_quote(spark):
    expected = {
        'a,"b': True,
        '"a,""b': True,
        'a,"b"': False,
        'a,5" pipe': False,
        "a,b": False,
        '""': False,
    }
    assert apply_column_function(spark, ends_inside_quotes, expected) == expected


def test_folder_names_are_unique_ignoring_case(spark):
    names = apply_column_function(spark, folder_name, set(TYPES)).values()
    assert len({name.lower() for name in names}) == len(set(TYPES))
    assert all(name.isascii() and "/" not in name and len(name) < 100 for name in names)


def test_utc_date_ignores_session_time_zone(spark):
    timestamps = [
        datetime(2024, 3, 1, 23, 59, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, 59, 500, tzinfo=UTC),
    ]
    with session_settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        dates_df = frame(spark, "at timestamp", [(ts,) for ts in timestamps]).select(
            utc_date(F.col("at"))
        )
        assert [day for (day,) in dates_df.collect()] == [
            ts.date() for ts in timestamps
        ]
