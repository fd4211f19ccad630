"""Tests for price list parsing. All input lines, including the malformed ones, are synthetic."""

import csv
import io
import random

from shelfcast import schemas
from shelfcast.operators.price_lists import parse_price_lists
from tests.support import tables as build

HEADER = "store_id,item_id,wm_yr_wk,sell_price"

EXPECTED_PARSE_RESULTS = {
    "S,I,202401,1.50": ("S", "I", 202401, 1.5),
    '"S","a ""b"", c","007","-2"': ("S", 'a "b", c', 7, -2.0),
    ' S,na ,1,""': (" S", "na ", 1, None),
    'S,"""",999999999999999999,"NA"': ("S", '"', 999999999999999999, None),
    "S,I,1,NaN": ("S", "I", 1, None),
    "S,I,1,": ("S", "I", 1, None),
    "S,\U0001f34e ,1,0": ("S", "\U0001f34e ", 1, 0.0),
    'S,"' + '""' * 100_000 + '",1,2': ("S", '"' * 100_000, 1, 2.0),
    "": "wrong_field_count",
    "S,I,1": "wrong_field_count",
    "S,I,1,2,": "wrong_field_count",
    "," * 100_000: "wrong_field_count",
    'S,5" nail,1,2': "stray_quote",
    'S,"I"x,1,2': "stray_quote",
    'S, "I",1,2': "stray_quote",
    'S,I,1,"2': "stray_quote",
    "NA,I,1,2": "missing_series",
    'S,"",1,2': "missing_series",
    HEADER: "bad_week",
    "S,I,,2": "bad_week",
    "S,I,-1,2": "bad_week",
    "S,I,١,2": "bad_week",
    "S,I,1000000000000000000,2": "bad_week",
    "S,I,1,2.": "bad_price",
    "S,I,1,.5": "bad_price",
    "S,I,1,1e3": "bad_price",
    "S,I,1, 2": "bad_price",
    "S,I,1,2\n": "bad_price",
    'S,I,1,"3,49"': "bad_price",
}


def make_numbered_lines(*files):
    """Build a table of numbered lines, each duplicated. ``None`` simulates a missing line."""
    rows = [
        (f, n, line) for f, lines in enumerate(files) for n, line in enumerate(lines, 1)
    ]
    return build.table(
        schemas.PRICE_LIST_LINES, [row for row in rows if row[2] is not None] * 2
    )


def collect_parse_results(spark, *files):
    rows = parse_price_lists(
        spark.createDataFrame(make_numbered_lines(*files))
    ).orderBy("file_id", "line_no")
    rows = rows.collect()
    assert all(row[3:7] == (None,) * 4 for row in rows if not row.accepted)
    return [row[3:7] if row.accepted else row.reason for row in rows]


def test_each_line_is_parsed_or_rejected_with_reason(spark):
    assert collect_parse_results(spark, [HEADER, *EXPECTED_PARSE_RESULTS]) == list(
        EXPECTED_PARSE_RESULTS.values()
    )


def test_each_file_is_parsed_with_its_own_header(spark):
    assert collect_parse_results(
        spark,
        ['"sell_price",,remark,remark,wm_yr_wk,item_id,store_id', "2,a,b,c,1,I,S"],
        [None, HEADER, "S,I,1,2"],
        ["store_id,item_id,wm_yr_wk,Sell_Price", "S,I,1,2"],
        [f"{HEADER},item_id", "S,I,1,2,I"],
        [f'{HEADER},re"mark', "S,I,1,2,"],
        [HEADER],
    ) == [("S", "I", 1, 2.0), *["no_header"] * 2, *["bad_header"] * 3]


def test_csv_writer_output_round_trips(spark):
    rng = random.Random(1)

    def make_text():
        return "".join(rng.choices('",\\ é\t$x', k=rng.randint(1, 6)))

    rows = [
        (make_text(), make_text(), rng.randrange(10**9), rng.randrange(999) / 100)
        for _ in range(500)
    ]
    buffer = io.StringIO()
    csv.writer(buffer).writerows(rows[:250])
    csv.writer(buffer, quoting=csv.QUOTE_ALL).writerows(rows[250:])
    assert (
        collect_parse_results(spark, [HEADER, *buffer.getvalue().splitlines()]) == rows
    )
