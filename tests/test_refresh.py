"""Tests for detecting stored feature rows changed by a sales correction."""

import math
import re

from shelfcast.operators.refresh import find_changed_rows
from tests.support import tables as build
from tests.test_query_plans import get_query_plan


def test_change_detection_joins_on_key_and_compares_all_columns(spark):
    def make_df(*days):
        rows = [
            ("CA_1", "pear", build.day(n), *values) for n, values in enumerate(days)
        ]
        schema = (
            "store_id string, item_id string, date date, sales float, sell_price double"
        )
        return spark.createDataFrame(rows, schema)

    unchanged = (1.0, 2.0), (None, 2.0), (1.0, math.nan)
    stored_df = make_df(
        *unchanged, (0.0, 2.0), (None, 2.0), (1.0, 2.0), (None, 2.0), (1.0, 2.0)
    )
    new_df = make_df(
        *unchanged,
        (-0.0, 2.0),
        (0.0, 2.0),
        (None, 2.0),
        (None, 3.0),
        (1.0, 1.0),
        (1.0, 2.0)
    )
    changed_df = find_changed_rows(new_df, stored_df)
    assert not re.search(r"Left keys.*sell_price", get_query_plan(changed_df))
    assert sorted(row.date for row in changed_df.collect()) == [
        build.day(n) for n in range(4, 9)
    ]
