import gzip
import math
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col

from shelfcast.plans.preparation import daily_panel_build, load_or_build_features
from shelfcast.schemas import InputError
from shelfcast.sources import csv_files, folders, parquet
from shelfcast.sources.csv_files import CsvFormat, read_csv, write_csv
from shelfcast.sources.tables import RetailTables
from tests.support import tables as build
from tests.support.compare import assert_same_rows

RAW_FILES = {
    "sales_wide.csv": "d_2,state_id,store_id,cat_id,dept_id,item_id,id,d_1\n,CA,S,C,D,I,I_S,3\n",
    "sell_prices.csv": "sell_price,wm_yr_wk,item_id,store_id\r\n2.5,202341,I,S\r\n",
    "day_calendar.csv": (
        "date,wm_yr_wk,weekday,wday,month,year,d,event_name_1,event_type_1,snap_CA\n"
        '2023-10-07,202341,Saturday,1,10,2023,d_1,"A, ""B""",,1\n'
    ),
}


def write_files(folder, files):
    for name, text in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(text.encode())
    return folder


def test_csv_columns_are_resolved_by_header_name(spark, tmp_path):
    panel = (
        daily_panel_build(spark, write_files(tmp_path, RAW_FILES))
        .orderBy("d")
        .collect()
    )
    ids = ("I_S", "I", "D", "C", "S", "CA")
    assert panel == [
        (
            *ids,
            "d_1",
            3.0,
            build.day(1),
            202341,
            "Saturday",
            10,
            2023,
            'A, "B"',
            None,
            1,
            2.5,
        ),
        (*ids, "d_2", *[None] * 10),
    ]


@pytest.mark.parametrize("date", ["2023-13-07", "07/10/2023", "2023-10", "soon"])
def test_malformed_date_fails_job(spark, tmp_path, date):
    # Inject a synthetic malformed date.
    bad_csv = RAW_FILES["day_calendar.csv"].replace("2023-10-07", date)
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        daily_panel_build(
            spark, write_files(tmp_path, RAW_FILES | {"day_calendar.csv": bad_csv})
        )


def test_csv_round_trip_preserves_strings_and_numbers(spark, tmp_path):
    texts = [
        None,
        "",
        " ",
        " a ",
        "NA",
        "\\N",
        "null",
        "#x",
        '"',
        '""',
        '"a"',
        "a,b",
        "\\",
        '\\"',
    ]
    texts += ["a\nb", "a\r\nb", "a\rb", "\t", "é", "é", "﻿a", "text", "x" * 100_000]
    numbers = [None, 0.1 + 0.2, 1e-300, math.nan, math.inf, -math.inf]
    schema = {"text": "string", "n": "int", "number": "double"}
    expected = build.table(
        schema, [(text, n, numbers[n % 6]) for n, text in enumerate(texts)]
    )
    write_csv(spark.createDataFrame(expected), f"{tmp_path}/t.csv")
    actual_df = read_csv(
        spark, f"{tmp_path}/t.csv", schema.get, CsvFormat(line_breaks=True)
    )
    assert_same_rows(actual_df, expected)


def test_read_csv_supports_different_column_order_per_file(spark, tmp_path):
    files = {
        "a.csv": "\N{BYTE ORDER MARK}text,n\nx,1\n",
        "b.csv": '"n",text\nNA,y\n',
        "c.csv": "",
    }
    (write_files(tmp_path, files) / "d.csv.gz").write_bytes(
        gzip.compress(b"n,text\n3,z\n")
    )
    df = read_csv(
        spark, str(tmp_path), {"text": "string", "n": "int"}.get, CsvFormat("NA")
    )
    assert sorted(df.collect()) == [("x", 1), ("y", None), ("z", 3)]


def test_csv_write_splits_large_tables_and_read_validates_headers(
    spark, tmp_path, monkeypatch
):
    def read_table():
        return read_csv(
            spark, f"{tmp_path}/t.csv", lambda _: "bigint", CsvFormat(same_header=True)
        )

    monkeypatch.setattr(csv_files, "CELLS_PER_FILE", 20)
    df = spark.range(25, numPartitions=1).withColumn("twice", col("id") * 2)
    write_csv(df, f"{tmp_path}/t.csv")
    assert len(build.get_file_mtimes(tmp_path)) == 3
    assert_same_rows(read_table(), df)

    write_files(tmp_path, {"t.csv/swapped.csv": "twice,id\n2,1\n"})
    with pytest.raises(Exception, match="header does not conform"):
        read_table().collect()


def test_table_resolves_to_first_matching_folder(spark, awkward, tmp_path):
    override_folder = build.write_tables(
        tmp_path, issued_forecasts=build.predictions([])
    )
    tables = RetailTables(spark, [override_folder, awkward])
    assert tables.predictions.isEmpty() and not tables.scenarios.isEmpty()


def test_stored_predictions_override_feed_only_with_success_marker(
    spark, awkward, tmp_path
):
    spark.createDataFrame(build.predictions([])).write.parquet(
        f"{tmp_path}/predictions.parquet"
    )
    assert RetailTables(spark, [tmp_path, awkward]).predictions.isEmpty()
    (tmp_path / "predictions.parquet" / "_SUCCESS").unlink()
    with pytest.raises(InputError, match="half-written"):
        RetailTables(spark, [tmp_path, awkward]).path("issued_forecasts")


def test_table_path_can_be_overridden(spark, awkward, tmp_path):
    build.write_tables(tmp_path, days=build.calendar(3))
    tables = RetailTables(spark, [f"day_calendar={tmp_path}/days.parquet", awkward])
    assert tables.calendar.count() == 3 and not tables.prices.isEmpty()


def fake_session(master: str, conf: dict):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None, chosen=[])
    context.setCheckpointDir = context.chosen.append
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_work_folder_uses_configured_checkpoint_dir():
    spark = fake_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
    assert folders.new_work_folder(spark).startswith("hdfs:///shared/shelfcast-")
    assert spark.sparkContext.chosen == ["hdfs:///shared/"]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        folders.ensure_shared_folder(fake_session(master, {}))


def test_small_feature_table_has_one_file_per_month_partition(spark, small, tmp_path):
    load_or_build_features(spark, small, tmp_path)
    files = build.get_file_mtimes(tmp_path / "features.parquet")
    assert len(files) == len({path.parent for path in files}) > 20
