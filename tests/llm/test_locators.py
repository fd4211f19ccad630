import pytest
from pyspark.sql.functions import col

from shelfcast.llm import locators
from shelfcast.llm.exact_dedup import drop_exact_duplicates
from shelfcast.llm.locators import (
    row_locator,
    filter_by_locators,
    exclude_by_locators,
    ensure_parquet_path,
)
from shelfcast.llm.near_dedup import drop_near_duplicates
from shelfcast.sources.parquet import staged
from tests.llm.corpus import documents, edit_words, generate_text
from tests.support.meter import capture_spark_metrics
from tests.support.tables import write_tables

ROWS, FILES = 15_000, 6
# Row indices at the boundaries of 64-bit words, bitmaps and files.
BOUNDARY_INDICES = [0, 63, 64, 1023, 1024, 2499, 2500, 7777, ROWS - 1]


@pytest.fixture(scope="module")
def located(spark, tmp_path_factory):
    path = f"{tmp_path_factory.mktemp('located')}/50% of a table"
    spark.range(ROWS, numPartitions=FILES).write.parquet(path)
    df = spark.read.parquet(path)
    return df.select("id", row_locator(df))


@pytest.fixture(scope="module")
def listed(located):
    boundary_df = staged(located.filter(col("id").isin(BOUNDARY_INDICES)))
    return boundary_df.union(boundary_df)


def ids(df) -> list[int]:
    return sorted(df.toArrow()["id"].to_pylist())


@pytest.mark.parametrize("per_wave", [locators.BITMAPS_PER_WAVE, 2])
def test_splits_rows_exactly_without_rescanning_files(
    located, listed, monkeypatch, per_wave
):
    monkeypatch.setattr(locators, "BITMAPS_PER_WAVE", per_wave)
    with capture_spark_metrics(located.sparkSession) as metrics:
        assert ids(filter_by_locators(located, listed)) == BOUNDARY_INDICES
    assert metrics.rows_read < 4.1 * ROWS / FILES
    assert ids(exclude_by_locators(located, listed)) == sorted(
        set(range(ROWS)) - set(BOUNDARY_INDICES)
    )


def test_exclude_by_locators_avoids_shuffle(located, listed, capsys):
    exclude_by_locators(located, listed).explain()
    assert "hashpartitioning" not in capsys.readouterr().out


def test_filter_returns_same_rows_when_bitmaps_exceed_broadcast_limit(
    located, listed, as_if_large
):
    assert ids(filter_by_locators(located, listed)) == BOUNDARY_INDICES


def test_empty_locators_match_no_rows(located):
    assert filter_by_locators(located, located.limit(0)).isEmpty()
    assert exclude_by_locators(located, located.limit(0)).count() == ROWS


def test_partitioned_table_is_copied_only_when_filtered(spark, tmp_path):
    df = spark.range(10).selectExpr("id", "id % 2 AS half")
    df.write.partitionBy("half").parquet(path := f"{tmp_path}/table")
    assert ensure_parquet_path(spark.read.parquet(path)).endswith(path)
    copy_path = ensure_parquet_path(spark.read.parquet(path).filter("half = 1"))
    assert ids(spark.read.parquet(copy_path)) == [1, 3, 5, 7, 9]


def test_deduplicates_across_bitmap_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(locators, "BITMAPS_PER_WAVE", 1)
    text_a = generate_text(200, 1)
    text_b = generate_text(200, 2)
    data_dir = write_tables(
        tmp_path,
        one=documents(
            [
                (1, text_a),
                (2, edit_words(text_b, [9], "x")),
                (6, edit_words(text_a, [9], "x")),
            ]
        ),
        two=documents([(3, text_a), (4, text_b), (5, text_b)]),
    )
    deduplicated_df = drop_exact_duplicates(spark.read.parquet(data_dir))
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [2, 3, 5, 6]
    assert sorted(
        row.doc_id for row in drop_near_duplicates(deduplicated_df).collect()
    ) == [2, 3]
