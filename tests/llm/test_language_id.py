import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shelfcast.llm import language_id
from shelfcast.llm.language_id import (
    drop_unidentified,
    fit_dictionaries,
    identify_language,
)
from tests.llm.corpus import documents, generate_text
from tests.support.tables import write_tables


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (n, generate_text(100, n, lang), lang)
        for n in range(100, 200)
        for lang in ("aa", "bb")
    ]
    return spark.createDataFrame(documents(rows))


@pytest.fixture(scope="module")
def dictionaries(labelled):
    return fit_dictionaries(labelled)


def predict_languages(spark, dictionaries, *texts, **options):
    docs = spark.createDataFrame(documents(list(enumerate(texts))))
    predictions = identify_language(docs, dictionaries, **options).orderBy("doc_id")
    return predictions.select("lang_pred", "score", "rejected").collect()


def test_training_sample_is_bounded_and_ignores_duplicates_and_row_order(labelled):
    small_dictionaries = fit_dictionaries(labelled, excerpts=4, excerpt_chars=50)
    assert all(
        150 < len(content.decode()) <= 4 * 51 + 1
        for content in small_dictionaries.values()
    )
    assert (
        fit_dictionaries(labelled.union(labelled).repartition(3), 4, 50)
        == small_dictionaries
    )


def test_prediction_uses_full_text_and_ignores_case(spark, dictionaries):
    mixed_text = generate_text(3000, 1, "aa") + " " + generate_text(9000, 2, "bb")
    predictions = predict_languages(
        spark, dictionaries, mixed_text, generate_text(40, 3, "bb").upper()
    )
    assert [(row.lang_pred, row.rejected) for row in predictions] == [("bb", False)] * 2


def test_rejects_low_margins_and_breaks_ties_alphabetically(spark, dictionaries):
    mixed_text = generate_text(200, 1, "aa") + " " + generate_text(200, 2, "bb")
    monolingual, mixed = predict_languages(
        spark, dictionaries, generate_text(400, 3), mixed_text, min_margin=0.15
    )
    assert (monolingual.rejected, mixed.rejected) == (False, True)
    identical_dictionaries = dict.fromkeys(["zz", "aa"], dictionaries["aa"])
    assert predict_languages(spark, identical_dictionaries, generate_text(50)) == [
        ("aa", 0, True)
    ]
    assert predict_languages(spark, {"aa": dictionaries["aa"]}, "x") == [
        ("aa", 1, False)
    ]


def test_classifies_every_edge_case_row(odd, dictionaries):
    assert fit_dictionaries(odd).keys() == {"aa", "bb"}
    predictions = identify_language(odd, dictionaries).collect()
    expected = ["und"] * 4 + ["aa"] * 5 + ["bb"] * 2 + ["aa", "und"]
    assert [row.lang_pred for row in predictions] == expected
    assert [row.rejected for row in predictions] == [lang == "und" for lang in expected]
    identified_rows = [
        row for row, lang in zip(odd.collect(), expected) if lang != "und"
    ]
    assert drop_unidentified(odd, dictionaries).collect() == identified_rows


def test_handles_empty_input_and_empty_dictionaries(spark, odd, dictionaries):
    assert fit_dictionaries(odd.limit(0)) == {}
    assert predict_languages(spark, {}, "words") == [("und", 0, True)]
    assert identify_language(odd.limit(0), dictionaries).isEmpty()


def test_rejects_too_many_languages(labelled, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_LANGUAGES", 1)
    with pytest.raises(ValueError, match="more than 1 languages"):
        fit_dictionaries(labelled, excerpts=3)
