"""Compression-based language identification.

Excerpts from each language form a Zstandard raw-content dictionary. A text is assigned the language
whose dictionary compresses it best, and is rejected if the margin over the runner-up is too small.
"""

import string
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    length,
    lit,
    min_by,
    pmod,
    substring,
    xxhash64,
)

from shelfcast.llm.frames import apply_arrow_udf, as_text, unique_column_name

UNDETERMINED = "und"
MIN_MARGIN = 0.01
MAX_LANGUAGES = 256

# Texts are compressed in chunks of this many bytes. In a longer chunk, the text's own earlier bytes
# would give better matches than any dictionary, and margins would shrink with length.
_PART_BYTES = 4096

# Syllables and short words distinguish languages, so allow matches as short as four bytes.
_LEVEL = 3
_TUNING = {"min_match": 4, "hash_log": 17, "source_size": _PART_BYTES}

# Digits and punctuation are not language-specific.
_IGNORED_BYTES = (string.digits + string.punctuation).encode()
_WHITESPACE_TO_SPACE = bytes.maketrans(
    string.whitespace.encode(), b" " * len(string.whitespace)
)

_PREDICTION_TYPE = pa.struct(
    {"lang_pred": pa.string(), "score": pa.float64(), "rejected": pa.bool_()}
)


def fit_dictionaries(
    docs: DataFrame,
    excerpts: int = 512,
    excerpt_chars: int = 512,
    text_column: str = "text",
    language_column: str = "lang",
) -> dict[str, bytes]:
    """Build each language's dictionary from at most ``excerpts`` of ``excerpt_chars`` characters.

    Texts are sampled by hash, so duplicates count once and row order doesn't matter. Rows with no
    language or no letters are ignored, and empty input returns no dictionaries. Raises
    ``ValueError`` if there are more than ``MAX_LANGUAGES`` languages.
    """
    labelled_docs = (
        docs.select(col(language_column).cast("string"), as_text(text_column))
        .toDF("language", "text")
        .filter((col("language") != UNDETERMINED) & col("text").rlike(r"\p{L}"))
        .withColumn("draw", xxhash64("text"))
    )
    start = pmod(F.hash("draw"), greatest(length("text") - excerpt_chars, lit(0)) + 1)
    excerpt = substring("text", start + 1, excerpt_chars).alias("excerpt")
    sample = (
        labelled_docs.select("language", "draw", excerpt)
        .groupBy("language", pmod("draw", lit(excerpts)).alias("place"))
        .agg(min_by("excerpt", "draw"))
        .take(MAX_LANGUAGES * excerpts + 1)
    )
    excerpts_by_language = defaultdict(list)
    for language, _, excerpt_text in sorted(sample):
        excerpts_by_language[language].append(excerpt_text)
    if len(excerpts_by_language) > MAX_LANGUAGES:
        raise ValueError(f"{language_column} holds more than {MAX_LANGUAGES} languages")
    return {
        language: _normalize_text(" ".join(texts))
        for language, texts in excerpts_by_language.items()
    }


def identify_language(
    docs: DataFrame,
    dictionaries: Mapping[str, bytes],
    min_margin: float = MIN_MARGIN,
    text_column: str = "text",
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``rejected``, replacing any columns with those names.

    ``lang_pred`` is the language that compresses the whole text best, with ties broken by name.
    ``score`` is its margin: the fraction of bytes saved relative to the runner-up, or 1 if there
    is only one language. A text is ``rejected`` if its score is below ``min_margin``.

    A text that is null or has no letters is labelled ``und``, scores 0 and is rejected, as is every
    text if there are no dictionaries. Each row, including duplicates, is classified by text alone.
    """
    prediction_col = unique_column_name(docs, "verdict")
    predictions = docs.withColumn(
        prediction_col, _predict_language(docs, dictionaries, min_margin, text_column)
    )
    return predictions.withColumns(
        {name: col(prediction_col)[name] for name in _PREDICTION_TYPE.names}
    ).drop(prediction_col)


def drop_unidentified(
    docs: DataFrame,
    dictionaries: Mapping[str, bytes],
    min_margin: float = MIN_MARGIN,
    text_column: str = "text",
) -> DataFrame:
    """Drop the rows that ``identify_language`` rejects, leaving the others unchanged."""
    return docs.filter(
        ~_predict_language(docs, dictionaries, min_margin, text_column)["rejected"]
    )


def _predict_language(
    docs: DataFrame,
    dictionaries: Mapping[str, bytes],
    min_margin: float,
    text_column: str,
) -> Column:
    classifier = _LanguageClassifier(dictionaries, min_margin)
    return apply_arrow_udf(
        docs.sparkSession, classifier, as_text(text_column), _PREDICTION_TYPE
    )


@dataclass(frozen=True)
class _LanguageClassifier:
    dictionaries: Mapping[str, bytes]
    min_margin: float

    def __call__(self, text: str) -> tuple[str, float, bool]:
        if not self.dictionaries or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, True
        data = _normalize_text(text)
        chunks = [
            data[start : start + _PART_BYTES]
            for start in range(0, len(data), _PART_BYTES)
        ]
        (best_size, language), *alternatives = sorted(
            (sum(len(compressor.compress(chunk)) for chunk in chunks), language)
            for language, compressor in self._compressors.items()
        )
        margin = 1 - best_size / alternatives[0][0] if alternatives else 1.0
        return language, margin, margin < self.min_margin

    @cached_property
    def _compressors(self) -> dict[str, zstandard.ZstdCompressor]:
        return {
            language: _build_compressor(content)
            for language, content in self.dictionaries.items()
        }


def _normalize_text(text: str) -> bytes:
    return f" {text.lower()} ".encode().translate(_WHITESPACE_TO_SPACE, _IGNORED_BYTES)


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters.from_level(
        _LEVEL, dict_size=len(content), **_TUNING
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)
