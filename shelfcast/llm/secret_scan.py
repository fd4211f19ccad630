"""Secret detection using known patterns and a characters-per-token heuristic.

A tokenizer's learned subwords encode words and identifiers at three or four characters per token,
while random strings split into tokens of one or two. Digests are equally random but aren't secrets,
and source code identifiers can also tokenize poorly, so both are excluded before this check.
"""

import re
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    concat,
    concat_ws,
    greatest,
    lit,
    struct,
    substr,
    substring,
    when,
)

from shelfcast.llm.frames import apply_arrow_udf, as_text
from shelfcast.llm.vocabulary import Vocabulary

PATTERN_KINDS = ("assign", "access", "hex")
RANDOM_KIND = "random"

# Known secret patterns: credential assignments, cloud access key ids, and long hex strings.
_ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE,
)
_MIN_ASSIGNED_CHARS = 12
_ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX_RUN = re.compile(r"[0-9a-f]{16,}")

# MD5, SHA-1 and SHA-2 digests in hex, subresource integrity values, and UUIDs.
_DIGEST = re.compile(
    r"(?:0x)?(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128})"
    r"|sha(?:1|256|384|512)-[a-z0-9+/]{27,86}={0,2}"
    r"|[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}",
    re.IGNORECASE,
)

# One part of an identifier or path: a number, or an upper, lower or camel case word with an
# optional short numeric suffix.
_NAME_PART = re.compile(r"\d*|(?:[A-Z]+|[a-z]*(?:[A-Z]{1,5}[a-z]{2,})*)\d{0,4}")

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)


def scan_secrets(
    docs: DataFrame,
    vocabulary: Vocabulary,
    max_chars_per_token: float = 2.0,
    min_chars: int = 16,
    text_column: str = "text",
    spans_column: str = "secrets",
    whole_assignments: bool = False,
) -> DataFrame:
    """Scan each full text for secrets, and add or replace ``spans_column`` with their spans.

    Each span has a ``kind``, a ``start`` and an exclusive ``end``, as zero-based code point offsets.
    Spans of different kinds may overlap. They are sorted by start, then by kind in this order:

    * ``assign``: a value of 12 or more characters assigned to a password, token or similar name.
      With ``whole_assignments``, the span starts at the name instead of the value;
    * ``access``: ``AKIA`` followed by 14 or more uppercase letters or digits;
    * ``hex``: 16 or more lowercase hex digits;
    * ``random``: ``min_chars`` or more base64 characters, neither a digest nor an identifier, with
      a characters-per-token ratio below ``max_chars_per_token``.

    Null or empty texts have no spans. Rows are scanned independently, including duplicates.
    """
    candidate = re.compile(
        rf"[A-Za-z0-9+/_-]{{{min_chars},}}(?:={{1,2}}(?![A-Za-z0-9\"']))?"
    )
    scan = partial(
        _find_secrets, vocabulary, candidate, max_chars_per_token, whole_assignments
    )
    spans = apply_arrow_udf(docs.sparkSession, scan, as_text(text_column), _SPANS_TYPE)
    return docs.withColumn(spans_column, spans)


def redact_secrets(
    text: Column, spans: Column, placeholder: str = "[SECRET]"
) -> Column:
    """Replace each span in the text with a placeholder, merging overlapping spans."""

    def redact_span(acc: Column, span: Column) -> Column:
        prefix = substring(text, acc["end"] + 1, span["start"] - acc["end"])
        segment = when(span["start"] >= acc["end"], concat(prefix, lit(placeholder)))
        end = greatest(acc["end"], span["end"])
        return struct(
            concat_ws("", acc["text"], segment).alias("text"), end.alias("end")
        )

    def append_remainder(acc: Column) -> Column:
        return concat(acc["text"], substr(text, acc["end"] + 1))

    initial_value = struct(lit("").alias("text"), lit(0).alias("end"))
    return aggregate(spans, initial_value, redact_span, append_remainder)


def _find_secrets(
    vocabulary: Vocabulary,
    candidate: re.Pattern,
    max_chars_per_token: float,
    whole_assignments: bool,
    text: str,
) -> list[tuple[str, int, int]]:
    spans = list(_match_known_patterns(text, whole_assignments))
    for match in candidate.finditer(text):
        if _is_digest_or_identifier(match[0]):
            continue
        if len(match[0]) < max_chars_per_token * len(vocabulary.encode(match[0])):
            spans.append((RANDOM_KIND, *match.span()))
    return sorted(spans, key=lambda span: span[1])


def _match_known_patterns(
    text: str, whole_assignments: bool
) -> Iterator[tuple[str, int, int]]:
    for match in _ASSIGNMENT.finditer(text):
        if len(match[2]) >= _MIN_ASSIGNED_CHARS:
            yield "assign", *match.span(0 if whole_assignments else 2)
    yield from (("access", *match.span()) for match in _ACCESS_KEY.finditer(text))
    yield from (("hex", *match.span()) for match in _HEX_RUN.finditer(text))


def _is_digest_or_identifier(value: str) -> bool:
    """Return whether a string is a digest, or a path made up only of digests and identifiers."""
    return bool(_DIGEST.fullmatch(value)) or all(
        _DIGEST.fullmatch(segment)
        or all(map(_NAME_PART.fullmatch, re.split("[_-]", segment)))
        for segment in value.split("/")
    )
