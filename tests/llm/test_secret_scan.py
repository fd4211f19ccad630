"""Tests for secret scanning. All credentials in this module are fake."""

import base64
import hashlib
import random
import string
import uuid

import pytest
from pyspark.sql.functions import col
from shelfcast.llm.secret_scan import redact_secrets, scan_secrets
from tests.llm.corpus import documents, generate_text
from tests.support.tables import write_tables

ACCESS_KEY = "AKIA" + "EXAMPLE" * 2
RANDOM_KEY = "q7Zx2LmP9vKd4RtY8wNc3Hb6"


@pytest.fixture
def scan(spark, vocabulary):
    def scan_texts(*texts):
        docs = spark.createDataFrame(documents(list(enumerate(texts))))
        rows = scan_secrets(docs, vocabulary).orderBy("doc_id").collect()
        return [
            [(kind, row.text[start:end]) for kind, start, end in row.secrets]
            for row in rows
        ]

    return scan_texts


def test_known_patterns_require_minimum_length(scan):
    cases = {
        '🙂 PassWord\' : "correct.horse"': [("assign", "correct.horse")],
        "apikey=eleven.char": [],
        "token=token = twelve.chars": [],
        "ſecret=correct.horse": [],
        f"{ACCESS_KEY} {ACCESS_KEY[:-1]}": [("access", ACCESS_KEY)],
        "1111222233334444 111122223333444": [("hex", "1111222233334444")],
        f"api_key={ACCESS_KEY}": [("assign", ACCESS_KEY), ("access", ACCESS_KEY)],
    }
    assert scan(*cases) == list(cases.values())


def test_detects_random_strings_by_tokenization(scan):
    rng = random.Random(0)
    alphabet = string.ascii_letters + string.digits
    keys = ["".join(rng.choices(alphabet, k=rng.randint(20, 60))) for _ in range(200)]
    keys += [
        base64.b64encode(rng.randbytes(rng.randint(18, 48))).decode()
        for _ in range(200)
    ]
    findings = scan(*(f"use {key}, please" for key in keys))
    assert sum(("random", key) in spans for key, spans in zip(keys, findings)) >= 396


def test_digests_identifiers_and_words_are_not_flagged_as_random(scan):
    non_secrets = [
        *(
            hashlib.new(name, b"x").hexdigest()
            for name in ("md5", "sha1", "sha256", "sha512")
        ),
        "sha384-" + base64.b64encode(hashlib.sha384(b"x").digest()).decode(),
        f"objects/{uuid.uuid5(uuid.NAMESPACE_DNS, 'x')}/v2",
        "getXMLHttpRequestHeader2 MAX_TCP_RX_QLEN_64 x86_64-pc-linux-gnu src/main/java/utf8",
        "Donaudampfschifffahrtsgesellschaft 20240131235959000000 convert2markdown4everyone",
        generate_text(50).replace(" ", ""),
    ]
    assert not [
        span for spans in scan(*non_secrets) for span in spans if span[0] == "random"
    ]


def test_detects_secret_at_end_of_long_text(scan):
    assert scan(f"{generate_text(100_000)} {RANDOM_KEY}") == [[("random", RANDOM_KEY)]]


def test_redaction_merges_overlapping_findings(spark, vocabulary):
    texts = [f"é token={RANDOM_KEY} or {ACCESS_KEY}.", RANDOM_KEY, "clean", None]
    scanned_df = scan_secrets(
        spark.createDataFrame(documents(list(enumerate(texts)))), vocabulary
    )
    redacted_df = scanned_df.orderBy("doc_id").select(
        redact_secrets(col("text"), col("secrets"), "#")
    )
    assert [row[0] for row in redacted_df.collect()] == [
        "é token=# or #.",
        "#",
        "clean",
        None,
    ]


def test_edge_case_rows_and_empty_input_have_no_findings(odd, vocabulary):
    scanned_df = scan_secrets(odd, vocabulary)
    assert [row.secrets for row in scanned_df.collect()] == [[]] * odd.count()
    assert scanned_df.drop("secrets").collect() == odd.drop("secrets").collect()
    assert scan_secrets(odd.limit(0), vocabulary).isEmpty()
