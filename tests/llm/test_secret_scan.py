"""Secret scanning tests. All passwords, keys and card numbers here are fake and grant no access."""

from __future__ import annotations

import re
import zlib
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from nextbuy.llm import checksums, cleaning, jobs
from nextbuy.llm.secret_scan import (
    CHECKED_RULES,
    RULES,
    SecretRule,
    SecretScanner,
    find_secrets,
    mask_secrets,
    summarize_secrets,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    generate_text,
    read_sample_rows,
)
from tests.support import assert_rows_equal

# Secret kind -> (full-text regex, capture group of the secret, minimum secret length).
REFERENCE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def reference_spans(text: str | None) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    spans += [
        (rule.kind, *match.span())
        for rule in CHECKED_RULES
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if rule.checksum(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def reference_report(doc_id: int | None, text: str | None) -> tuple:
    spans = ["{}:{}:{}".format(*span) for span in reference_spans(text)]
    counts = [sum(span.startswith(kind) for span in spans) for kind in REFERENCE_RULES]
    base_rule_spans = ",".join(
        span for span in spans if span.startswith(tuple(REFERENCE_RULES))
    )
    return (
        doc_id,
        *counts,
        sha256(base_rule_spans.encode()).hexdigest(),
        ",".join(spans),
    )


def encode_base_n(number: int, alphabet: str, width: int) -> str:
    base = len(alphabet)
    return "".join(
        alphabet[number // base**exponent % base] for exponent in reversed(range(width))
    )


def make_token(prefix: str) -> str:
    body = "MadeUpForTheTests".ljust(30, "x")
    return f"{prefix}_{body}{encode_base_n(zlib.crc32(body.encode()), checksums.BASE62, 6)}"


def make_wallet_key() -> str:
    payload = bytes.fromhex("0488ade4").ljust(78, b"\0")
    payload_with_checksum = payload + sha256(sha256(payload).digest()).digest()[:4]
    return encode_base_n(int.from_bytes(payload_with_checksum), checksums.BASE58, 111)


CHECKSUMMED_SECRETS = {
    make_token("ghp"): "github",
    make_token("npm"): "npm",
    "AGE-SECRET-KEY-1" + "GFPYYSJZ" * 6 + "GFPQ4EGAEX": "age",
    make_wallet_key(): "wallet",
    "4111 1111 1111 1111": "card",
    "5500-0000-0000-0004": "card",
    "340000000000009": "card",
}

TEXT_FRAGMENTS = [
    *[
        "password",
        "PassWD",
        "secret",
        "ſecret",
        "TOKEN",
        "toKen",
        "api_key",
        "APIKEY",
        "api",
    ],
    *[
        "AKIA",
        "akia",
        "ABCDEFGH",
        "0123456789ab",
        "abcdef",
        "ABCDEF012345",
        "x-1",
        "é",
        "🙂",
    ],
    *[*"\"':= \n", *CHECKSUMMED_SECRETS],
]


@settings(deadline=None, database=None, max_examples=1000)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join))
def test_keyword_prefilter_matches_full_text_scan(text):
    assert SecretScanner(RULES).spans(text) == reference_spans(text)


@pytest.mark.parametrize(
    "secret", CHECKSUMMED_SECRETS, ids=CHECKSUMMED_SECRETS.values()
)
def test_checksummed_secret_requires_valid_checksum(secret):
    scanner = SecretScanner(CHECKED_RULES)
    assert scanner.spans(f"🙂 {secret}.") == [
        (CHECKSUMMED_SECRETS[secret], 2, 2 + len(secret))
    ]
    for i in range(len(secret) - 4, len(secret)):
        replacement = "7" if secret[i] != "7" else "8"
        assert not scanner.spans(secret[:i] + replacement + secret[i + 1 :])


def test_checksums_accept_standard_test_vectors():
    assert checksums.has_luhn_digit("79927398713")
    assert checksums.has_bech32_check("A12UEL5L")
    assert checksums.has_base58_check("1111111111111111111114oLvT2")


def test_match_below_min_length_still_consumes_input():
    scanner = SecretScanner(RULES)
    assert scanner.spans("token=token: abcdefg") == []
    assert scanner.spans("token=secret: abcdefg") == [("assign", 0, 12)]


def test_assignment_span_includes_key_but_only_value_is_masked():
    scanner = SecretScanner(RULES)
    text = f"🙂 Api_Key = '{'0f' * 12}'"
    assert scanner.spans(text) == [("assign", 2, 37), ("hex", 13, 37)]
    assert scanner.masked(text, "#") == "🙂 Api_Key = '#'"


def test_custom_rules_can_share_keywords_of_any_length():
    rules = [
        SecretRule("pin", ("pin", "the pin is"), r"(?:pin|the pin is) (?P<secret>\w+)")
    ]
    rules.append(SecretRule("word", ("PIN",), "pin"))
    assert SecretScanner(rules).spans("the pin is 1234") == [
        ("word", 4, 7),
        ("pin", 11, 15),
    ]
    with pytest.raises(ValueError, match="keywords"):
        SecretScanner([SecretRule("anything", (), ".")])


def test_edge_case_rows_match_brute_force(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *[
            "a" * 23,
            "a" * 24,
            "A" + "a" * 24 + "F" + "0" * 30,
            "AKIA" + "Z" * 15,
            "AKIA" * 5,
        ],
        "漢字🙂 'Api_Key' : \"AKIA" + "0" * 24 + '" passwd=12345 passwd=123456',
        " and ".join(f"secret={secret}" for secret in CHECKSUMMED_SECRETS),
        f"{generate_text(0, 200_000)} token{' ' * 10**6}={'0f' * 10**6}",
    ]
    documents = [*enumerate(texts), (None, texts[-3]), (8, texts[8]), (8, texts[8])]
    report = summarize_secrets(find_secrets(make_corpus(spark, documents)))
    assert_rows_equal(report, [reference_report(*document) for document in documents])
    assert summarize_secrets(find_secrets(make_corpus(spark, []))).isEmpty()


def test_overlapping_secrets_are_masked_as_single_span(spark):
    texts = [f"é token = '{'ab' * 12}XY' or {make_token('npm')}.", "nothing", "", None]
    docs = make_corpus(spark, enumerate(texts))
    masked = mask_secrets(docs, "#")
    assert masked.columns == docs.columns
    assert_rows_equal(
        masked.select("doc_id", "text"), enumerate(["é token = '#' or #.", *texts[1:]])
    )


def test_sample_documents_match_brute_force_and_have_no_secrets_after_masking(
    spark, data_root
):
    data_dir = f"{data_root}/sf0.01"
    expected = [
        reference_report(*row)
        for row in read_sample_rows(data_dir, "documents", "doc_id", "text")
    ]
    assert any(row[1] for row in expected)
    assert_rows_equal(jobs.secret_scan(spark, data_dir), expected)
    assert (
        find_secrets(cleaning.remove_secrets(spark, data_dir))
        .filter("size(spans) > 0")
        .isEmpty()
    )
