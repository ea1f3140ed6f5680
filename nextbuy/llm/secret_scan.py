"""Detect and mask credentials in text.

1. One Aho-Corasick automaton finds the keywords of all rules in a single pass over the text.
2. A rule's regex is tried only at positions where one of its keywords starts.
3. A match is accepted only if it meets the minimum length and passes the rule's checksum, if any.

The automaton runs on normalised text: lowercased, with all hex digits mapped to one character.
This gives bare digit sequences a keyword too, so no regex has to search the full text. Each
partition is scanned independently without a shuffle.
"""

from __future__ import annotations

import re
import string
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    lit,
    sha2,
    size,
    struct,
    transform,
)

from nextbuy.llm import checksums
from nextbuy.llm.batches import select_id_and_text, map_texts, to_python_list

_SPANS_SCHEMA = "spans array<struct<kind: string, start: bigint, end: bigint>>"
_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})

_NORMALIZATION_TABLE = bytes(
    ord("0") if chr(code) in string.hexdigits else code
    for code in bytes(range(256)).lower()
)


@dataclass(frozen=True)
class SecretRule:
    """A detection rule. Every match of ``pattern`` must start with one of the ``keywords``.

    Keywords are case-insensitive, and any hex digit in them matches any other. The secret is the
    capture group named ``secret``, or the whole match if there is none. Only the secret is
    validated and masked. Its span is reported, or the whole match's if ``reports_match`` is set.
    """

    kind: str
    keywords: tuple[str, ...]
    pattern: str
    min_chars: int = 1
    checksum: Callable[[str], bool] | None = None
    reports_match: bool = False

    def accepts(self, secret: str) -> bool:
        return len(secret) >= self.min_chars and (
            not self.checksum or self.checksum(secret)
        )


# Secrets identifiable only by their format or a preceding key name.
BASE_RULES = (
    SecretRule(
        "assign",
        ("password", "passwd", "secret", "token", "api_key", "apikey"),
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?"""
        r"(?P<secret>[A-Za-z0-9+/_.=-]+)",
        min_chars=6,
        reports_match=True,
    ),
    SecretRule("access", ("AKIA",), r"AKIA[A-Z0-9]+", min_chars=20),
    SecretRule("hex", ("0" * 24,), r"[0-9a-f]+", min_chars=24),
)

# Published formats that include a checksum.
CHECKED_RULES = (
    SecretRule(
        "github",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
        r"\bgh[pousr]_[A-Za-z0-9]{36}\b",
        checksum=checksums.has_crc32,
    ),
    SecretRule(
        "npm", ("npm_",), r"\bnpm_[A-Za-z0-9]{36}\b", checksum=checksums.has_crc32
    ),
    SecretRule(
        "age",
        ("AGE-SECRET-KEY-1",),
        rf"\bAGE-SECRET-KEY-1[{checksums.BECH32.upper()}]{{58}}\b",
        checksum=checksums.has_bech32_check,
    ),
    SecretRule(
        "wallet",
        ("xprv", "yprv", "zprv"),
        rf"\b[xyz]prv[{checksums.BASE58}]{{107}}\b",
        checksum=checksums.has_base58_check,
    ),
    SecretRule(
        "card",
        (
            "0" * 15,
            "0000 0000 0000 0",
            "0000-0000-0000-0",
            "0000 000000 000",
            "0000-000000-000",
        ),
        r"(?<![\w.-])(?:(?:4\d|5[1-5]|6[05])\d\d([ -]?)\d{4}\1\d{4}\1\d{4}"
        r"|3[47]\d\d([ -]?)\d{6}\2\d{5})(?![\w-])",
        checksum=checksums.has_luhn_digit,
    ),
)

RULES = BASE_RULES + CHECKED_RULES


class Span(NamedTuple):
    kind: str
    start: int
    end: int


class SecretScanner:
    """Scans text using the keyword automaton and compiled regexes of a set of rules."""

    def __init__(self, rules: Sequence[SecretRule]) -> None:
        if not rules or not all(rule.keywords and all(rule.keywords) for rule in rules):
            raise ValueError(
                "a scan needs rules, and every rule needs keywords that are not empty"
            )
        self._rules = rules
        self._patterns = [re.compile(rule.pattern, re.ASCII) for rule in rules]
        self._automaton = ahocorasick.Automaton()
        for rule_idx, rule in enumerate(rules):
            # Hits are ordered by end offset. Equal-length keywords keep them in start order too.
            length = min(map(len, rule.keywords))
            for keyword in {
                _normalize_text(keyword[:length]) for keyword in rule.keywords
            }:
                existing_entries = self._automaton.get(keyword, ())
                self._automaton.add_word(
                    keyword, (*existing_entries, (rule_idx, length))
                )
        self._automaton.make_automaton()

    def spans(self, text: str) -> list[Span]:
        """Return the spans of the secrets in ``text``, sorted by start, then rule order."""
        findings = []
        for rule_idx, match, group in self._accepted(text):
            start, end = match.span(0 if self._rules[rule_idx].reports_match else group)
            findings.append((start, rule_idx, end))
        return [
            Span(self._rules[idx].kind, start, end)
            for start, idx, end in sorted(findings)
        ]

    def masked(self, text: str, mask: str) -> str:
        """Replace each secret in ``text`` with ``mask``, merging overlapping secrets."""
        parts, cursor = [], 0
        for start, end in sorted(
            match.span(group) for _, match, group in self._accepted(text)
        ):
            if start >= cursor:
                parts += text[cursor:start], mask
            cursor = max(cursor, end)
        return "".join([*parts, text[cursor:]])

    def _accepted(self, text: str) -> Iterator[tuple[int, re.Match, int]]:
        """Yield (rule index, match, secret group index) for each accepted match."""
        cursors = [0] * len(self._rules)
        for end_idx, hits in self._automaton.iter(_normalize_text(text)):
            for rule_idx, length in hits:
                start = end_idx + 1 - length
                match = start >= cursors[rule_idx] and self._patterns[rule_idx].match(
                    text, start
                )
                if match:
                    cursors[rule_idx], group = match.end(), match.re.groupindex.get(
                        "secret", 0
                    )
                    if self._rules[rule_idx].accepts(match[group]):
                        yield rule_idx, match, group


def find_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id`` and secret ``spans`` for each row, without the secret values.

    Each span has a ``kind``, a ``start`` and an exclusive ``end``, with offsets in code points.
    Spans are sorted by start, then rule order. Each rule takes its leftmost non-overlapping
    matches; a match that fails validation is dropped but still consumes its text. Spans from
    different rules may overlap. An assignment's span runs from its key to the end of its value.

    A null or empty text has no spans, and long texts are scanned whole in linear time. IDs are
    passed through, so rows with null or duplicate IDs are preserved. Other columns are dropped,
    and empty input gives empty output.
    """
    scanner = SecretScanner(rules)

    def scan_batch(texts: pa.Array) -> list[pa.Array]:
        return [
            pa.array(map(scanner.spans, to_python_list(texts)), pa.list_(_SPAN_TYPE))
        ]

    return map_texts(
        select_id_and_text(docs, id_column, text_column), scan_batch, _SPANS_SCHEMA
    )


def mask_secrets(
    docs: DataFrame,
    mask: str,
    rules: Sequence[SecretRule] = RULES,
    text_column: str = "text",
) -> DataFrame:
    """Mask the secrets ``find_secrets`` detects, preserving all rows, columns and null texts."""
    scanner = SecretScanner(rules)

    def mask_batch(texts: pa.Array) -> list[pa.Array]:
        masked = [text and scanner.masked(text, mask) for text in to_python_list(texts)]
        return [pa.array(masked, pa.string())]

    passthrough = struct("*").withField(text_column, lit("")).alias("row")
    rows = map_texts(
        docs.select(passthrough, col(text_column).alias("text")),
        mask_batch,
        "text string",
    )
    masked_row = col("row").withField(text_column, col("text"))
    return rows.select(masked_row.alias("row")).select("row.*")


def summarize_secrets(spans_df: DataFrame) -> DataFrame:
    """Summarise ``find_secrets`` output: base-rule counts and digest, plus all spans as text."""
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda span: concat_ws(":", *[span[f] for f in Span._fields])
        )
        return array_join(parts, ",")

    return spans_df.select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def _normalize_text(text: str) -> str:
    """Normalise text to one ASCII character per code point, so that offsets are preserved."""
    return (
        text.encode("ascii", "replace").translate(_NORMALIZATION_TABLE).decode("ascii")
    )
