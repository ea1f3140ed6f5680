"""Compare the CSV line expressions with a character-level reference parser on synthetic lines."""

from __future__ import annotations

import math
import random

from nextbuy.functions.csv_fields import MISSING_TOKENS
from nextbuy.sources.csv_lines import ACCEPTED, REJECTED, SKIPPED, classify_lines
from nextbuy.sources.schemas import BRANCH_CSV_SCHEMA, SCHEMAS

VALID_FIELDS = [
    "1",
    "007",
    "-3",
    "+4",
    " 5 ",
    '"6"',
    '" 7"',
    "",
    "NA",
    "2147483647",
    "0" * 30,
]
CORRUPTION_FRAGMENTS = [
    *'",.eE+- 09\t\r\n\x00_x;',
    "e400",
    "e-400",
    "9" * 19,
    "\u00a0",
    "\u2028",
    "１",
]


def reference_split_line(line: str) -> list[str] | None:
    fields, in_quotes = [""], False
    for character in line:
        in_quotes ^= character == '"'
        if character == "," and not in_quotes:
            fields.append("")
        else:
            fields[-1] += character
    unquoted = [f[1:-1] if len(f) > 1 and f[0] == f[-1] == '"' else f for f in fields]
    return (
        None if '"' in "".join(unquoted) else [field.strip(" ") for field in unquoted]
    )


def reference_parse_number(text: str, bits: int | None) -> float | None:
    if text in MISSING_TOKENS:
        return None
    if not set(text) <= set("+-0123456789" if bits else "+-0123456789.eE"):
        raise ValueError(text)
    number = int(text) if bits else float(text)
    in_range = (
        -(2 ** (bits - 1)) <= number < 2 ** (bits - 1)
        if bits
        else math.isfinite(number)
    )
    if not in_range:
        raise ValueError(text)
    return number


def reference_classify_line(line: str) -> tuple:
    if not line.strip(" "):
        return SKIPPED, None, None
    fields = reference_split_line(line)
    if fields is None or len(fields) != 5:
        return REJECTED, "quoting" if fields is None else "field_count", None
    values = []
    for name, text, bits in zip(
        BRANCH_CSV_SCHEMA.names, fields, (64, 32, 32, 32, None)
    ):
        try:
            values.append(reference_parse_number(text, bits))
        except ValueError:
            return REJECTED, "bad_value", name
    return ACCEPTED, *values


def random_line(rng: random.Random) -> str:
    line = ",".join(rng.choices(VALID_FIELDS, k=rng.choice([1, 5, 5, 5, 5, 5, 5])))
    for _ in range(rng.randint(0, 3)):
        position = rng.choice([rng.randint(0, len(line)), len(line)])
        line = line[:position] + rng.choice(CORRUPTION_FRAGMENTS) + line[position:]
    return line


def test_classify_lines_matches_reference_on_randomly_corrupted_input(spark):
    rng = random.Random(0)
    lines = {line_no: random_line(rng) for line_no in range(2, 40_000)}
    input_rows = [("random.csv", *line) for line in lines.items()]
    classified = classify_lines(
        spark.createDataFrame(input_rows, SCHEMAS["trust_csv_lines"])
    ).collect()
    assert len(classified) == len(lines)
    for row in classified:
        columns = (
            BRANCH_CSV_SCHEMA.names
            if row.outcome == ACCEPTED
            else ["reason", "bad_column"]
        )
        line = lines[row.line_no]
        assert (
            row.outcome,
            *(row[name] for name in columns),
        ) == reference_classify_line(line), repr(line)
