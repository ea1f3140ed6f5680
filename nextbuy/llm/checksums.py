"""Validate the checksums embedded in credentials to filter out false positives."""

from __future__ import annotations

import string
import zlib
from functools import reduce
from hashlib import sha256

# Encoding alphabets, ordered by ascending digit value.
BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
BASE58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
BECH32 = "qpzry9x8gf2tvdw0s3jn54khce6mua7l"

# Generator coefficients for the Bech32 checksum (BIP 173).
_BECH32_GENERATOR = (0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)


def has_crc32(token: str) -> bool:
    """Check that a ``prefix_body`` token ends in the six-digit Base62 CRC-32 of the preceding body."""
    body = token.partition("_")[2]
    return _decode_base_n(body[-6:], BASE62) == zlib.crc32(body[:-6].encode())


def has_luhn_digit(number: str) -> bool:
    """Check that the number ends in a valid Luhn check digit, ignoring non-digit characters."""
    digits = [int(digit) for digit in reversed(number) if digit in string.digits]
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return (sum(digits[::2]) + sum(doubled)) % 10 == 0


def has_base58_check(key: str) -> bool:
    """Check that the decoded key ends in the first four bytes of its payload's double SHA-256."""
    value = _decode_base_n(key, BASE58)
    n_leading_zeros = len(key) - len(key.lstrip(BASE58[0]))
    data = value.to_bytes(n_leading_zeros + (value.bit_length() + 7) // 8)
    return sha256(sha256(data[:-4]).digest()).digest()[:4] == data[-4:]


def has_bech32_check(key: str) -> bool:
    """Check the Bech32 checksum over the prefix and data parts, separated by the last ``1``."""
    prefix, _, data = key.lower().rpartition("1")
    high_bits = [ord(c) >> 5 for c in prefix]
    low_bits = [ord(c) & 31 for c in prefix]
    remainder = 1
    for value in (*high_bits, 0, *low_bits, *map(BECH32.index, data)):
        overflow, remainder = divmod(remainder << 5 | value, 1 << 30)
        for bit, term in enumerate(_BECH32_GENERATOR):
            remainder ^= term * (overflow >> bit & 1)
    return remainder == 1


def _decode_base_n(digits: str, alphabet: str) -> int:
    return reduce(
        lambda acc, digit: acc * len(alphabet) + alphabet.index(digit), digits, 0
    )
