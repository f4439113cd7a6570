"""Secret detection rules: keywords, regex patterns and checksum validators."""

import hashlib
import re
import string
import zlib
from collections.abc import Callable
from dataclasses import dataclass

# Alphabets used to encode tokens and keys.
_BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
_BASE58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"


@dataclass(frozen=True)
class SecretRule:
    """A detection rule for one kind of secret.

    Every match of ``pattern`` must start with one of ``keywords``. Keyword matching is
    case-insensitive and treats all hexadecimal digits as equivalent. The first capture group is
    the secret, which is reported if it passes ``is_valid``. If ``reports_match`` is set, the full
    match is reported instead.
    """

    kind: str
    keywords: tuple[str, ...]
    pattern: re.Pattern
    is_valid: Callable[[str], bool]
    reports_match: bool = False


def min_length_validator(min_length: int) -> Callable[[str], bool]:
    """Return a minimum-length validator for secrets that have no checksum."""
    return lambda secret: len(secret) >= min_length


def has_crc32_suffix(token: str) -> bool:
    """Check that the last 6 characters are the base62-encoded CRC-32 of the preceding 30."""
    return _decode_base_n(token[-6:], _BASE62) == zlib.crc32(token[-36:-6].encode())


def has_base58_check(key: str) -> bool:
    """Check an extended key's 4-byte Base58Check checksum (double SHA-256 of its 78-byte payload)."""
    decoded = _decode_base_n(key, _BASE58).to_bytes(82)
    return (
        hashlib.sha256(hashlib.sha256(decoded[:-4]).digest()).digest()[:4]
        == decoded[-4:]
    )


def has_luhn_digit(number: str) -> bool:
    """Check that a card number passes the Luhn checksum."""
    digits = [int(char) for char in reversed(number) if char.isdigit()]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def has_mod97_digits(account: str) -> bool:
    """Check that an IBAN passes the mod-97 checksum."""
    iban = account.replace(" ", "")
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1


def _decode_base_n(text: str, alphabet: str) -> int:
    return sum(
        alphabet.index(char) * len(alphabet) ** power
        for power, char in enumerate(text[::-1])
    )


# Secrets detected by format alone.
SHAPE_RULES = (
    SecretRule(
        "assign",
        ("password", "passwd", "secret", "token", "api_key", "apikey"),
        re.compile(
            r"""(?ai:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
        ),
        min_length_validator(12),
        reports_match=True,
    ),
    SecretRule(
        "access", ("AKIA",), re.compile(r"(AKIA[A-Z0-9]+)"), min_length_validator(18)
    ),
    SecretRule(
        "hex", ("0" * 16,), re.compile(r"([0-9a-f]+)"), min_length_validator(16)
    ),
)

# Secrets whose published format includes a checksum, which filters out false positives.
CHECKSUM_RULES = (
    SecretRule(
        "service_token",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"),
        re.compile(r"((?:gh[pousr]|npm)_[A-Za-z0-9]{36})"),
        has_crc32_suffix,
    ),
    SecretRule(
        "wallet_key",
        ("xprv", "yprv", "zprv"),
        re.compile(f"([xyz]prv[{_BASE58}]{{107}})"),
        has_base58_check,
    ),
    SecretRule(
        "card",
        ("0" * 15, "0000 0000 0000 0000", "0000-0000-0000-0000"),
        re.compile(r"(?a)(?<![\w.])([2-6]\d{14,15}|[2-6]\d{3}(?:[ -]\d{4}){3})\b"),
        has_luhn_digit,
    ),
    SecretRule(
        "bank_account",
        ("IBAN",),
        re.compile(
            r"(?a)(?i:IBAN)[ :=]{0,3}([A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?\d{1,3})?)\b"
        ),
        has_mod97_digits,
    ),
)

RULES = SHAPE_RULES + CHECKSUM_RULES
