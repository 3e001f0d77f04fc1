"""Text patterns: value shapes and personal-data detectors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Personal-data detectors, as Java regular expressions.
# email: local part, '@', dotted domain ending in a letters-only label of 2+.
# phone: '+', 1-3 digits, space, (3 digits), space, 3 digits, '-', 4 digits.
# ipv4: four 1-3 digit runs joined by dots, no digit or dot right before or after.
# card: exactly 16 consecutive digits, no digit right before or after.
PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}",
    "phone": r"\+[0-9]{1,3} \([0-9]{3}\) [0-9]{3}-[0-9]{4}",
    "ipv4": r"(?<![0-9.])[0-9]{1,3}(\.[0-9]{1,3}){3}(?![0-9.])",
    "card": r"(?<![0-9])[0-9]{16}(?![0-9])",
}

# Kinds in reporting order.
PII_KINDS = ("email", "phone", "ipv4", "card")

# Masking order and the token that replaces each kind.
PII_MASKS = (("email", "[EMAIL]"), ("phone", "[PHONE]"), ("card", "[CARD]"), ("ipv4", "[IP]"))


def value_shape(text: Column) -> Column:
    """Shape of a value: each run of letters becomes ``A``, each run of digits ``9``."""
    letters = F.regexp_replace(text, r"\p{L}+", "A")
    return F.regexp_replace(letters, "[0-9]+", "9")


# A character every match of a kind must contain, checked before the regex runs.
PII_REQUIRED_CHARS = {"email": "@", "phone": "(", "ipv4": ".", "card": None}


def pii_count(text: Column, kind: str) -> Column:
    """Non-overlapping, leftmost-first matches of one personal-data kind (NULL for NULL text)."""
    count = F.regexp_count(text, F.lit(PII_PATTERNS[kind]))
    needed = PII_REQUIRED_CHARS[kind]
    if needed is None:
        return count
    return F.when(text.isNull(), F.lit(None)).when(F.instr(text, needed) == 0, F.lit(0)).otherwise(count)


def mask_pii(text: Column) -> Column:
    """Replace every detected kind with its token, in masking order."""
    out = text
    for kind, token in PII_MASKS:
        out = F.regexp_replace(out, PII_PATTERNS[kind], token)
    return out
