"""Parsing of Vietnamese phone numbers, the join key between chats and POS orders."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A loose pattern for phone numbers in chat text, and a strict one for ten-digit mobile numbers.
_PHONE_CANDIDATE_PATTERN = r"(?U)(?:\+?84|0)[0-9\s.\-]{8,13}[0-9]"
_MOBILE_PATTERN = r"^0[35789][0-9]{8}$"


def normalize_phone(text: Column) -> Column:
    """Normalize a phone number to national format (digits only, leading 0); null if no digits.

    Replaces the country code 84 with 0. Does not validate, as POS data also contains landlines.
    """
    digits = F.nullif(F.regexp_replace(text, "[^0-9]+", ""), F.lit(""))
    return F.regexp_replace(digits, "^(84|0)?", "0")


def extract_mobile_number(text: str) -> Column:
    """Extract the first valid mobile number from a text column in national format; null if none.

    Matching is greedy and invalid candidates are not retried at a shorter length, so a number that
    runs into other digits is skipped as ambiguous.
    """
    candidates = F.regexp_extract_all(text, F.lit(_PHONE_CANDIDATE_PATTERN), 0)
    mobiles = F.filter(
        F.transform(candidates, normalize_phone),
        lambda phone: phone.rlike(_MOBILE_PATTERN),
    )
    # Most texts contain no number, and a substring check rules them out faster than the regex.
    return F.when(
        F.col(text).contains("0") | F.col(text).contains("84"), F.get(mobiles, 0)
    )
