"""Contact cleaning and hashing for CRM enrolments and lead touches.

Hashes are unsalted lower-case hex SHA-256 of the cleaned value, with NULL
hashed as the empty text, so they work as join keys between the CRM tables.
All blank contacts therefore share one hash (:data:`BLANK_HASH`).
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

from funnelcast.functions.text import squeeze_spaces, title_case, trim_text

# SHA-256 of the empty text: the hash every missing e-mail or digitless phone gets.
BLANK_HASH = hashlib.sha256(b"").hexdigest()

# Whole-string e-mail check: local part of ASCII letters, digits or . _ % + -,
# an @, a domain of letters, digits, dots or hyphens, a dot and a 2+ letter TLD.
EMAIL_PATTERN = r"\A[A-Za-z0-9._%+\-]+@[A-Za-z0-9.\-]+\.[A-Za-z]{2,}\z"

# Country calling code used to complete Brazilian numbers.
COUNTRY_CODE = "55"


def sha256_hex(c: Column) -> Column:
    """Lower-case hex SHA-256 of the UTF-8 text, NULL hashed as ''."""
    return F.sha2(F.coalesce(c, F.lit("")), 256)


def name_parts(nome: Column) -> dict[str, Column]:
    """complete_name, name_clean, first_name and last_name of a raw name.

    first and last are the outer space-separated tokens of the squeezed name in
    their original case; a blank name gives '' for the two texts and NULL tokens.
    """
    complete = trim_text(nome)
    squeezed = squeeze_spaces(complete)
    return {
        "complete_name": complete,
        "name_clean": title_case(squeezed),
        "first_name": F.regexp_substr(squeezed, F.lit(r"\A[^ ]+")),
        "last_name": F.regexp_substr(squeezed, F.lit(r"[^ ]+\z")),
    }


def email_raw(email: Column) -> Column:
    return trim_text(email)


def normalize_email(email: Column) -> Column:
    """Trimmed and lower-cased e-mail; NULL stays NULL."""
    return F.lower(trim_text(email))


def email_is_valid(normalized: Column) -> Column:
    """Flag (never drop) addresses that fail :data:`EMAIL_PATTERN`; NULL gives NULL."""
    return normalized.rlike(EMAIL_PATTERN)


def email_hash(email: Column) -> Column:
    return sha256_hex(normalize_email(email))


def phone_digits(celular: Column) -> Column:
    """Every character other than 0-9 removed; NULL gives ''."""
    return F.regexp_replace(F.coalesce(celular, F.lit("")), "[^0-9]", "")


def phone_e164(digits: Column) -> Column:
    """+digits for 12-13 digits starting with 55, +55digits for 10-11 digits, else NULL."""
    n = F.length(digits)
    return (
        F.when(n.isin(12, 13) & digits.startswith(COUNTRY_CODE), F.concat(F.lit("+"), digits))
        .when(n.isin(10, 11), F.concat(F.lit("+" + COUNTRY_CODE), digits))
    )


def surrogate_key(*parts: Column, sep: str = "|") -> Column:
    """SHA-256 of the parts joined by ``sep``, each NULL taken as ''.

    Coalescing first matters: ``concat_ws`` would silently skip NULL parts.
    """
    return F.sha2(F.concat_ws(sep, *[F.coalesce(p, F.lit("")) for p in parts]), 256)


def clean_label(c: Column) -> Column:
    """Brand label: trimmed, title-cased, inner spacing kept; blank becomes NULL."""
    return F.nullif(title_case(trim_text(c)), F.lit(""))


def default_label(c: Column, default: str = "Unknown") -> Column:
    """Replace a NULL or blank label by ``default``."""
    return F.coalesce(F.nullif(trim_text(c), F.lit("")), F.lit(default))


def contact_columns(nome: Column, email: Column, celular: Column) -> dict[str, Column]:
    """All cleaned contact columns shared by enrolments and leads."""
    normalized = normalize_email(email)
    digits = phone_digits(celular)
    cols = name_parts(nome)
    cols.update({
        "email_raw": email_raw(email),
        "email_normalized": normalized,
        "email_is_valid": email_is_valid(normalized),
        "email_hash": sha256_hex(normalized),
        "phone_raw": trim_text(celular),
        "phone_digits": digits,
        "phone_e164": phone_e164(digits),
        "phone_hash": sha256_hex(digits),
    })
    return cols
