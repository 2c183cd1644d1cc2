"""Scalar contact cleaning and time parsing on small built rows, odd values included.

All names, e-mails and phone numbers here are made up for the test.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from funnelcast.functions import contacts, temporal, text


def one_col(spark, values, name="v"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


NAMES = [
    ("  maria   DA silva ", "Maria Da Silva", "maria", "silva"),
    ("\tANA-maria d'ávila ", "Ana-Maria D'ávila", "ANA-maria", "d'ávila"),
    ("JOÃO", "João", "JOÃO", "JOÃO"),
    ("   ", "", None, None),
    (None, None, None, None),
    (" josé ", "José", "josé", "josé"),
    ("o(brien)/smith.jr", "O(Brien)/Smith.Jr", "o(brien)/smith.jr", "o(brien)/smith.jr"),
    ("ana maria", "Ana maria", "ana maria", "ana maria"),
]


@pytest.mark.parametrize("nome,clean,first,last", NAMES)
def test_name_parts(spark, nome, clean, first, last):
    parts = contacts.name_parts(F.col("v"))
    row = one_col(spark, [nome]).select(*[parts[k].alias(k) for k in
                                          ("name_clean", "first_name", "last_name")]).first()
    assert (row.name_clean, row.first_name, row.last_name) == (clean, first, last)


def test_title_case_marker_fallback(spark):
    # A name already holding the private marker character takes the exact path.
    row = one_col(spark, ["ab cd-ef"]).select(text.title_case(F.col("v")).alias("t")).first()
    assert row.t == "Ab Cd-Ef"


EMAILS = [
    (" Ana.S@Example.COM ", "ana.s@example.com", True),
    ("a+b@sub.example.org", "a+b@sub.example.org", True),
    ("a..b@example.com", "a..b@example.com", True),
    ("a@example", "a@example", False),
    ("joão@example.com", "joão@example.com", False),
    ("a@@example.com", "a@@example.com", False),
    ("a b@example.com", "a b@example.com", False),
    ("ana@example.com\n", "ana@example.com", True),
    ("", "", False),
    (None, None, None),
]


@pytest.mark.parametrize("email,normalized,valid", EMAILS)
def test_email(spark, email, normalized, valid):
    norm = contacts.normalize_email(F.col("v"))
    row = one_col(spark, [email]).select(norm.alias("n"), contacts.email_is_valid(norm).alias("ok")).first()
    assert (row.n, row.ok) == (normalized, valid)


PHONES = [
    ("(11) 98765-4321", "11987654321", "+5511987654321"),
    ("+55 11 98765-4321", "5511987654321", "+5511987654321"),
    ("11 3456-7890", "1134567890", "+551134567890"),
    ("(55) 99123-4567", "55991234567", "+5555991234567"),
    ("+1 415 555 2671", "14155552671", "+5514155552671"),
    ("011 98765-4321", "011987654321", None),
    ("98765-4321", "987654321", None),
    ("ligar depois", "", None),
    (None, "", None),
]


@pytest.mark.parametrize("celular,digits,e164", PHONES)
def test_phone(spark, celular, digits, e164):
    d = contacts.phone_digits(F.col("v"))
    row = one_col(spark, [celular]).select(d.alias("d"), contacts.phone_e164(d).alias("e")).first()
    assert (row.d, row.e) == (digits, e164)


def test_hashes(spark):
    df = spark.createDataFrame([("", "ana.s@example.com", "11987654321", "5511987654321")], "a string, b string, c string, d string")
    row = df.select(contacts.sha256_hex(F.lit(None).cast("string")).alias("null"),
                    *[contacts.sha256_hex(F.col(c)).alias(c) for c in "abcd"],
                    contacts.surrogate_key(*[F.lit(None).cast("string")] * 3).alias("blank_sk"),
                    contacts.surrogate_key(F.lit("Maria Da Silva"), F.col("b"), F.col("c")).alias("sk")).first()
    assert row.null.startswith("e3b0c44298fc1c14") and row.a == row.null == contacts.BLANK_HASH
    assert row.b.startswith("c403193cbc3eed72")
    assert row.c.startswith("4fd70d38eff60fe8")
    assert row.d.startswith("029c7290f14c4516")
    assert row.blank_sk.startswith("565d240f5343e625")
    assert row.sk.startswith("620e58e6dad8d785")


TIMES = [
    ("2025-03-09T10:00:00", dt.datetime(2025, 3, 9, 10)),
    ("2025-03-09 10:00:00", dt.datetime(2025, 3, 9, 10)),
    ("2025-03-09T10:00:00Z", dt.datetime(2025, 3, 9, 10)),
    ("2025-03-09", dt.datetime(2025, 3, 9)),
    ("2025-03-09T10:00:00.250", dt.datetime(2025, 3, 9, 10, 0, 0, 250000)),
    ("2025-03-09T23:30:00-03:00", dt.datetime(2025, 3, 10, 2, 30)),
    ("2025-03-09 10:00:00.123456+01:00", dt.datetime(2025, 3, 9, 9, 0, 0, 123456)),
    ("09/03/2025", None), ("2025-02-30 10:00:00", None), ("2025", None), ("10:30:00", None),
    ("now", None), ("", None), (None, None), (" 2025-03-09", None), ("2025-03-09 24:00:00", None),
]


@pytest.mark.parametrize("text_value,expected", TIMES)
def test_parse_enrolment_time(spark, text_value, expected):
    row = one_col(spark, [text_value]).select(temporal.parse_enrolment_time(F.col("v")).alias("t")).first()
    assert row.t == expected


def test_event_date(spark):
    rows = one_col(spark, ["20250309", "2025-03-09", None]).select(
        temporal.parse_event_date(F.col("v")).alias("d")).collect()
    assert [r.d for r in rows] == [dt.date(2025, 3, 9), dt.date(2025, 3, 9), None]
    with pytest.raises(Exception, match="malformed event_date"):
        one_col(spark, ["20251305"]).select(temporal.parse_event_date(F.col("v"))).collect()


def test_clean_and_default_labels(spark):
    rows = one_col(spark, [" aurora ", "AURORA", "   ", None, "boreal  sul"]).select(
        contacts.clean_label(F.col("v")).alias("b"),
        contacts.default_label(contacts.clean_label(F.col("v"))).alias("d")).collect()
    assert [(r.b, r.d) for r in rows] == [("Aurora", "Aurora"), ("Aurora", "Aurora"), (None, "Unknown"),
                                          (None, "Unknown"), ("Boreal  Sul", "Boreal  Sul")]
