"""Column expressions: labels, rounding, zones, groups and text keys."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from procura.functions import columns as C
from procura.functions.text import name_key, reference_key
from procura.plans.spend import LABEL_PREFIXES


def one(spark, expr, value, type_name):
    return spark.createDataFrame([(value,)], f"x {type_name}").select(expr(F.col("x")).alias("y")).first().y


@pytest.mark.parametrize(
    "amount,label",
    [("2500", "₹2K"), ("999999", "₹1000K"), ("1000000", "₹1M"), ("-25000000", "₹-2Cr"),
     ("2500000", "₹2M"), ("3500000", "₹4M"), ("15000000", "₹2Cr"), ("0", "₹0K")],
)
def test_compact_rupees(spark, amount, label):
    assert one(spark, C.compact_rupees, Decimal(amount), "decimal(38,2)") == label


@pytest.mark.parametrize(
    "amount,text",
    [("42650000.00", "₹4.26 Cr"), ("42750000.00", "₹4.28 Cr"), ("42650000.01", "₹4.27 Cr"), ("-500000.00", "₹-0.05 Cr")],
)
def test_crore_text_rounds_half_to_even(spark, amount, text):
    assert one(spark, C.rupee_crore_text, Decimal(amount), "decimal(38,2)") == text


def test_millions_text(spark):
    assert one(spark, C.rupee_millions_text, Decimal("12345678.90"), "decimal(38,2)") == "₹12.3M"
    assert one(spark, C.rupee_millions_text, Decimal("250000.00"), "decimal(38,2)") == "₹0.2M"


@pytest.mark.parametrize("lead,zone", [(None, "open"), (-3, "on_time"), (0, "on_time"), (7, "on_time"),
                                       (8, "at_risk"), (14, "at_risk"), (15, "breach")])
def test_sla_zone(spark, lead, zone):
    assert one(spark, C.sla_zone, lead, "int") == zone


def test_sla_met_is_false_without_receipt(spark):
    assert one(spark, C.sla_met, None, "int") is False


@pytest.mark.parametrize("mid,group", [("RM-STEEL-00001", "RM"), ("NOHYPHEN", "NOHYPHEN"), (None, None), ("-X", "")])
def test_material_group(spark, mid, group):
    assert one(spark, C.material_group, mid, "string") == group


def test_label_prefixes_removed_anywhere(spark):
    def label(c):
        for p in LABEL_PREFIXES:
            c = F.replace(c, F.lit(p), F.lit(""))
        return c

    assert one(spark, label, "FORM-A", "string") == "FOA"
    assert one(spark, label, "RM-STEEL", "string") == "STEEL"


def test_utc_date_ignores_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        moment = dt.datetime(2024, 1, 1, 23, 0, 0, tzinfo=dt.timezone.utc)
        got = spark.createDataFrame([(moment,)], "t timestamp").select(C.utc_date("t").alias("d")).first().d
        assert got == dt.date(2024, 1, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_name_key_folds_case_spacing_and_punctuation(spark):
    # Invented names for the test.
    rows = [("  Torgal  Zusha Works ",), ("TORGAL ZUSHA WORKS",), ("Straße-Co.",), ("Peña",), (None,)]
    got = [r.k for r in spark.createDataFrame(rows, "n string").select(name_key("n").alias("k")).collect()]
    assert got == ["torgalzushaworks", "torgalzushaworks", "strasseco", "peña", None]


def test_reference_key(spark):
    rows = [("INV/2025/194608",), ("inv 2025 194608",), ("--",)]
    got = [r.k for r in spark.createDataFrame(rows, "n string").select(reference_key("n").alias("k")).collect()]
    assert got == ["inv2025194608", "inv2025194608", ""]
