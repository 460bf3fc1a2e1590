"""Reviews across sales, tables and time, each against a plain replay of rows made up for the test."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal as Dec

import pytest
from pyspark.sql import functions as F

from bopages.functions import text as T
from bopages.sources.tables import schema


def when(minutes):
    return dt.datetime(2026, 1, 1) + dt.timedelta(minutes=minutes)


@pytest.mark.parametrize(
    "text, want",
    [("-1.234,56 €", "-1234.56"), ("17 598,00 EUR TTC", "17598"), ("1,234", "1234"), ("1,234.5", "1234.5"), ("12.5", "12.5"), ("€", None), ("", None), (None, None), ("1-2", None), (",50", "0.5")],
)
def test_signed_amounts(spark, text, want):
    found = spark.range(1).select(T.signed_amount(F.lit(text).cast("string"))).first()[0]
    assert found == (None if want is None else Dec(want))
