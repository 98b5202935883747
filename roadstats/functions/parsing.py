"""Parsers that turn free text into typed values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadstats.functions.predicates import c

# A VIN has 17 characters drawn from digits and letters other than I, O and Q.
VIN_PATTERN = r"\A[A-HJ-NPR-Z0-9]{17}\z"


def damage_level(scale: str | Column) -> Column:
    """The digit after the first ``DAMAGED `` (one space) as an int, else NULL."""
    digit = F.regexp_extract(c(scale), r"DAMAGED (\d)", 1)
    return F.when(digit != "", digit.try_cast("int"))


def zip5(zip_code: str | Column = "DRVR_ZIP") -> Column:
    """First five characters of the trimmed ZIP when all five are digits."""
    head = F.substring(F.trim(c(zip_code)), 1, 5)
    return F.when(head.rlike(r"\A[0-9]{5}\z"), head)


def normalized_vin(vin: str | Column = "VIN") -> Column:
    """Trimmed, upper-cased VIN when it is a valid 17-character VIN, else NULL."""
    norm = F.upper(F.trim(c(vin)))
    return F.when(norm.rlike(VIN_PATTERN), norm)


def label(column: str | Column) -> Column:
    """Trimmed, upper-cased label; NULL stays NULL."""
    return F.upper(F.trim(c(column)))


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(c(ts)) / F.lit(86_400_000_000)).cast("int"))


def utc_month(ts: str | Column) -> Column:
    """First day of the UTC calendar month of a timestamp."""
    return F.trunc(utc_date(ts), "month")
