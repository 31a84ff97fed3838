"""Parsing of source text into typed values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from deedflow.schemas import MONEY

# month/day/year with one- or two-digit month and day and a four-digit year,
# nothing before or after (\z: no trailing line break either).
MDY_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"


NUMBER_PATTERN = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing U+0020 only; tabs and other whitespace stay."""
    return F.trim(_col(c))


def standardize(c: Column | str, upper: bool = True) -> Column:
    """Trim spaces and, for classifications, upper-case.  NULL stays NULL."""
    t = trim_spaces(c)
    return F.upper(t) if upper else t


def parse_int(c: Column | str) -> Column:
    """Integer a decimal text denotes, rounded half up; NULL if not a number or out of range."""
    return _col(c).try_cast("decimal(38,0)").try_cast("int")


def _without_commas(c: Column | str) -> Column:
    return F.replace(_col(c), F.lit(","), F.lit(""))


def parse_money(c: Column | str) -> Column:
    """Dollars with cents: commas removed, rounded half up; NULL beyond 10 integer digits."""
    return _without_commas(c).try_cast(MONEY)


def amount_whole(c: Column | str) -> Column:
    """The amount text (commas removed) rounded half up to a whole number, for threshold tests.

    The threshold is tested on the whole-number reading, not on the stored cents:
    ``1999.50`` passes a 2000 minimum and ``10000000000`` passes although it is too
    large to store.
    """
    return _without_commas(c).try_cast("decimal(38,0)")


def parse_mdy_date(c: Column | str) -> Column:
    """Calendar date of an exact ``M/d/yyyy`` text; NULL for anything else or an impossible date."""
    c = _col(c)
    return F.when(c.rlike(MDY_PATTERN), F.try_to_date(c, "M/d/yyyy"))


def parse_ratio(c: Column | str) -> Column:
    """The sales ratio as a finite double (commas not removed); NULL otherwise.

    Only digits with a point and an exponent count: a cast alone also takes ``0.5f`` and ``12D``.
    """
    c = _col(c)
    d = F.when(c.rlike(NUMBER_PATTERN), c.try_cast("double"))
    return F.when(~F.isnan(d) & (F.abs(d) != F.lit(float("inf"))), d)


def price_per_ratio(amount: Column | str, ratio: Column | str) -> Column:
    """Sale amount divided by the sales ratio where the ratio is positive, else NULL."""
    a, r = _col(amount), _col(ratio)
    return F.when(r > 0, a.cast("double") / r)
