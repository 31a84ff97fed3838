"""Validity flags, quality score, tiers and invalid reasons of a sale row."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from deedflow.functions.parsing import _col, amount_whole, parse_mdy_date, trim_spaces

MIN_SALE_AMOUNT = 2000

# Quality tiers, best first, with the lowest score each admits.
QUALITY_TIERS = [
    ("Excellent (100)", 100),
    ("Good (75-99)", 75),
    ("Fair (50-74)", 50),
    ("Poor (<50)", 0),
]

# Reasons an invalid row is given, in the order they are tested.
INVALID_REASONS = ["Sale amount too low", "Missing date", "Missing town", "Other"]


def is_blank(c: Column | str) -> Column:
    """True when the text is NULL, '' or only spaces."""
    c = _col(c)
    return c.isNull() | (trim_spaces(c) == "")


def _amount_ok(raw_amount: Column | str, min_amount: int) -> Column:
    return amount_whole(raw_amount) >= F.lit(min_amount)


def is_valid_sale(raw_amount: Column | str, raw_date: Column | str, raw_town: Column | str,
                  min_amount: int = MIN_SALE_AMOUNT, blank_town_ok: bool = False) -> Column:
    """Minimum amount, a parseable date and a town; anything unknown counts as false.

    With ``blank_town_ok`` only a NULL town fails the town rule.
    """
    town = _col(raw_town)
    town_ok = town.isNotNull() if blank_town_ok else ~is_blank(town)
    ok = _amount_ok(raw_amount, min_amount) & parse_mdy_date(raw_date).isNotNull() & town_ok
    return F.coalesce(ok, F.lit(False))


def is_arms_length(non_use_code: Column | str) -> Column:
    """True when there is no non-use code (NULL, '' or spaces)."""
    return is_blank(non_use_code)


def quality_score(raw_amount: Column | str, raw_date: Column | str, raw_town: Column | str,
                  raw_address: Column | str, min_amount: int = MIN_SALE_AMOUNT) -> Column:
    """25 points each for amount, date, town and address; 0 to 100, never NULL."""
    rules = [
        F.coalesce(_amount_ok(raw_amount, min_amount), F.lit(False)),
        parse_mdy_date(raw_date).isNotNull(),
        ~is_blank(raw_town),
        ~is_blank(raw_address),
    ]
    total = F.lit(0)
    for rule in rules:
        total = total + F.when(rule, F.lit(25)).otherwise(F.lit(0))
    return total.cast("int")


def quality_tier(score: Column | str) -> Column:
    """Tier name of a quality score."""
    s = _col(score)
    expr = None
    for name, low in QUALITY_TIERS[:-1]:
        cond = s == low if low == 100 else s >= low
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(QUALITY_TIERS[-1][0]))


def tier_rank(tier: Column | str) -> Column:
    """Position of a tier name, best first (0 for the best tier)."""
    t = _col(tier)
    expr = None
    for i, (name, _) in enumerate(QUALITY_TIERS):
        expr = F.when(t == name, F.lit(i)) if expr is None else expr.when(t == name, F.lit(i))
    return expr


def invalid_reason(sale_amount: Column | str, date_recorded: Column | str, town: Column | str,
                   min_amount: int = MIN_SALE_AMOUNT) -> Column:
    """First failing rule of an invalid validated row (stored, typed columns).

    A NULL stored amount is never "too low".
    """
    amt, d, t = _col(sale_amount), _col(date_recorded), _col(town)
    return (
        F.when(amt.isNotNull() & (amt < F.lit(min_amount)), F.lit(INVALID_REASONS[0]))
        .when(d.isNull(), F.lit(INVALID_REASONS[1]))
        .when(t.isNull() | (t == ""), F.lit(INVALID_REASONS[2]))
        .otherwise(F.lit(INVALID_REASONS[3]))
    )
