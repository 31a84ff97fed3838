"""Column builders: the per-row rules of the validated layer, as Spark expressions.

Everything here returns a :class:`pyspark.sql.Column` made of built-in
functions, so it runs inside whole-stage code generation with no Python
worker.  Source text is read with ``try_`` casts because the raw layer holds
arbitrary strings and ANSI mode would otherwise raise on them.
"""

from deedflow.functions.parsing import (
    amount_whole,
    parse_int,
    parse_mdy_date,
    parse_money,
    parse_ratio,
    price_per_ratio,
    standardize,
    trim_spaces,
)
from deedflow.functions.rules import (
    INVALID_REASONS,
    MIN_SALE_AMOUNT,
    QUALITY_TIERS,
    invalid_reason,
    is_arms_length,
    is_blank,
    is_valid_sale,
    quality_score,
    quality_tier,
    tier_rank,
)

__all__ = [
    "INVALID_REASONS",
    "MIN_SALE_AMOUNT",
    "QUALITY_TIERS",
    "amount_whole",
    "invalid_reason",
    "is_arms_length",
    "is_blank",
    "is_valid_sale",
    "parse_int",
    "parse_mdy_date",
    "parse_money",
    "parse_ratio",
    "price_per_ratio",
    "quality_score",
    "quality_tier",
    "standardize",
    "tier_rank",
    "trim_spaces",
]
