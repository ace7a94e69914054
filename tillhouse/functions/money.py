"""Order line amounts and currency conversion.

Amounts are doubles that get rounded up, so the order of floating-point operations matters:
7% of 100 is 8, because 100 * (7 / 100) is slightly above 7. Rearranging a formula changes reported amounts.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import lit, map_from_arrays, try_element_at

from tillhouse.functions.numbers import round_up
from tillhouse.functions.text import normalize


def gross(quantity: Column, unit_price: Column) -> Column:
    """Calculate the amount before discount and tax."""
    return quantity * unit_price


def discount(gross_amount: Column, percent: Column) -> Column:
    """Calculate the discount amount from a percentage (0 to 100), rounded up to a whole currency unit."""
    return round_up(gross_amount * (percent / 100.0))


def net(gross_amount: Column, discount_amount: Column, tax_amount: Column) -> Column:
    """Calculate the amount payable: gross minus discount plus tax, unrounded."""
    return (gross_amount - discount_amount) + tax_amount


def normalize_currency_code(currency: Column) -> Column:
    """Trim and uppercase a currency code to match the exchange rate keys."""
    return normalize(currency, trim=True, case="upper")


def lookup_rate(currency: Column, rates: Mapping[str, float]) -> Column:
    """Normalize a currency code and return its rate, or null if unknown. Uses a map literal to avoid a join."""
    rate_map = map_from_arrays(
        lit(list(rates)), lit([float(rate) for rate in rates.values()])
    )
    return try_element_at(rate_map, normalize_currency_code(currency))


def convert_currency(amount: Column, source_rate: Column, target_rate: float) -> Column:
    """Convert through the base currency that both rates are quoted in, rounding up."""
    return round_up((amount * source_rate) / float(target_rate))
