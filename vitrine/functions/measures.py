"""Exact decimal measures and ratios.

Money is ``decimal(15,2)`` at rest.  Ratios are rounded half away from zero
with integral division, so no intermediate decimal rounding can move a result
across a half-cent boundary.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(15,2)"


def _rounded_ratio(num: Column, den: Column, factor: int) -> Column:
    """num / den × factor, in hundredths rounded half away from zero, as decimal(38,2).

    floor(x + 1/2) for x = factor·|num| / |den| equals
    (2·factor·|num| + |den|) div (2·|den|), which Spark computes exactly.
    """
    top = F.lit(2 * factor) * F.abs(num) + F.abs(den)
    q = F.call_function("div", top, F.lit(2) * F.abs(den))
    signed = F.when((num < 0) != (den < 0), -q).otherwise(q)
    return F.when(den != 0, (signed.cast("decimal(38,0)") / F.lit(100)).cast("decimal(38,2)"))


def pct(num: Column, den: Column) -> Column:
    """Percentage num / den × 100 to 2 places, half away from zero; null on a zero denominator."""
    return _rounded_ratio(num, den, 10000)


def ratio(num: Column, den: Column) -> Column:
    """num / den to 2 places, half away from zero; null on a zero denominator."""
    return _rounded_ratio(num, den, 100)


def sales_measures(sold: Column, returned: Column, price: Column, cost: Column) -> list[Column]:
    """The six derived measures of a sales line, money as ``decimal(15,2)``.

    Overflow of the stored type fails the job rather than storing a wrong value.
    """
    net_qty = sold - returned
    gross = (sold * price).cast(MONEY)
    returned_value = (returned * price).cast(MONEY)
    net = (gross - returned_value).cast(MONEY)
    total_cost = (net_qty * cost).cast(MONEY)
    profit = (net - total_cost).cast(MONEY)
    return [
        net_qty.alias("qtd_liquida"),
        gross.alias("receita_bruta"),
        returned_value.alias("valor_devolvido"),
        net.alias("receita_liquida"),
        total_cost.alias("custo_total"),
        profit.alias("lucro_bruto"),
    ]
