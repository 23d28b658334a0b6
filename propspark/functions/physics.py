"""Column expressions that derive interfacial properties from measured ones.

All functions take and return ``Column`` objects, so they run inside Spark's
generated code over a whole table.  A null input gives a null output; a zero
divisor gives null instead of raising under ANSI mode.  Surface excess is in
mol/m² as stored (apply these before rescaling to model units).
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from propspark import presets


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def kelvin(temp_c: Column | str) -> Column:
    return _col(temp_c) + F.lit(presets.KELVIN_OFFSET)


def water_tension(temp_c: Column | str, table: dict[int, float] | None = None) -> Column:
    """Surface tension of water at the temperature rounded half to even; null off the table."""
    table = table or presets.WATER_TENSION
    rounded = F.bround(_col(temp_c), 0)
    expr = None
    for t, g in table.items():
        cond = rounded == F.lit(float(t))
        expr = F.when(cond, F.lit(g)) if expr is None else expr.when(cond, F.lit(g))
    return expr


def surface_pressure(tension: Column | str, temp_c: Column | str) -> Column:
    """π = γ₀(T) − γ at the CMC, in mN/m."""
    return water_tension(temp_c) - _col(tension)


def surface_tension(pressure: Column | str, temp_c: Column | str) -> Column:
    """γ = γ₀(T) − π at the CMC, in mN/m."""
    return water_tension(temp_c) - _col(pressure)


def molecular_area(excess: Column | str) -> Column:
    """Area per molecule in nm² from the surface excess in mol/m²."""
    return F.try_divide(F.lit(1e18), F.lit(presets.AVOGADRO) * _col(excess))


def adsorption_efficiency(
    tension: Column | str,
    excess: Column | str,
    pcmc: Column | str,
    temp_c: Column | str,
    charge: Column | str,
) -> Column:
    """pC20 from the Gibbs isotherm: ((72 − 20 − γ)/1000) / (2.303·n·R·T·Γ) + pCMC, n = |z| + 1."""
    n = F.abs(_col(charge)).cast("double") + F.lit(1.0)
    numerator = (F.lit(presets.FIXED_WATER_TENSION - presets.PC20_TENSION_DROP) - _col(tension)) / F.lit(1000.0)
    denominator = F.lit(presets.LN10_APPROX) * n * F.lit(presets.GAS_CONSTANT) * kelvin(temp_c) * _col(excess)
    return F.try_divide(numerator, denominator) + _col(pcmc)


def _finite_or_null(c: Column) -> Column:
    return F.when(F.isnan(c) | (F.abs(c) == F.lit(math.inf)), F.lit(None).cast("double")).otherwise(c)


def langmuir_constant(
    tension: Column | str, excess: Column | str, cmc: Column | str, temp_c: Column | str
) -> Column:
    """Langmuir constant (exp(x) − 1) / CMC with x = ((72 − γ)/1000) / (R·T·Γ); overflow gives null."""
    x = F.try_divide(
        (F.lit(presets.FIXED_WATER_TENSION) - _col(tension)) / F.lit(1000.0),
        F.lit(presets.GAS_CONSTANT) * kelvin(temp_c) * _col(excess),
    )
    return _finite_or_null(F.try_divide(F.expm1(x), _col(cmc)))


def log_scale(c: Column | str, negate: bool = False, base: float = 10.0) -> Column:
    """±log_base(x); null for x ≤ 0."""
    value = _col(c)
    logged = F.when(value > 0, F.log(float(base), value))
    return -logged if negate else logged


def from_neglog(c: Column | str, base: float = 10.0) -> Column:
    """Turn a negative logarithm back into a value: base^(−x)."""
    return F.pow(F.lit(float(base)), -_col(c))


def in_open_range(c: Column | str, low: float, high: float) -> Column:
    value = _col(c)
    return (value > F.lit(low)) & (value < F.lit(high))
