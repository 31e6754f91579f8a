"""Rounding rules as built-in column expressions.

Three rules are needed, and Spark's ``round``/``bround`` match none of them on
every JVM because they go through ``Double.toString``, whose output is not
always the shortest decimal form before JDK 19:

* KPI metrics: ``x * 100`` in double precision, rounded half away from zero to a
  whole number, divided by 100 (41/40 gives 1.02, 1.005 gives 1.0).
* Strict quote prices: half to even at four places on the double's exact
  binary value (10.03125 gives 10.0312, 0.00005 gives 0.0001).
* Lenient quote prices: half away from zero at four places on the double's
  shortest round-trip decimal form (10.03125 gives 10.0313, 1.00005 gives 1.0001).

Exactness comes from an error-free product: ``a * B`` is split into its rounded
value and the exact remainder (Dekker's two-product with Veltkamp splitting),
so the sign of ``a * B - m`` is known exactly for any candidate ``m``.  The
shortest form of ``a`` is a tie ``t`` (at most 13 significant digits) exactly
when ``t`` converts to ``a``, because distinct decimals of at most 15
significant digits convert to distinct doubles.  Everything stays in
whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.text import _col

# Veltkamp splitting constant for doubles: 2^27 + 1.
_SPLIT = 134217729.0
# Magnitudes at or above this are never rounded (they fail every decimal(12,4) column).
_ROUNDABLE_LIMIT = 1.0e9


def _sign_scaled_minus(a: Column, m: Column, scale: float) -> Column:
    """Exact sign (-1, 0, 1) of ``a * scale - m``; ``scale`` has at most 26 significant bits."""
    b = F.lit(float(scale))
    c = F.lit(_SPLIT) * a
    a_hi = c - (c - a)
    a_lo = a - a_hi
    p = a * b
    err = (a_hi * b - p) + a_lo * b
    return F.signum((p - m) + err)


def _floor_correct(a: Column, k0: Column, scale: float) -> Column:
    """Exact ``floor(a * scale)`` from its rounded estimate ``k0``, for 0 <= a < 1e9.

    The rounded product is off by at most one unit, so one correction step suffices.
    """
    step = (F.when(_sign_scaled_minus(a, k0, scale) < 0, F.lit(-1.0))
            .when(_sign_scaled_minus(a, k0 + 1, scale) >= 0, F.lit(1.0))
            .otherwise(F.lit(0.0)))
    return k0 + step


def _floor_estimate(a: Column, scale: float) -> Column:
    return F.floor(a * F.lit(float(scale))).cast("double")


def _to_decimal(x: Column, units: Column, places: int, precision: int, sign_source: Column) -> Column:
    """``units / 10^places`` with the sign of ``sign_source`` as decimal(precision, places), null if it overflows."""
    magnitude = units.cast("decimal(20,0)") / F.lit(10 ** places).cast("decimal(20,0)")
    signed = F.when(sign_source < 0, -magnitude).otherwise(magnitude)
    valid = x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(_ROUNDABLE_LIMIT))
    return F.when(valid, signed.try_cast(f"decimal({precision},{places})"))


def _even_units(a: Column, k: Column, places: int) -> Column:
    """Units of 10^-places after half-to-even rounding of ``a`` (exact), given ``k = floor(a * 10^places)``."""
    scale = 10.0 ** places
    side = _sign_scaled_minus(a, k * 2 + 1, 2 * scale)
    k_is_odd = F.pmod(k, F.lit(2.0)) == 1
    return F.when(side > 0, k + 1).when(side < 0, k).when(k_is_odd, k + 1).otherwise(k)


def _away_units(a: Column, k: Column, places: int) -> Column:
    """Units of 10^-places after half-away rounding of the shortest form of ``a``, given ``k``."""
    scale = 10.0 ** places
    tie = ((k * 2 + 1).cast("decimal(20,0)") / F.lit(2 * 10 ** places).cast("decimal(20,0)"))
    shortest_is_tie = tie.cast("double") == a
    side = _sign_scaled_minus(a, k * 2 + 1, 2 * scale)
    return F.when(shortest_is_tie | (side >= 0), k + 1).otherwise(k)


HALF_EVEN = "half_even"
HALF_AWAY = "half_away"
_UNITS = {HALF_EVEN: _even_units, HALF_AWAY: _away_units}


def _round_places(c: Column | str, rule: str, places: int, precision: int) -> Column:
    x = _col(c).cast("double")
    a = F.abs(x)
    k = _floor_correct(a, _floor_estimate(a, 10.0 ** places), 10.0 ** places)
    return _to_decimal(x, _UNITS[rule](a, k, places), places, precision, x)


def round_even_exact(c: Column | str, places: int = 4, precision: int = 12) -> Column:
    """Half to even at ``places`` decimals on the exact binary value.

    Returns ``decimal(precision, places)``; null for null, NaN, infinities and
    values that do not fit the decimal.  For several columns of one table,
    ``with_rounded`` computes the same values with far smaller generated code.
    """
    return _round_places(c, HALF_EVEN, places, precision)


def round_away_shortest(c: Column | str, places: int = 4, precision: int = 12) -> Column:
    """Half away from zero at ``places`` decimals on the shortest decimal form.

    Returns ``decimal(precision, places)``; null for null, NaN, infinities and
    values that do not fit the decimal.
    """
    return _round_places(c, HALF_AWAY, places, precision)


def with_money(df: DataFrame, targets: dict[str, str]) -> DataFrame:
    """Add ``out`` = column ``src`` as decimal(18,2) for each ``out: src``, halves away from zero on the shortest form.

    Null for null, NaN and amounts that do not fit.
    """
    df = with_rounded(df, {out: (src, HALF_AWAY) for out, src in targets.items()}, places=2, precision=18)
    # From a billion on, a double's own digits are cast.
    return df.withColumns({out: F.coalesce(F.col(out), F.col(src).try_cast("decimal(18,2)")) for out, src in targets.items()})


def overflow_threshold(rule: str, places: int = 4, precision: int = 12) -> tuple[float, bool]:
    """The least magnitude whose rounding no longer fits ``decimal(precision, places)``.

    Returns ``(bound, inclusive)``: a double overflows when ``|x| >= bound``
    (``inclusive``) or ``|x| > bound``.  The decimal half-unit below the first
    value that does not fit, ``t = 10^(precision-places) - 0.5 * 10^-places``,
    rounds up under both rules (its last kept digit is 9, odd).  The shortest
    form of a double is at least ``t`` exactly when the double is at least
    ``float(t)``; the exact value is at least ``t`` when the double is at least
    the first double not below ``t``.
    """
    t = Decimal(10) ** (precision - places) - Decimal(5) * Decimal(10) ** (-places - 1)
    nearest = float(t)
    if rule == HALF_AWAY or Decimal(nearest) >= t:
        return nearest, True
    return nearest, False


def rounding_overflows(c: Column | str, rule: str, places: int = 4, precision: int = 12) -> Column:
    """True when a finite value's rounding under ``rule`` does not fit the decimal; null for null."""
    bound, inclusive = overflow_threshold(rule, places, precision)
    a = F.abs(_col(c).cast("double"))
    return (a >= F.lit(bound)) if inclusive else (a > F.lit(bound))


def with_rounded(df: DataFrame, targets: dict[str, tuple[str, str]], places: int = 4,
                 precision: int = 12) -> DataFrame:
    """Add ``out = rule(src)`` for each ``out: (src, rule)`` as three chained projections.

    Written inline, each rounding repeats its intermediate values many times
    over and several of them overflow the JVM's method size, which turns
    whole-stage code generation off.  Projecting the absolute value, the
    floor estimate and the exact floor as columns first lets Catalyst keep the
    projections apart (each value is used more than once), so every value is
    computed once per row inside generated code.
    """
    scale = 10.0 ** places
    names = {out: (f"__{out}_abs", f"__{out}_k0", f"__{out}_k") for out in targets}
    df = df.withColumns({names[out][0]: F.abs(F.col(src).cast("double")) for out, (src, _) in targets.items()})
    df = df.withColumns({k0: _floor_estimate(F.col(a), scale) for a, k0, _ in names.values()})
    df = df.withColumns({k: _floor_correct(F.col(a), F.col(k0), scale) for a, k0, k in names.values()})
    rounded = {}
    for out, (src, rule) in targets.items():
        a, _, k = names[out]
        x = F.col(src).cast("double")
        rounded[out] = _to_decimal(x, _UNITS[rule](F.col(a), F.col(k), places), places, precision, x)
    return df.withColumns(rounded).drop(*[n for triple in names.values() for n in triple])


def _whole_away(x: Column) -> Column:
    """Nearest whole number of a double, halves away from zero, as a double (exact)."""
    a = F.abs(x)
    k = F.floor(a).cast("double")
    # For |x| < 2^52 the fraction a - k is exact; above that every double is whole.
    rounded = F.when(a - k >= F.lit(0.5), k + 1).otherwise(k)
    whole = F.when(a < F.lit(2.0 ** 52), rounded).otherwise(a)
    return F.when(x < 0, -whole).otherwise(whole)


def round_half_away_2(c: Column | str) -> Column:
    """Round a double to two places the way the gold tables do; null stays null."""
    x = _col(c).cast("double")
    return _whole_away(x * F.lit(100.0)) / F.lit(100.0)


def truncate_whole(c: Column | str) -> Column:
    """Toward zero to a whole number (bigint); null for null, NaN and out-of-range values."""
    x = _col(c).cast("double")
    return F.when(~F.isnan(x), x.try_cast("long"))


def round_whole_away(c: Column | str) -> Column:
    """Nearest whole number, halves away from zero (bigint); null for null, NaN and out-of-range values.

    At whole numbers a shortest form ending in ``.5`` is an exact half, so this
    is also the shortest-form rule.
    """
    x = _col(c).cast("double")
    return F.when(~F.isnan(x), _whole_away(x).try_cast("long"))
