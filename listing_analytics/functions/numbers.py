"""Column expressions for parsing and rounding numbers.

Everything here builds plain Catalyst expressions, so it stays inside
whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number with optional sign, fraction and exponent, or the two
# special spellings a double prints as.  Surrounding white space is allowed.
NUMBER_PATTERN = r"^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|[+-]?NaN|[+-]?Infinity)\s*$"

# Veltkamp splitting constant for IEEE doubles: 2^27 + 1.
_SPLITTER = 134217729.0


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_double(c) -> Column:
    """Read text as a double; anything that is not a plain number is null.

    White space around the number is ignored; `1e3` and `12.0` parse,
    `NaN` and `Infinity` give those values, and `--`, `1,000`, `$12,500`
    or an empty string give null.  Unlike a bare cast this never fails
    under ANSI mode and never accepts Java-only forms such as `12d`.
    """
    x = _col(c)
    # Text made only of digits, points, exponent letters and signs reads the
    # same under the pattern and under Java's parser, so the regular
    # expression is needed only for the rest (spaces, NaN, junk).
    plain = F.translate(x, "0123456789.eE+-", "") == ""
    # No match extracts the empty string, which itself reads as null.
    careful = F.regexp_extract(x, NUMBER_PATTERN, 1).try_cast("double")
    return F.when(plain, x.try_cast("double")).otherwise(careful)


def round_half_even_exact(c, digits: int = 3) -> Column:
    """Round a double to `digits` decimals using its exact binary value.

    Ties are only possible when the binary value is exactly half-way, and
    those go to the even neighbour.  So 0.0625 gives 0.062 while 0.0005,
    whose binary value lies slightly above the tie, gives 0.001.  This is
    how Python's ``round`` behaves, and differs from both ``F.round`` and
    ``F.bround``, which round the shortest decimal text instead.

    The product x * 10^digits is formed exactly as the sum of two doubles
    (Dekker's product), so the position of x relative to the rounding
    boundary is decided without error.  The input is bound once as a
    lambda variable, so the expression stays small wherever Catalyst
    inlines it.
    """
    if not 0 <= digits <= 8:
        raise ValueError("digits must lie between 0 and 8")
    scale = F.lit(float(10**digits))

    def rounded(x: Column) -> Column:
        p = x * scale
        fl = F.floor(p).cast("double")
        # Distance of the rounded product from the half-way point; exact.
        d = (p - fl) - F.lit(0.5)
        # Rounding error of p, needed only when p sits exactly on a tie.
        t = F.lit(_SPLITTER) * x
        hi = t - (t - x)
        err = (hi * scale - p) + (x - hi) * scale
        up = (
            F.when(d > 0, F.lit(1.0))
            .when(d < 0, F.lit(0.0))
            .when(err > 0, F.lit(1.0))
            .when(err < 0, F.lit(0.0))
            .otherwise(F.pmod(fl, F.lit(2.0)))
        )
        # From 2^53 on the product has no fraction: x is already as close as a double gets.
        rounds = ~F.isnan(x) & (F.abs(p) < F.lit(2.0**53))
        return F.when(rounds, (fl + up) / scale).otherwise(x)

    return F.transform(F.array(_col(c).cast("double")), rounded)[0]


def half_up_round(c, digits: int = 2) -> Column:
    """Spark's half-up rounding of a double's decimal text, as a double."""
    return F.round(_col(c), digits)


def is_finite(c) -> Column:
    """True for a number that is neither NaN nor infinite; null stays null."""
    x = _col(c)
    return ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def double_text(c) -> Column:
    """Shortest decimal text that reads back to the same double.

    Whole numbers keep one fractional digit (`5.0`), and values of at
    least 10^7 or below 10^-3 use the exponent form (`1.0E7`).
    """
    return _col(c).cast("string")
