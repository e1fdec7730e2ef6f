"""Column expressions shared by the operators. All run inside the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def lower_trim(c: Column) -> Column:
    """Lower-case and strip leading/trailing U+0020 spaces (tabs stay)."""
    return F.lower(F.trim(c))


def upper_trim(c: Column) -> Column:
    """Upper-case and strip leading/trailing U+0020 spaces (tabs stay)."""
    return F.upper(F.trim(c))


def floor_div(a: Column, b: Column) -> Column:
    """Exact integer division of a non-negative a by a positive b, as decimal(38,0).

    a - pmod(a, b) is an exact multiple of b, so the decimal quotient carries
    no rounding.
    """
    a_d = a.cast("decimal(38,0)")
    b_d = b.cast("decimal(38,0)")
    return ((a_d - F.pmod(a_d, b_d)) / b_d).cast("decimal(38,0)")


def round_ratio(num: Column, den: Column, places: int) -> Column:
    """num / den rounded to ``places`` decimals, halves away from zero, as double.

    Exact on integers, so 1/160 gives 0.0063 at four places. ``den`` must be
    positive; callers guard empty denominators.
    """
    scale = 10 ** places
    scaled = num.cast("decimal(38,0)") * F.lit(scale)
    den_d = den.cast("decimal(38,0)")
    q = floor_div(F.abs(scaled) * F.lit(2) + den_d, den_d * F.lit(2))
    signed = F.when(scaled < 0, -q).otherwise(q)
    return (signed / F.lit(scale)).cast("double")


def mean_to_cents(total: Column, n: Column) -> Column:
    """Exact mean of money values rounded to cents, halves away from zero.

    ``total`` is a decimal sum with two places and ``n`` the row count; the
    division runs on integer cents so nothing is rounded on the way.
    """
    cents = (total * F.lit(100)).cast("decimal(38,0)")
    n_d = n.cast("decimal(38,0)")
    q = floor_div(F.abs(cents) * F.lit(2) + n_d, n_d * F.lit(2))
    signed = F.when(cents < 0, -q).otherwise(q)
    return (signed / F.lit(100)).cast("decimal(38,2)")


def tile_of_rank(rank: Column, n: Column | int, tiles: int) -> Column:
    """Tile (1..tiles) of the rank-th of n ordered rows, as SQL ``ntile`` assigns.

    With q = n div tiles and r = n mod tiles, the first r tiles hold q + 1 rows
    and the rest q.
    """
    n_c = (F.lit(n) if isinstance(n, int) else n).cast("long")
    r = F.pmod(n_c, F.lit(tiles).cast("long"))
    q = ((n_c - r) / F.lit(tiles)).cast("long")
    big = q + F.lit(1)
    head = r * big
    i0 = rank.cast("long") - F.lit(1)
    first = ((i0 - F.pmod(i0, big)) / big).cast("long") + F.lit(1)
    q1 = F.greatest(q, F.lit(1).cast("long"))
    tail = i0 - head
    rest = r + ((tail - F.pmod(tail, q1)) / q1).cast("long") + F.lit(1)
    return F.when(rank <= head, first).otherwise(rest).cast("int")
