"""Label and display formatting as native Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def period_label(period: Column | str) -> Column:
    """Season label of a start year: 1999 becomes ``1999/00``."""
    p = F.col(period) if isinstance(period, str) else period
    return F.format_string("%d/%02d", p, F.pmod(p + F.lit(1), F.lit(100)))


# Beyond this scaled magnitude the exact integer path would overflow a long.
_EXACT_LIMIT = 9e18


def fixed(x: Column, places: int, suffix: str = "") -> Column:
    """``x`` as text with ``places`` decimals (half up) and an optional suffix.

    The scaled, rounded value is printed as an integer and the decimal point
    is inserted into its digits, so the text is exact and the same in any
    engine even where the double cannot hold that many decimals.
    """
    scale = float(10 ** places)
    a = F.abs(x)
    k = F.floor(a * F.lit(scale) + F.lit(0.5)).cast("long").cast("string")
    digits = F.when(F.length(k) <= places, F.lpad(k, places + 1, "0")).otherwise(k)
    body = F.regexp_replace(digits, f"([0-9]{{{places}}})$", ".$1") if places else k
    exact = F.concat(F.when(x < 0, F.lit("-")).otherwise(F.lit("")), body, F.lit(suffix))
    fallback = F.format_string(f"%.{places}f" + suffix.replace("%", "%%"), x)
    return F.when(x.isNull(), F.lit(None).cast("string")).when(
        a * F.lit(scale) < F.lit(_EXACT_LIMIT), exact).otherwise(fallback)


def humanize_magnitude(x: Column | str) -> Column:
    """Short magnitude text by absolute value: ``1.23 B``, ``4.5 M``, ``7.0 K``
    or ``12.0``; the sign is kept and a null gives an empty string."""
    v = F.col(x) if isinstance(x, str) else x
    a = F.abs(v)
    return (
        F.when(v.isNull(), F.lit(""))
        .when(a >= 1e9, fixed(v / F.lit(1e9), 2, " B"))
        .when(a >= 1e6, fixed(v / F.lit(1e6), 1, " M"))
        .when(a >= 1e3, fixed(v / F.lit(1e3), 1, " K"))
        .otherwise(fixed(v, 1))
    )


def title_header(name: str) -> str:
    """Display header of a column name: underscores become spaces, words are
    title-cased (``mean_value`` becomes ``Mean Value``)."""
    return name.replace("_", " ").title()
