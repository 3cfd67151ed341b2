"""From the wide table to clean observations.

``unpivot_periods`` melts period columns into (label, value) rows with no
shuffle: it is one projection plus an Expand over the scanned columns.
``load_observations`` keeps the usable numeric cells.  Names are kept exactly
as given; canonical names come only from an explicit alias table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.functions.numbers import strict_number
from panelcast.sources.wide import PeriodColumn, normalize_columns, period_columns

ID_COLUMNS = ["entity", "category", "declared_total"]


def _as_double(df: DataFrame, name: str):
    dtype = df.schema[name].dataType
    if isinstance(dtype, T.StringType):
        return strict_number(F.col(name))
    return F.col(name).cast("double")


def period_cells(df: DataFrame, periods: Sequence[PeriodColumn]) -> Column:
    """An array of (``period_label``, ``period``, ``value``), one per period column."""
    return F.array(*[
        F.struct(F.lit(p.label).alias("period_label"), F.lit(p.period).alias("period"),
                 _as_double(df, p.name).alias("value"))
        for p in periods])


def identifiers(df: DataFrame) -> list[Column]:
    """``ID_COLUMNS`` of a wide table with normal column names."""
    return [F.col("entity").cast("string").alias("entity"),
            F.col("category").cast("string").alias("category"),
            _as_double(df, "declared_total").alias("declared_total")]


def _melt(wide: DataFrame) -> DataFrame:
    df = normalize_columns(wide)
    periods = period_columns(df.columns)
    if not periods:
        raise ValueError("no period columns found")
    return df.select(*identifiers(df), F.inline(period_cells(df, periods)))


def unpivot_periods(wide: DataFrame) -> DataFrame:
    """One row per wide row and period column, null and NaN cells included.

    Output: ``entity, category, declared_total, period_label, value``.  The
    period columns become an array of (label, period, value) structs that a
    generator expands in the same stage as the scan: no shuffle.
    """
    return _melt(wide).select(*ID_COLUMNS, "period_label", "value")


def load_observations(wide: DataFrame) -> DataFrame:
    """``obs``: ``entity, category, declared_total, period_label, period, value``.

    Cells that are null or NaN are dropped; zeros and negatives stay.  The
    label and the integer period come from the column name, so no per-row
    parsing is needed.
    """
    return (_melt(wide).filter(F.col("value").isNotNull() & ~F.isnan("value"))
            .select(*ID_COLUMNS, "period_label", F.col("period").cast("int"), "value"))


def _row_total(cells: Sequence[Column]) -> Column:
    """Sum of the cells that are not null; null if there are none."""
    known = F.filter(F.array(*cells), lambda cell: cell.isNotNull())
    return F.when(F.size(known) > 0, F.aggregate(known, F.lit(0.0), lambda total, cell: total + cell))


def _usable(df: DataFrame, name: str) -> Column:
    value = _as_double(df, name)
    return F.when(~F.isnan(value), value)


def combine_rows(wide: DataFrame, keys: Sequence[str] = ("entity", "category")) -> DataFrame:
    """A wide table with one row per ``keys``, each period's usable cells summed.

    Period columns are named by their label; a sum of no usable cell is null.
    Identifiers other than the keys are null.
    """
    df = normalize_columns(wide)
    columns: dict[int, list[PeriodColumn]] = {}
    for column in period_columns(df.columns):
        columns.setdefault(column.period, []).append(column)
    if not columns:
        raise ValueError("no period columns found")
    sums = [F.sum(_usable(df, same[0].name) if len(same) == 1 else
                  _row_total([_usable(df, c.name) for c in same])).alias(same[0].label)
            for _, same in sorted(columns.items())]
    rows = df.groupBy(*[F.col(k).cast("string").alias(k) for k in keys]).agg(*sums)
    absent = {"entity": "string", "category": "string", "declared_total": "double"}
    return rows.select(*[F.col(k) if k in keys else F.lit(None).cast(kind).alias(k)
                         for k, kind in absent.items()], *rows.columns[len(keys):])


def sums_by_period(table: DataFrame, keys: Sequence[str], value: str = "value",
                   out: str = "value", earlier: int = 0) -> DataFrame:
    """``keys, period`` and the sum ``out`` of a table of observations or a wide table.

    Each row also has that many ``earlier`` sums of its series, missing periods
    passed over: ``{out}_1`` is the nearest, and null in a series' first row.

    The rows of a wide table are summed before they are unpivoted, so there are
    as many times fewer groups to hold and to shuffle as there are periods.  A
    series is then one row, so its earlier sums need no sort.
    """
    steps = range(1, earlier + 1)
    if not period_columns(table.columns):
        sums = table.groupBy(*keys, "period").agg(F.sum(value).alias(out))
        series = Window.partitionBy(*keys).orderBy("period")
        return sums.select("*", *[F.lag(out, k).over(series).alias(f"{out}_{k}") for k in steps])
    rows = combine_rows(table, keys)
    cells = F.filter(period_cells(rows, period_columns(rows.columns)), lambda cell: cell["value"].isNotNull())

    def with_earlier(cell: Column, place: Column) -> Column:
        return F.struct(cell["period"].cast("int").alias("period"), cell["value"].alias(out), *[
            F.get("cells", place - k)["value"].alias(f"{out}_{k}") for k in steps])

    return rows.select(*keys, cells.alias("cells")).select(*keys, F.inline(F.transform("cells", with_earlier)))


def sums_by_key(table: DataFrame, keys: Sequence[str], out: str = "value") -> DataFrame:
    """``keys`` and the sum ``out`` over all periods of observations or a wide table."""
    if period_columns(table.columns):
        df = normalize_columns(table)
        table = df.select(*[F.col(k).cast("string").alias(k) for k in keys], _row_total(
            [_usable(df, p.name) for p in period_columns(df.columns)]).alias("value")).filter(
            F.col("value").isNotNull())
    return table.groupBy(*keys).agg(F.sum("value").alias(out))


def clean_observations(long: DataFrame) -> DataFrame:
    """Keep cells of a long (label, value) table, such as ``unpivot_periods``
    output, that are neither null nor NaN, adding ``period`` from the label's
    first four characters."""
    return (
        long.filter(F.col("value").isNotNull() & ~F.isnan("value"))
        .select(*ID_COLUMNS, "period_label",
                F.substring("period_label", 1, 4).cast("int").alias("period"),
                "value")
    )


def canonicalize_entities(obs: DataFrame, aliases: DataFrame,
                          alias_col: str = "alias",
                          canonical_col: str = "canonical") -> DataFrame:
    """Replace an entity equal to an alias (exact text) by its canonical name.

    The mapping is applied once and never followed further.  Aliases are
    unique, so each input row gives one output row.
    """
    mapping = aliases.select(F.col(alias_col).alias("_alias"),
                             F.col(canonical_col).alias("_canonical"))
    joined = obs.join(mapping,
                      obs["entity"] == mapping["_alias"], "left")
    return joined.select(
        *[F.coalesce(F.col("_canonical"), F.col("entity")).alias("entity")
          if c == "entity" else F.col(c) for c in obs.columns])


def filter_categories(df: DataFrame, categories: Sequence[str] | None,
                      column: str = "category") -> DataFrame:
    """Keep rows whose category is one of ``categories`` (exact text).

    ``None`` keeps everything; an empty list keeps nothing.
    """
    if categories is None:
        return df
    if len(categories) == 0:
        return df.filter(F.lit(False))
    return df.filter(F.col(column).isin(list(categories)))
