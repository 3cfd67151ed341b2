"""The wide entity x category table with one column per period.

Identifier columns come in two namings (source and lower-case) and are
renamed to ``entity``, ``category`` and ``declared_total``.  Period columns
are found by name: ``s1990_91`` or ``1990/91``.  Every other column is
ignored, so a scan reads only the identifiers and the period columns.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

# Identifier columns: our name, then the accepted input names.
IDENTIFIERS = {
    "entity": ("country", "Country"),
    "category": ("coffee_type", "Coffee type"),
    "declared_total": ("total_domestic_consumption", "Total_domestic_consumption"),
}

# A period column's whole name: 's', four digits, '_', two digits, or
# four digits, '/', two digits.
PERIOD_COLUMN = re.compile(r"^(?:s(\d{4})_(\d{2})|(\d{4})/(\d{2}))$")


@dataclass(frozen=True)
class PeriodColumn:
    name: str      # column name in the input
    label: str     # season label, such as 1990/91
    period: int    # start year


def period_columns(columns: list[str]) -> list[PeriodColumn]:
    """The period columns among ``columns``, in input order."""
    found = []
    for name in columns:
        m = PERIOD_COLUMN.match(name)
        if m:
            year, tail = (m.group(1), m.group(2)) if m.group(1) else (m.group(3), m.group(4))
            found.append(PeriodColumn(name, f"{year}/{tail}", int(year)))
    return found


def identifier_names(columns: list[str]) -> dict[str, str]:
    """Map our identifier names to the input's; raise naming any missing one."""
    present = set(columns)
    mapping, missing = {}, []
    for ours, accepted in IDENTIFIERS.items():
        # The input's own names first: a stray column may be called like ours.
        hit = next((c for c in (*accepted, ours) if c in present), None)
        if hit is None:
            missing.append(" or ".join(accepted))
        else:
            mapping[ours] = hit
    if missing:
        raise ValueError("missing identifier column: " + ", ".join(missing))
    return mapping


def normalize_columns(wide: DataFrame) -> DataFrame:
    """Rename the identifier columns; already-normal names pass through."""
    mapping = identifier_names(wide.columns)
    renames = {src: ours for ours, src in mapping.items() if src != ours}
    stray = [ours for ours in renames.values() if ours in wide.columns]
    return wide.drop(*stray).withColumnsRenamed(renames) if renames else wide


def read_wide_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a wide table stored as Parquet."""
    return spark.read.parquet(path)


def read_wide_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read UTF-8 CSV with a header; every cell stays text for strict parsing."""
    return (spark.read.option("header", "true").option("escape", '"')
            .option("multiLine", "true").option("inferSchema", "false")
            .option("enforceSchema", "false").csv(path))


def read_wide(spark: SparkSession, path: str) -> DataFrame:
    """Read a wide table, choosing the reader by the case-insensitive extension."""
    ext = path.rstrip("/").rsplit(".", 1)[-1].lower()
    if ext == "parquet":
        return read_wide_parquet(spark, path)
    if ext == "csv":
        return read_wide_csv(spark, path)
    raise ValueError(f"unsupported file type: {ext}")
