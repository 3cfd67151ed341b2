"""Reference SQL of the upkeep jobs, in DuckDB's dialect; see ``reference_sql``."""

from panelcast.plans.reference_sql import ENTITY_CATEGORY_PERIOD_TOTALS

QUARANTINE_UNIT_SLIPS = """
WITH numbered AS (
  SELECT row_number() OVER () AS wide_row, country AS entity, coffee_type AS category,
         COLUMNS('^s[0-9]{4}_[0-9]{2}$')
  FROM consumption_wide),
cells AS (
  SELECT wide_row, entity, category, CAST(substr(name, 2, 4) AS INTEGER) AS period,
         CAST(value AS DOUBLE) AS value
  FROM numbered UNPIVOT (value FOR name IN (COLUMNS('^s[0-9]{4}_[0-9]{2}$')))),
compared AS (
  SELECT *, greatest(abs(lag(value) OVER in_row), abs(lead(value) OVER in_row)) AS neighbour
  FROM cells WHERE isfinite(value) AND value <> 0
  WINDOW in_row AS (PARTITION BY wide_row ORDER BY period))
SELECT entity, category, period, value, neighbour, abs(value) / neighbour AS ratio
FROM compared WHERE abs(value) / neighbour >= 100"""

COMPLETE_LATE_SEASON = f"""
WITH totals AS ({ENTITY_CATEGORY_PERIOD_TOTALS}),
ends AS (SELECT max(period) AS last FROM totals),
markets AS (
  SELECT category, entity, max(last) AS period,
         max(total) FILTER (period = last - 1) AS before, max(total) FILTER (period = last) AS now
  FROM totals, ends WHERE period >= last - 1 GROUP BY category, entity),
sums AS (
  SELECT category, max(period) AS period, sum(before) AS previous,
         coalesce(sum(now), 0) AS reported, count(before) AS markets,
         count(before + now) AS matched,
         sum(before) FILTER (now IS NOT NULL) AS matched_before,
         sum(now) FILTER (before IS NOT NULL) AS matched_now,
         coalesce(sum(now) FILTER (before IS NULL), 0) AS new
  FROM markets GROUP BY category)
SELECT category, period, previous, reported, markets, matched,
       previous * matched_now / nullif(matched_before, 0) + new AS estimate
FROM sums WHERE markets > 0"""
