"""Reference SQL of the batch jobs, in DuckDB's dialect.

Each constant states what one job returns, as plain SQL over the input
tables registered as views under their names (``consumption_wide``,
``entity_aliases``, ``hosted_backtest``, ``hosted_forecast``,
``forecast_requests``).  Tests run them with DuckDB and compare the rows
with the Spark jobs'.  They are written for clarity, not speed, and are not
used by the jobs themselves.
"""

# Period columns of the wide table, by their whole name.
_PERIOD_COLUMNS = r"COLUMNS('^s[0-9]{4}_[0-9]{2}$')"

_WIDE_IDS = f"""wide_ids AS (
  SELECT country AS entity, coffee_type AS category,
         CAST(total_domestic_consumption AS DOUBLE) AS declared_total, {_PERIOD_COLUMNS}
  FROM consumption_wide)"""

_MELTED = f"""melted AS (
  SELECT entity, category, declared_total,
         substr(name, 2, 4) || '/' || substr(name, 7, 2) AS period_label,
         CAST(value AS DOUBLE) AS value
  FROM wide_ids UNPIVOT INCLUDE NULLS (value FOR name IN ({_PERIOD_COLUMNS})))"""

_OBS = f"""{_WIDE_IDS},
{_MELTED},
obs AS (
  SELECT entity, category, declared_total, period_label,
         CAST(substr(period_label, 1, 4) AS INTEGER) AS period, value
  FROM melted WHERE value IS NOT NULL AND NOT isnan(value))"""

_CANON = """canon AS (
  SELECT coalesce(a.canonical, o.entity) AS entity, o.category, o.declared_total,
         o.period_label, o.period, o.value
  FROM obs o LEFT JOIN entity_aliases a ON o.entity = a.alias)"""

_LABEL = "printf('%d/%02d', {p}, ({p} + 1) % 100)"

_SERIES = f"""{_OBS},
series AS (
  SELECT category, period, {_LABEL.format(p='period')} AS period_label, sum(value) AS value
  FROM obs WHERE category IS NOT NULL GROUP BY category, period),
cut AS (SELECT max(period) AS last_period, max(period) - 4 AS cutoff FROM series)"""

_ENTITY_SERIES = f"""{_OBS},
{_CANON},
eseries AS (
  SELECT entity, category, period, sum(value) AS value
  FROM canon WHERE category IS NOT NULL GROUP BY entity, category, period)"""


def _metrics(a: str = "actual", p: str = "prediction") -> str:
    e = f"({a} - {p})"
    return f"""count(*) AS n,
  avg(abs({e})) AS mae,
  sqrt(avg({e} * {e})) AS rmse,
  100 * avg(abs({e}) / greatest(abs({a}), 1e-8)) AS mape,
  avg(200 * abs({e}) / greatest(abs({a}) + abs({p}), 1e-8)) AS smape,
  CASE WHEN count(*) < 2 THEN NULL
       WHEN var_pop({a}) = 0 THEN CASE WHEN max(abs({e})) = 0 THEN 1.0 ELSE 0.0 END
       ELSE 1 - avg({e} * {e}) / var_pop({a}) END AS r2"""


def _diagnostics(source: str, keys: str) -> str:
    return f"""ch AS (
  SELECT {keys}, value AS y,
         lag(value) OVER w AS prev,
         value - lag(value) OVER w AS d,
         lag(value) OVER w - lag(value, 2) OVER w AS prev_d
  FROM {source} WINDOW w AS (PARTITION BY {keys} ORDER BY period)),
diag AS (
  SELECT {keys}, avg(y) AS mean_value, stddev_pop(y) AS std_value,
         stddev_pop(y) / greatest(avg(y), 1e-8) AS coef_variation,
         coalesce(avg(abs(d)), 0) AS mean_abs_change,
         coalesce(100 * avg(abs(d / greatest(prev, 1e-8))), 0) AS mean_abs_growth_pct,
         CASE WHEN count(*) > 2 AND stddev_pop(prev) > 0
                   AND stddev_pop(CASE WHEN prev IS NOT NULL THEN y END) > 0
              THEN covar_pop(prev, y)
                   / (stddev_pop(prev) * stddev_pop(CASE WHEN prev IS NOT NULL THEN y END))
         END AS lag1_autocorr,
         CAST(count(*) FILTER (WHERE sign(d) <> sign(prev_d)) AS BIGINT) AS sign_changes
  FROM ch GROUP BY {keys})"""


_PREDICTIONS = f"""{_SERIES},
backtest AS (
  SELECT 'Horizon' AS model, b.unique_id AS category, year(b.ds) AS period,
         {_LABEL.format(p='year(b.ds)')} AS period_label,
         coalesce(s.value, b.y) AS actual, b.horizon AS prediction, 'train' AS split
  FROM hosted_backtest b
  LEFT JOIN series s ON s.category = b.unique_id AND s.period = year(b.ds)
                    AND s.period < (SELECT cutoff FROM cut)),
holdout AS (
  SELECT 'Horizon' AS model, f.unique_id AS category, year(f.ds) AS period,
         {_LABEL.format(p='year(f.ds)')} AS period_label,
         s.value AS actual, f.horizon AS prediction, 'test' AS split
  FROM hosted_forecast f
  LEFT JOIN series s ON s.category = f.unique_id AND s.period = year(f.ds)
                    AND s.period >= (SELECT cutoff FROM cut)
                    AND s.period < (SELECT cutoff FROM cut) + 5),
feats AS (
  SELECT category, period, period_label, value AS actual,
         lag(value) OVER w AS last_value,
         CASE WHEN row_number() OVER w > 3
              THEN avg(value) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) END AS mean_3
  FROM series WINDOW w AS (PARTITION BY category ORDER BY period)),
baseline AS (
  SELECT m.model, f.category, f.period, f.period_label, f.actual,
         CASE m.model WHEN 'last_value' THEN f.last_value ELSE f.mean_3 END AS prediction,
         CASE WHEN f.period < (SELECT cutoff FROM cut) THEN 'train' ELSE 'test' END AS split
  FROM feats f, (VALUES ('last_value'), ('mean_3')) m(model)
  WHERE f.period < (SELECT cutoff FROM cut) + 5
    AND (CASE m.model WHEN 'last_value' THEN f.last_value ELSE f.mean_3 END) IS NOT NULL),
preds AS (
  SELECT * FROM backtest UNION ALL SELECT * FROM holdout UNION ALL SELECT * FROM baseline),
evals AS (SELECT * FROM preds WHERE actual IS NOT NULL AND prediction IS NOT NULL),
by_split AS (SELECT model, split, {_metrics()} FROM evals GROUP BY model, split),
by_cat AS (SELECT model, split, category, {_metrics()} FROM evals GROUP BY model, split, category)"""

LOAD_OBSERVATIONS = f"WITH {_OBS}\nSELECT * FROM obs"

UNPIVOT_PERIODS = f"WITH {_WIDE_IDS},\n{_MELTED}\nSELECT * FROM melted"

CANONICALIZE_ENTITIES = f"WITH {_OBS},\n{_CANON}\nSELECT * FROM canon"

CATEGORY_SERIES = f"WITH {_SERIES}\nSELECT category, period, period_label, value FROM series"

FILTER_CATEGORIES = (f"WITH {_SERIES}\nSELECT category, period, period_label, value FROM series "
                     "WHERE category IN ('Highland', 'Lowland', 'Volcanic')")

HOLDOUT_CUTOFF = f"WITH {_SERIES}\nSELECT last_period, cutoff, 5 AS horizon FROM cut"

SPLIT_BY_PERIOD = f"""WITH {_SERIES}
SELECT category, period, value,
       CASE WHEN period < cutoff THEN 'train' ELSE 'test' END AS split
FROM series, cut WHERE period < cutoff + 5"""

EXCHANGE_FRAME = f"""WITH {_SERIES}
SELECT category AS unique_id, make_date(period, 1, 1) AS ds, value AS y
FROM series, cut WHERE period < cutoff"""

DIMENSION_VALUES = f"""WITH {_OBS}
SELECT DISTINCT 'entity' AS dimension, entity AS value FROM obs WHERE entity IS NOT NULL
UNION ALL
SELECT DISTINCT 'category', category FROM obs WHERE category IS NOT NULL"""

CATEGORY_COUNTS = """SELECT coffee_type AS category, count(*) AS rows
FROM consumption_wide WHERE coffee_type IS NOT NULL GROUP BY coffee_type"""

INCOMPLETE_ENTITIES = f"""WITH {_OBS}
SELECT entity, category, count(*) AS observations FROM obs
WHERE category IS NOT NULL GROUP BY entity, category HAVING count(*) <> 31"""

DUPLICATE_WIDE_KEYS = """WITH versions AS (
  SELECT *, count(*) AS c FROM consumption_wide GROUP BY ALL)
SELECT country AS entity, coffee_type AS category,
       CAST(sum(c) AS BIGINT) AS copies, count(*) AS versions
FROM versions GROUP BY country, coffee_type HAVING sum(c) > 1"""

ENTITY_TOTALS = f"WITH {_OBS}\nSELECT entity, sum(value) AS total FROM obs GROUP BY entity"

ENTITY_PERIOD_TOTALS = f"""WITH {_OBS},
{_CANON}
SELECT entity, period, {_LABEL.format(p='period')} AS period_label, sum(value) AS total
FROM canon GROUP BY entity, period"""

ENTITY_CATEGORY_PERIOD_TOTALS = f"""WITH {_OBS},
{_CANON}
SELECT entity, category, period, {_LABEL.format(p='period')} AS period_label, sum(value) AS total
FROM canon WHERE category IS NOT NULL GROUP BY entity, category, period"""

CATEGORY_ENTITY_TIMELINE = f"""WITH {_OBS},
{_CANON}
SELECT entity, period, {_LABEL.format(p='period')} AS period_label, sum(value) AS total
FROM canon WHERE category = 'Highland' GROUP BY entity, period"""

_SHARES = """shares AS (
  SELECT entity, category, category_total, entity_total,
         category_total / greatest(entity_total, 1e-8) AS share
  FROM (SELECT entity, category, sum(value) AS category_total,
               sum(sum(value)) OVER (PARTITION BY entity) AS entity_total
        FROM obs GROUP BY entity, category)
  WHERE category IS NOT NULL)"""

ENTITY_CATEGORY_SHARE = f"WITH {_OBS},\n{_SHARES}\nSELECT * FROM shares"

TOP_ENTITIES = f"""WITH {_OBS},
{_SHARES}
SELECT category, CAST(rank AS INTEGER) AS rank, entity, category_total, entity_total, share
FROM (SELECT *, row_number() OVER (PARTITION BY category
                                   ORDER BY category_total DESC, entity) AS rank FROM shares)
WHERE rank <= 5"""

ENTITY_PROFILE = f"""WITH {_OBS},
yearly AS (SELECT entity, period, sum(value) AS y FROM obs GROUP BY entity, period),
span AS (
  SELECT entity, sum(y) AS total, min(period) AS first_period, max(period) AS last_period,
         arg_min(y, period) AS first_value, arg_max(y, period) AS recent_value,
         min(y) AS low_value, max(y) AS peak_value
  FROM yearly GROUP BY entity),
dom AS (
  SELECT entity, arg_min(category, (-ct, category)) AS dominant_category
  FROM (SELECT entity, category, sum(value) AS ct FROM obs
        WHERE category IS NOT NULL GROUP BY entity, category)
  GROUP BY entity)
SELECT s.entity, d.dominant_category, s.total, s.first_period, s.last_period,
       CASE WHEN s.first_value <> 0 AND s.recent_value / s.first_value >= 0
            THEN round(100 * (pow(s.recent_value / s.first_value,
                                  1.0 / greatest(s.last_period - s.first_period, 1)) - 1), 2)
       END AS cagr_pct,
       CASE WHEN s.low_value <> 0 AND s.peak_value / s.low_value >= 0
            THEN round(100 * (pow(s.peak_value / s.low_value,
                                  1.0 / greatest(s.last_period - s.first_period, 1)) - 1), 2)
       END AS range_cagr_pct,
       s.recent_value, s.peak_value
FROM span s LEFT JOIN dom d USING (entity)"""

AVAILABLE_PERIODS = f"""WITH {_SERIES}
SELECT DISTINCT period, 'history' AS kind FROM series
UNION ALL
SELECT CAST(last_period + i AS INTEGER), 'forecast' FROM cut, range(1, 9) t(i)"""

PERIOD_LABEL = f"""WITH {_SERIES},
p AS (SELECT DISTINCT period FROM obs
      UNION SELECT CAST(last_period + i AS INTEGER) FROM cut, range(1, 9) t(i))
SELECT period, {_LABEL.format(p='period')} AS label FROM p"""

def _fixed(x: str, places: int, suffix: str = "") -> str:
    """Half-up text with ``places`` decimals, through the exact integer digits."""
    scale = f"{10 ** places}.0"
    k = f"CAST(CAST(floor(abs({x}) * {scale} + 0.5) AS BIGINT) AS VARCHAR)"
    digits = f"(CASE WHEN length({k}) <= {places} THEN lpad({k}, {places + 1}, '0') ELSE {k} END)"
    body = f"regexp_replace({digits}, '([0-9]{{{places}}})$', '.\\1')"
    return (f"CASE WHEN {x} IS NULL THEN NULL "
            f"WHEN abs({x}) * {scale} < 9e18 THEN "
            f"(CASE WHEN {x} < 0 THEN '-' ELSE '' END) || {body} || '{suffix}' "
            f"ELSE printf('%.{places}f{suffix}', {x}) END")


def _magnitude(x: str) -> str:
    """Short magnitude text of ``x``, as the display formatting rules give it."""
    return (f"CASE WHEN {x} IS NULL THEN '' "
            f"WHEN abs({x}) >= 1e9 THEN {_fixed(f'({x} / 1e9)', 2, ' B')} "
            f"WHEN abs({x}) >= 1e6 THEN {_fixed(f'({x} / 1e6)', 1, ' M')} "
            f"WHEN abs({x}) >= 1e3 THEN {_fixed(f'({x} / 1e3)', 1, ' K')} "
            f"ELSE {_fixed(x, 1)} END")


HUMANIZE_MAGNITUDE = f"""WITH {_OBS},
t AS (SELECT entity, sum(value) AS total FROM obs GROUP BY entity)
SELECT entity, total, {_magnitude('total')} AS total_text FROM t"""

PERIOD_CHANGES = f"""WITH {_SERIES}
SELECT category, period, value, lag(value) OVER w AS prev,
       value - lag(value) OVER w AS diff,
       (value - lag(value) OVER w) / greatest(lag(value) OVER w, 1e-8) AS growth
FROM series WINDOW w AS (PARTITION BY category ORDER BY period)"""

SERIES_DIAGNOSTICS = f"""WITH {_SERIES},
{_diagnostics('series', 'category')}
SELECT * FROM diag"""

LAG1_AUTOCORRELATION = f"""WITH {_SERIES},
{_diagnostics('series', 'category')}
SELECT category, lag1_autocorr FROM diag"""

TREND_SIGN_CHANGES = f"""WITH {_SERIES},
{_diagnostics('series', 'category')}
SELECT category, sign_changes FROM diag"""

RISKIEST_SERIES = f"""WITH {_SERIES},
{_diagnostics('series', 'category')}
SELECT (SELECT category FROM diag ORDER BY coef_variation DESC, mean_abs_growth_pct DESC,
        category LIMIT 1) AS hardest,
       (SELECT category FROM diag ORDER BY mean_abs_growth_pct DESC, category LIMIT 1)
        AS most_volatile"""

ENTITY_SERIES_DIAGNOSTICS = f"""WITH {_ENTITY_SERIES},
{_diagnostics('eseries', 'entity, category')}
SELECT * FROM diag"""

_LAGS = """SELECT category, period, value AS target,
       lag(value, 1) OVER w AS lag_1, lag(value, 2) OVER w AS lag_2, lag(value, 3) OVER w AS lag_3,
       row_number() OVER w AS rn
FROM series WINDOW w AS (PARTITION BY category ORDER BY period)"""

LAG_FEATURES = f"""WITH {_SERIES}
SELECT category, period, target, lag_1, lag_2, lag_3 FROM ({_LAGS}) WHERE rn > 3"""

ROLLING_FEATURES = f"""WITH {_SERIES}
SELECT category, period, (lag_1 + lag_2 + lag_3) / 3 AS rolling_mean,
       sqrt(((lag_1 - (lag_1 + lag_2 + lag_3) / 3) ^ 2 + (lag_2 - (lag_1 + lag_2 + lag_3) / 3) ^ 2
             + (lag_3 - (lag_1 + lag_2 + lag_3) / 3) ^ 2) / 3) AS rolling_std,
       lag_1 - lag_3 AS trend
FROM ({_LAGS}) WHERE rn > 3"""

_ENCODING = """enc AS (
  SELECT category, CAST(row_number() OVER (ORDER BY category) - 1 AS INTEGER) AS category_index,
         CAST(count(*) OVER () AS INTEGER) AS width
  FROM (SELECT DISTINCT category FROM series))"""

ENCODE_CATEGORIES = f"WITH {_SERIES},\n{_ENCODING}\nSELECT * FROM enc"

_WINDOWS = f"""{_ENCODING},
win AS (
  SELECT l.category, l.period, [l.lag_3, l.lag_2, l.lag_1] AS history, l.target, e.category_index
  FROM ({_LAGS}) l JOIN enc e USING (category) WHERE l.rn > 3)"""

SEQUENCE_WINDOWS = f"WITH {_SERIES},\n{_WINDOWS}\nSELECT * FROM win"

STANDARDIZE_SEQUENCES = f"""WITH {_SERIES},
{_WINDOWS},
tr AS (SELECT * FROM win, cut WHERE period < cutoff),
cells AS (SELECT unnest(history) AS x FROM tr)
SELECT (SELECT avg(x) FROM cells) AS input_mean,
       (SELECT CASE WHEN stddev_pop(x) = 0 THEN 1.0 ELSE stddev_pop(x) END FROM cells) AS input_std,
       (SELECT avg(target) FROM tr) AS target_mean,
       (SELECT CASE WHEN stddev_pop(target) = 0 THEN 1.0 ELSE stddev_pop(target) END FROM tr)
         AS target_std,
       (SELECT count(*) FROM tr) AS windows"""

ALIGN_BACKTEST = f"WITH {_PREDICTIONS}\nSELECT * FROM backtest"

ALIGN_HOLDOUT = f"WITH {_PREDICTIONS}\nSELECT * FROM holdout"

BASELINE_PREDICTIONS = f"WITH {_PREDICTIONS}\nSELECT * FROM baseline"

UNION_MODEL_RESULTS = f"WITH {_PREDICTIONS}\nSELECT * FROM preds"

REGRESSION_METRICS = f"""WITH {_PREDICTIONS}
SELECT {_metrics()} FROM holdout WHERE actual IS NOT NULL AND prediction IS NOT NULL"""

METRICS_BY_SPLIT = f"WITH {_PREDICTIONS}\nSELECT * FROM by_split"

METRICS_BY_CATEGORY = f"WITH {_PREDICTIONS}\nSELECT * FROM by_cat"

FORECAST_DIFFICULTY = f"""WITH {_PREDICTIONS},
{_diagnostics('series', 'category')}
SELECT m.*, d.mean_value, d.std_value, d.coef_variation, d.mean_abs_change,
       d.mean_abs_growth_pct, d.lag1_autocorr, d.sign_changes
FROM by_cat m LEFT JOIN diag d USING (category) WHERE m.split = 'test'"""

ERROR_MATRIX = f"""WITH {_PREDICTIONS}
SELECT category,
       max(mape) FILTER (WHERE model = 'Horizon') AS "Horizon",
       max(mape) FILTER (WHERE model = 'last_value') AS last_value,
       max(mape) FILTER (WHERE model = 'mean_3') AS mean_3
FROM by_cat WHERE split = 'test' GROUP BY category"""

BEST_MODEL = f"""WITH {_PREDICTIONS}
SELECT model, rmse, mape FROM by_split WHERE split = 'test' ORDER BY rmse, model LIMIT 1"""

SLICE_PREDICTIONS = f"""WITH {_PREDICTIONS}
SELECT * FROM preds WHERE model = 'Horizon' AND category = 'Highland' AND split = 'test'"""

ACTUAL_VS_PREDICTED = f"""WITH {_PREDICTIONS}
SELECT category, period, 'Actual' AS series, actual AS value FROM preds WHERE model = 'mean_3'
UNION ALL
SELECT category, period, 'Predicted (' || split || ')', prediction FROM preds
WHERE model = 'mean_3'"""

HOSTED_MODEL_EVALUATION = f"""WITH {_PREDICTIONS}
SELECT model, split, {_metrics()} FROM (SELECT * FROM backtest UNION ALL SELECT * FROM holdout)
WHERE actual IS NOT NULL AND prediction IS NOT NULL GROUP BY model, split"""

ENTITY_BASELINE_METRICS = f"""WITH {_SERIES},
{_CANON},
eseries AS (
  SELECT entity, category, period, sum(value) AS value
  FROM canon WHERE category IS NOT NULL GROUP BY entity, category, period),
p AS (SELECT entity, category, period, value AS actual,
             lag(value) OVER (PARTITION BY entity, category ORDER BY period) AS prediction
      FROM eseries)
SELECT entity, category, {_metrics()} FROM p, cut
WHERE period >= cutoff AND period < cutoff + 5 AND prediction IS NOT NULL
GROUP BY entity, category"""

_FOLDS = """folds AS (
  SELECT i AS fold, CAST(cutoff - 3 * (3 - i + 1) AS INTEGER) AS fold_cutoff
  FROM cut, range(1, 4) t(i)),
fold_counts AS (
  SELECT f.fold, f.fold_cutoff,
         (SELECT count(*) FROM series s WHERE s.period < f.fold_cutoff) AS train_rows,
         (SELECT count(*) FROM series s WHERE s.period >= f.fold_cutoff
                                          AND s.period < f.fold_cutoff + 3) AS valid_rows
  FROM folds f),
usable AS (SELECT * FROM fold_counts WHERE train_rows > 0 AND valid_rows > 0)"""

CV_FOLDS = f"""WITH {_SERIES},
{_FOLDS}
SELECT CAST(fold AS INTEGER) AS fold, fold_cutoff, train_rows, valid_rows FROM usable"""


def _cv_scores(family: str) -> str:
    if family == "rolling_mean":
        preds = """CASE WHEN row_number() OVER w > 3
                   THEN avg(value) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) END AS c1,
              CASE WHEN row_number() OVER w > 5
                   THEN avg(value) OVER (w ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) END AS c2"""
        params, name = (3, 5), '"window"'
    else:
        preds = "lag(value, 1) OVER w AS c1, lag(value, 2) OVER w AS c2"
        params, name = (1, 2), "lag"
    return f"""cand AS (
  SELECT period, value, {preds}
  FROM series WINDOW w AS (PARTITION BY category ORDER BY period)),
long AS (
  SELECT 1 AS candidate_id, {params[0]} AS {name}, period, value, c1 AS prediction FROM cand
  UNION ALL
  SELECT 2, {params[1]}, period, value, c2 FROM cand),
scores AS (
  SELECT CAST(l.candidate_id AS INTEGER) AS candidate_id, CAST(l.{name} AS INTEGER) AS {name},
         CAST(u.fold AS INTEGER) AS fold, u.fold_cutoff,
         sqrt(avg((l.value - l.prediction) * (l.value - l.prediction))) AS rmse
  FROM long l JOIN usable u ON l.period >= u.fold_cutoff AND l.period < u.fold_cutoff + 3
  WHERE l.prediction IS NOT NULL
  GROUP BY l.candidate_id, l.{name}, u.fold, u.fold_cutoff),
summary AS (
  SELECT candidate_id, {name}, avg(rmse) AS cv_rmse, count(*) AS folds
  FROM scores GROUP BY candidate_id, {name}),
best AS (
  SELECT candidate_id, {name}, cv_rmse FROM summary WHERE cv_rmse IS NOT NULL
  ORDER BY cv_rmse, candidate_id LIMIT 1)"""


CV_FOLD_SCORES = f"WITH {_SERIES},\n{_FOLDS},\n{_cv_scores('rolling_mean')}\nSELECT * FROM scores"

CV_SUMMARY = f"WITH {_SERIES},\n{_FOLDS},\n{_cv_scores('rolling_mean')}\nSELECT * FROM summary"

BEST_PARAMS = f"WITH {_SERIES},\n{_FOLDS},\n{_cv_scores('rolling_mean')}\nSELECT * FROM best"

SELECTED_PARAMS = f"""WITH {_SERIES},
{_FOLDS},
rm AS (WITH {_cv_scores('rolling_mean')} SELECT * FROM best),
lk AS (WITH {_cv_scores('last_k')} SELECT * FROM best)
SELECT 'rolling_mean' AS model, "window", CAST(NULL AS INTEGER) AS lag, cv_rmse FROM rm
UNION ALL
SELECT 'last_k', CAST(NULL AS INTEGER), lag, cv_rmse FROM lk"""

FORMAT_REPORT = f"""WITH {_PREDICTIONS}
SELECT model AS "Model", split AS "Split", category AS "Category",
       coalesce(CAST(n AS VARCHAR), '') AS "N",
       {_magnitude('mae')} AS "Mae",
       {_magnitude('rmse')} AS "Rmse",
       coalesce({_fixed('mape', 2, '%')}, '') AS "Mape",
       coalesce({_fixed('smape', 2, '%')}, '') AS "Smape",
       coalesce({_fixed('r2', 3)}, '') AS "R2"
FROM by_cat"""

RUN_SUMMARY = f"""WITH {_PREDICTIONS},
best AS (SELECT model, rmse, mape FROM by_split WHERE split = 'test'
         ORDER BY rmse, model LIMIT 1)
SELECT (SELECT model FROM best) AS best_model, (SELECT rmse FROM best) AS best_test_rmse,
       (SELECT mape FROM best) AS best_test_mape,
       (SELECT count(DISTINCT category) FROM series) AS categories,
       (SELECT count(DISTINCT entity) FROM obs) AS entities,
       (SELECT min(period) FROM series) AS history_start,
       (SELECT max(period) FROM series) AS history_end,
       (SELECT cutoff FROM cut) AS test_start,
       (SELECT max(period) FROM series) AS test_end,
       'consumption_wide' AS source_name"""

POINT_PREDICTION = f"""WITH {_PREDICTIONS}
SELECT CAST(p.period AS INTEGER) AS year, p.category, p.actual, p.prediction, p.split,
       CASE WHEN p.actual IS NOT NULL AND p.actual <> 0
            THEN 100 * abs(p.prediction - p.actual) / abs(p.actual) END AS error_pct
FROM preds p, cut WHERE p.model = 'Horizon' AND p.period = cut.cutoff
UNION ALL
SELECT CAST(year(f.ds) AS INTEGER), f.unique_id, CAST(NULL AS DOUBLE), f.horizon, 'future',
       CAST(NULL AS DOUBLE)
FROM hosted_forecast f, cut WHERE year(f.ds) = cut.last_period + 1"""

HISTORY_WITH_FORECAST = f"""WITH {_SERIES}
SELECT category, period, period_label, value, 'Historical' AS kind FROM series
UNION ALL
SELECT f.unique_id, CAST(year(f.ds) AS INTEGER), {_LABEL.format(p='year(f.ds)')}, f.horizon,
       'Horizon Forecast'
FROM hosted_forecast f, cut WHERE year(f.ds) > cut.last_period"""

REQUEST_TRIAGE_STREAM = f"""WITH {_SERIES},
r AS (SELECT DISTINCT request_id, requested_at, lower(trim(model_name)) AS model_key, year,
             category FROM forecast_requests),
bounds AS (SELECT min(period) AS first_period, max(period) AS last_period FROM series)
SELECT request_id, requested_at, model_key, year, category,
       CASE WHEN model_key NOT IN ('arima', 'xgboost', 'lstm') OR model_key IS NULL
                 THEN 'unknown_model'
            WHEN year < first_period THEN 'before_history'
            WHEN year <= last_period THEN 'past'
            ELSE 'future' END AS status,
       CASE WHEN model_key IN ('arima', 'xgboost', 'lstm') AND year > last_period
            THEN CAST(year - last_period AS INTEGER) END AS steps_ahead
FROM r, bounds"""

# Every batch job with reference SQL, by job name.
BY_JOB = {
    "load_observations": LOAD_OBSERVATIONS,
    "unpivot_periods": UNPIVOT_PERIODS,
    "canonicalize_entities": CANONICALIZE_ENTITIES,
    "category_series": CATEGORY_SERIES,
    "filter_categories": FILTER_CATEGORIES,
    "holdout_cutoff": HOLDOUT_CUTOFF,
    "split_by_period": SPLIT_BY_PERIOD,
    "exchange_frame": EXCHANGE_FRAME,
    "dimension_values": DIMENSION_VALUES,
    "category_counts": CATEGORY_COUNTS,
    "incomplete_entities": INCOMPLETE_ENTITIES,
    "duplicate_wide_keys": DUPLICATE_WIDE_KEYS,
    "entity_totals": ENTITY_TOTALS,
    "entity_period_totals": ENTITY_PERIOD_TOTALS,
    "entity_category_period_totals": ENTITY_CATEGORY_PERIOD_TOTALS,
    "category_entity_timeline": CATEGORY_ENTITY_TIMELINE,
    "entity_category_share": ENTITY_CATEGORY_SHARE,
    "top_entities": TOP_ENTITIES,
    "entity_profile": ENTITY_PROFILE,
    "available_periods": AVAILABLE_PERIODS,
    "period_label": PERIOD_LABEL,
    "humanize_magnitude": HUMANIZE_MAGNITUDE,
    "period_changes": PERIOD_CHANGES,
    "series_diagnostics": SERIES_DIAGNOSTICS,
    "lag1_autocorrelation": LAG1_AUTOCORRELATION,
    "trend_sign_changes": TREND_SIGN_CHANGES,
    "riskiest_series": RISKIEST_SERIES,
    "entity_series_diagnostics": ENTITY_SERIES_DIAGNOSTICS,
    "lag_features": LAG_FEATURES,
    "rolling_features": ROLLING_FEATURES,
    "encode_categories": ENCODE_CATEGORIES,
    "sequence_windows": SEQUENCE_WINDOWS,
    "standardize_sequences": STANDARDIZE_SEQUENCES,
    "align_backtest": ALIGN_BACKTEST,
    "align_holdout": ALIGN_HOLDOUT,
    "baseline_predictions": BASELINE_PREDICTIONS,
    "union_model_results": UNION_MODEL_RESULTS,
    "regression_metrics": REGRESSION_METRICS,
    "metrics_by_split": METRICS_BY_SPLIT,
    "metrics_by_category": METRICS_BY_CATEGORY,
    "forecast_difficulty": FORECAST_DIFFICULTY,
    "error_matrix": ERROR_MATRIX,
    "best_model": BEST_MODEL,
    "slice_predictions": SLICE_PREDICTIONS,
    "actual_vs_predicted": ACTUAL_VS_PREDICTED,
    "hosted_model_evaluation": HOSTED_MODEL_EVALUATION,
    "entity_baseline_metrics": ENTITY_BASELINE_METRICS,
    "cv_folds": CV_FOLDS,
    "cv_fold_scores": CV_FOLD_SCORES,
    "cv_summary": CV_SUMMARY,
    "best_params": BEST_PARAMS,
    "selected_params": SELECTED_PARAMS,
    "format_report": FORMAT_REPORT,
    "run_summary": RUN_SUMMARY,
    "point_prediction": POINT_PREDICTION,
    "history_with_forecast": HISTORY_WITH_FORECAST,
    "request_triage_stream": REQUEST_TRIAGE_STREAM,
    "export_evaluation": METRICS_BY_SPLIT,
    "export_interpretability": FORECAST_DIFFICULTY,
    "save_and_reload_run": METRICS_BY_SPLIT,
}
