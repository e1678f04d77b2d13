"""Reference SQL (DuckDB dialect) for the training-side jobs, used by the tests."""

from lapsekit.config import CONTINUOUS_FEATURES, FEATURES

_COLUMNS = ", ".join(["user_primaryid", "churn_status", "user_type"] + FEATURES)

ENCODED_CTE = """
enc AS (
  SELECT * REPLACE (
           round_even(cos(pi() * (avg_hour_L60D + 1) / 24), 2) AS avg_hour_L60D,
           round_even(cos(pi() * month_access_date / 12), 2) AS month_access_date)
  FROM churn_feature_rows),
usable AS (SELECT * FROM enc WHERE user_type = 'train' AND month_access_date IS NOT NULL)
"""

ENCODE_CYCLIC_FEATURES = f"WITH {ENCODED_CTE} SELECT {_COLUMNS} FROM enc"

LABEL_BALANCE = """
SELECT user_type, churn_status, count(*) AS rows,
       count(*) FILTER (WHERE month_access_date IS NULL) AS rows_without_month,
       count(DISTINCT user_primaryid) AS distinct_ids
FROM churn_feature_rows GROUP BY user_type, churn_status
"""

FEATURE_CSV_TO_PARQUET = f"SELECT {_COLUMNS} FROM churn_feature_rows"

_LONG = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS feature, {c}::DOUBLE AS value FROM usable" for c in CONTINUOUS_FEATURES
)

_LEVELS = ", ".join(f"{j}/99" for j in range(100))

FIT_FEATURE_QUANTILES = f"""
WITH {ENCODED_CTE}, long AS ({_LONG}),
q AS (SELECT feature, quantile_cont(value, [{_LEVELS}]) AS qs FROM long GROUP BY feature)
SELECT feature, i - 1 AS level_index, (i - 1) / 99 AS level, qs[i] AS value
FROM q, range(1, 101) t(i)
"""

STANDARD_SCALER_STATS = f"""
WITH {ENCODED_CTE}, long AS ({_LONG})
SELECT feature, avg(value) AS mean, stddev_pop(value) AS std,
       CASE WHEN stddev_pop(value) = 0 THEN 1 ELSE stddev_pop(value) END AS scale
FROM long GROUP BY feature
"""

HARD_CLASS_METRICS = """
WITH p AS (
  SELECT churn_status AS y, CASE WHEN plays_L7D = 0 THEN 1 ELSE 0 END AS p
  FROM churn_feature_rows WHERE user_type = 'train'),
c AS (
  SELECT count(*) FILTER (WHERE y = 1 AND p = 1) AS tp, count(*) FILTER (WHERE y = 0 AND p = 1) AS fp,
         count(*) FILTER (WHERE y = 0 AND p = 0) AS tn, count(*) FILTER (WHERE y = 1 AND p = 0) AS fn,
         avg((y - p) * (y - p)) AS mse
  FROM p)
SELECT (tp / nullif(tp + fn, 0) + tn / nullif(tn + fp, 0)) / 2 AS roc_auc_score,
       mse AS mean_squared_error,
       (tp / nullif(tp + fn, 0) + tn / nullif(tn + fp, 0)) / 2 AS balanced_accuracy_score,
       tp / nullif(tp + fn, 0) AS recall_score
FROM c
"""

ROC_AUC_BY_SCORE = """
WITH s AS (
  SELECT churn_status AS y, days_last_access - plays_L7D AS score
  FROM churn_feature_rows WHERE user_type = 'train'),
pos AS (SELECT score, count(*) AS n FROM s WHERE y = 1 GROUP BY score),
neg AS (SELECT score, count(*) AS n FROM s WHERE y = 0 GROUP BY score),
won AS (
  SELECT sum(p.n * n.n * CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0 END) AS w
  FROM pos p, neg n)
SELECT (SELECT sum(n) FROM pos) AS positives, (SELECT sum(n) FROM neg) AS negatives,
       w / ((SELECT sum(n) FROM pos) * (SELECT sum(n) FROM neg)) AS roc_auc
FROM won
"""

_FEATURE_LIST = ", ".join(FEATURES)
_VEC = ", ".join(f"{c}::DOUBLE" for c in FEATURES)

KNN_JOIN = f"""
WITH {ENCODED_CTE},
v AS (SELECT row_number() OVER () AS rid, [{_VEC}] AS vec, {_FEATURE_LIST}, churn_status FROM usable),
d AS (SELECT a.rid, list_distance(a.vec, b.vec) AS dist FROM v a JOIN v b ON a.rid <> b.rid),
top AS (SELECT rid, list(dist ORDER BY dist)[1:5] AS neighbour_distances FROM d GROUP BY rid)
SELECT {_FEATURE_LIST}, churn_status, neighbour_distances FROM v JOIN top USING (rid)
"""
