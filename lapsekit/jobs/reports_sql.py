"""DuckDB statements stating what the monitoring jobs return, over the
tables registered as views under their own names."""

from lapsekit.jobs.features_sql import _VALID, ACCESS_CTE, CLEAN_EVENTS_CTE, COHORT_CTE, LABELS_CTE

COHORT_LAPSE_RATE_BY_WEEK = f"""
WITH {CLEAN_EVENTS_CTE}, {COHORT_CTE}, {ACCESS_CTE}, {LABELS_CTE},
per_user AS (
  SELECT user_primaryid, min(date_first_login) AS date_first_login,
         count(day) AS active_days,
         count(*) FILTER (WHERE day IS NOT NULL AND user_type = 'train') AS train_days,
         count(*) FILTER (WHERE day IS NOT NULL AND user_type = 'train' AND churn_status = 1) AS lapse_days
  FROM labels GROUP BY user_primaryid)
SELECT CAST(date_trunc('week', date_first_login) AS DATE) AS signup_week,
       count(*) AS cohort_users,
       count(*) FILTER (WHERE active_days > 0) AS active_users,
       sum(active_days) AS user_days,
       sum(train_days) AS train_user_days,
       sum(lapse_days) AS lapse_user_days,
       count(*) FILTER (WHERE lapse_days > 0) AS users_with_lapse,
       CASE WHEN sum(train_days) > 0 THEN sum(lapse_days) / sum(train_days) END AS lapse_rate
FROM per_user GROUP BY ALL
"""

TIME_TO_LAPSE_BY_FIRST_BRAND = f"""
WITH users AS (
  SELECT user_primaryid AS u, first_brand_played, CAST(substr(timestamp_first_login, 1, 10) AS DATE) AS first_day
  FROM user_table_firsts WHERE {_VALID.format(c='user_primaryid')}),
eligible AS (SELECT * FROM users WHERE first_day >= DATE '2023-02-01' AND first_day < DATE '2024-04-02'),
days AS (
  SELECT u, first_day AS d FROM eligible
  UNION
  SELECT u, CAST(datepartition AS DATE) FROM eligible JOIN beacon ON user_primaryid = u
  WHERE CAST(datepartition AS DATE) > first_day AND datepartition < '2024-06-01'),
lapses AS (
  SELECT u, min(d) AS lapse_day FROM days a
  WHERE d < DATE '2024-04-02' AND NOT EXISTS (SELECT 1 FROM days b WHERE b.u = a.u AND b.d > a.d AND b.d < a.d + 60)
  GROUP BY u),
times AS (
  SELECT first_brand_played AS brand, coalesce(lapse_day, DATE '2024-04-01') - first_day AS t, lapse_day IS NOT NULL AS lapsed
  FROM eligible LEFT JOIN lapses USING (u)),
steps AS (
  SELECT brand, t, count(*) AS lapses,
         (SELECT count(*) FROM times x WHERE x.brand IS NOT DISTINCT FROM y.brand AND x.t >= y.t) AS at_risk
  FROM times y WHERE lapsed GROUP BY brand, t)
SELECT brand, t, at_risk, lapses, product(1 - lapses / at_risk) OVER (PARTITION BY brand ORDER BY t) FROM steps
"""

BRANDS_ON_RETURN_DAYS = f"""
WITH {CLEAN_EVENTS_CTE},
days AS (
  SELECT u, day, day - lag(day) OVER (PARTITION BY u ORDER BY day) >= 60 AS returned
  FROM (SELECT DISTINCT user_primaryid AS u, day FROM ev)),
plays AS (
  SELECT DISTINCT u, ev.day, brand, returned FROM ev JOIN days ON u = user_primaryid AND days.day = ev.day
  WHERE action = 'play' AND returned IS NOT NULL),
totals AS (
  SELECT nullif(count(DISTINCT (u, day)) FILTER (WHERE returned), 0) AS r,
         nullif(count(DISTINCT (u, day)) FILTER (WHERE NOT returned), 0) AS o FROM plays),
counts AS (
  SELECT brand, count(*) FILTER (WHERE returned) AS r_days, count(*) FILTER (WHERE NOT returned) AS o_days FROM plays GROUP BY brand)
SELECT brand, r_days, o_days, r_days / r, o_days / o, (r_days / r) / nullif(o_days / o, 0) FROM counts, totals
"""
