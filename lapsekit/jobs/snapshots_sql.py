"""Reference SQL (DuckDB dialect) for the weekly snapshots, written as plain range joins."""

from lapsekit.jobs.features_sql import CLEAN_EVENTS_CTE

WEEKLY_USER_SNAPSHOTS = f"""
WITH {CLEAN_EVENTS_CTE},
mondays AS (
  SELECT CAST(range AS DATE) AS week
  FROM range((SELECT date_trunc('week', min(day)) FROM ev), TIMESTAMP '2024-06-02', INTERVAL 7 DAY)),
active AS (SELECT DISTINCT user_primaryid AS u, day FROM ev),
anchors AS (
  SELECT u, week, max(day) AS d FROM active JOIN mondays ON day < week GROUP BY u, week HAVING week - max(day) < 60),
recent AS (
  SELECT a.u, a.week, a.d,
         count(*) FILTER (WHERE action = 'play' AND day >= week - 7) AS plays_7,
         count(*) FILTER (WHERE action = 'play') AS plays, count(*) FILTER (WHERE day IS NOT NULL) AS actions,
         count(custom_rule_id) AS recs, count(DISTINCT day) AS days,
         count(DISTINCT brand) FILTER (WHERE action = 'play') AS brands, avg(hour) AS mean_hour
  FROM anchors a LEFT JOIN ev ON user_primaryid = u AND day >= week - 60 AND day < week GROUP BY ALL)
SELECT u, week, week - d, plays_7, plays, actions, recs, days, brands, mean_hour,
       CASE WHEN EXISTS (SELECT 1 FROM active x WHERE x.u = r.u AND x.day >= r.week AND x.day < r.d + 60) THEN 0
            WHEN d + 60 <= DATE '2024-06-01' THEN 1 END
FROM recent r
"""
