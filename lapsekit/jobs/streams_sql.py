"""Reference SQL (DuckDB dialect) for the final results of the streaming jobs."""

from lapsekit.jobs.features_sql import INVALID_ID_COUNTS

_VALID = "user_primaryid IS NOT NULL AND regexp_matches(user_primaryid, '\\S') AND user_primaryid <> 'null'"

_CLEAN = f"""
clean AS (
  SELECT *, CAST(datepartition AS DATE) AS day,
         hour(CAST(substr(replace(timestamp_initiated, 'T', ' '), 1, 19) AS TIMESTAMP)) AS hour
  FROM beacon WHERE {_VALID})
"""

STREAM_CLEAN_BEACONS = f"WITH {_CLEAN} SELECT * FROM clean"

STREAM_USER_DAY_ACTIVITY = f"""
WITH {_CLEAN}
SELECT user_primaryid, day, count(*) FILTER (WHERE action = 'play') AS plays, count(*) AS actions,
       count(custom_rule_id) AS recs, count(DISTINCT custom_platform) AS platforms
FROM clean GROUP BY user_primaryid, day
"""

STREAM_DAILY_BRAND_PLAYS = f"""
WITH {_CLEAN},
e AS (SELECT c.day, m.thing_custom_brand_id[1] AS brand, c.action
      FROM clean c LEFT JOIN thing_metadata m ON m.thing_id = c.thing_id),
p AS (SELECT day, brand, count(*) FILTER (WHERE action = 'play') AS plays FROM e GROUP BY day, brand),
r AS (SELECT *, dense_rank() OVER (PARTITION BY day ORDER BY plays DESC) AS brand_rank FROM p)
SELECT day, brand, plays, brand_rank, CASE WHEN brand_rank <= 3 THEN 1 END AS top_flag FROM r
"""

STREAM_INVALID_ID_COUNTS = INVALID_ID_COUNTS

STREAM_LAPSE_ALERTS = f"""
WITH {_CLEAN},
days AS (SELECT user_primaryid, day, lead(day) OVER (PARTITION BY user_primaryid ORDER BY day) AS next_day
         FROM (SELECT DISTINCT user_primaryid, day FROM clean))
SELECT user_primaryid, day, day + 60, next_day FROM days
WHERE coalesce(next_day, (SELECT max(day) FROM clean)) >= day + 60
"""
