"""Reference SQL (DuckDB dialect) for the feature jobs, used by the tests.

Each constant states what one job returns, over views named after the input
tables, with the job defaults (as_of 2024-06-01, top-3 daily brands, top-1
first brand, windows of 7, 14 and 60 days). Trailing measures are written as
a plain range join of each user-day with the user's earlier events, an
independent check of the window formulation the jobs use.
"""

_VALID = "{c} IS NOT NULL AND regexp_matches({c}, '\\S') AND {c} <> 'null'"

CLEAN_EVENTS_CTE = f"""
items AS (
  SELECT thing_id, thing_custom_brand_id[1] AS brand, thing_custom_subcategory_id[1] AS subcat
  FROM thing_metadata),
ev AS (
  SELECT b.*, CAST(b.datepartition AS DATE) AS day, i.brand, i.subcat,
         hour(CAST(substr(replace(b.timestamp_initiated, 'T', ' '), 1, 19) AS TIMESTAMP)) AS hour
  FROM beacon b LEFT JOIN items i ON i.thing_id = b.thing_id
  WHERE {_VALID.format(c='b.user_primaryid')}
    AND CAST(b.datepartition AS DATE) < DATE '2024-06-01'),
pop AS (
  SELECT day, brand, count(*) FILTER (WHERE action = 'play') AS plays FROM ev GROUP BY day, brand),
flags AS (
  SELECT day, brand, plays,
         dense_rank() OVER (PARTITION BY day ORDER BY plays DESC) AS brand_rank
  FROM pop),
flags2 AS (
  SELECT *, CASE WHEN brand_rank <= 3 THEN 1 END AS top_flag FROM flags),
fev AS (
  SELECT ev.*, f.plays AS daily_brand_plays, f.top_flag
  FROM ev LEFT JOIN flags2 f ON f.day = ev.day AND f.brand IS NOT DISTINCT FROM ev.brand)
"""

CLEAN_BEACON_EVENTS = f"""
WITH {CLEAN_EVENTS_CTE}
SELECT user_primaryid, thing_id, day, timestamp_initiated, action, custom_rule_id,
       custom_platform, brand, subcat, hour, daily_brand_plays, top_flag
FROM fev
"""

INVALID_ID_COUNTS = """
SELECT datepartition,
       count(*) AS rows,
       count(*) FILTER (WHERE user_primaryid IS NULL) AS null_ids,
       count(*) FILTER (WHERE user_primaryid IS NOT NULL AND NOT regexp_matches(user_primaryid, '\\S')) AS blank_ids,
       count(*) FILTER (WHERE user_primaryid = 'null') AS null_text_ids,
       count(*) FILTER (WHERE user_primaryid IS NOT NULL AND regexp_matches(user_primaryid, '\\S')
                        AND user_primaryid <> 'null') AS valid_rows
FROM beacon GROUP BY datepartition
"""

DAILY_BRAND_POPULARITY = f"""
WITH {CLEAN_EVENTS_CTE}
SELECT day, brand, plays, brand_rank, top_flag FROM flags2
"""

DISTINCT_EVENT_DAYS = f"""
WITH {CLEAN_EVENTS_CTE}
SELECT DISTINCT day FROM ev
"""

# CRC-32 of ASCII text, bit by bit with the reflected polynomial 0xEDB88320.
_CRC32 = """xor(list_reduce(
      flatten(list_transform(string_split({s}, ''),
        lambda c: list_transform(range(8), lambda i: (ascii(c) >> i) & 1))),
      lambda a, b: xor(a >> 1, (xor(a, b) & 1) * 3988292384), 4294967295), 4294967295)"""

SAMPLE_DAYS_CTE = f"""
eligible AS (
  SELECT DISTINCT day FROM ev
  WHERE day >= CAST(DATE '2024-06-01' - INTERVAL 16 MONTH AS DATE) AND day < DATE '2024-06-01' - 60),
hashed AS (
  SELECT day, {_CRC32.format(s="strftime(day, '%Y-%m-%d')")} AS day_crc FROM eligible),
ranked_days AS (
  SELECT day, day_crc, row_number() OVER (ORDER BY day_crc, day) AS crc_rank FROM hashed),
sampled AS (SELECT * FROM ranked_days WHERE crc_rank <= 200)
"""

SAMPLE_DAYS_BY_HASH = f"""
WITH {CLEAN_EVENTS_CTE}, {SAMPLE_DAYS_CTE}
SELECT day, day_crc, crc_rank FROM sampled
"""

COHORT_CTE = f"""
prof AS (
  SELECT f.user_primaryid,
         CAST(substr(f.timestamp_first_login, 1, 10) AS DATE) AS date_first_login,
         CAST(substr(s.timestamp_last_login, 1, 10) AS DATE) AS date_last_login,
         f.first_brand_played
  FROM user_table_firsts f LEFT JOIN user_table_sub_stats s ON s.user_primaryid = f.user_primaryid
  WHERE {_VALID.format(c='f.user_primaryid')}),
elig AS (
  SELECT *, CASE WHEN date_last_login >= DATE '2024-06-01' - 60 THEN 'predict' ELSE 'train' END AS user_type,
         count(*) OVER (PARTITION BY first_brand_played, date_first_login) AS first_brand_users
  FROM prof
  WHERE date_first_login >= CAST(DATE '2024-06-01' - INTERVAL 16 MONTH AS DATE)
    AND date_last_login <= DATE '2024-06-01' - 7),
cohort AS (
  SELECT *, CASE WHEN dense_rank() OVER (PARTITION BY date_first_login ORDER BY first_brand_users DESC) <= 1
                 THEN 1 ELSE 0 END AS first_brand_ranking_indicator
  FROM elig)
"""

USER_COHORT = f"""
WITH {COHORT_CTE}
SELECT user_primaryid, date_first_login, date_last_login, user_type, first_brand_played,
       first_brand_users, first_brand_ranking_indicator
FROM cohort
"""

FIRST_BRAND_POPULARITY = f"""
WITH {COHORT_CTE},
g AS (SELECT date_first_login, first_brand_played, count(*) AS users FROM cohort GROUP BY ALL),
r AS (SELECT *, dense_rank() OVER (PARTITION BY date_first_login ORDER BY users DESC) AS brand_rank FROM g)
SELECT date_first_login, first_brand_played, users, brand_rank,
       CASE WHEN brand_rank <= 1 THEN 1 ELSE 0 END AS first_brand_ranking_indicator
FROM r
"""

ACCESS_CTE = """
access AS (
  SELECT c.user_primaryid, d.day, c.date_first_login, c.first_brand_ranking_indicator
  FROM cohort c LEFT JOIN (SELECT DISTINCT user_primaryid, day FROM ev) d
    ON d.user_primaryid = c.user_primaryid)
"""

USER_ACCESS_DAYS = f"""
WITH {CLEAN_EVENTS_CTE}, {COHORT_CTE}, {ACCESS_CTE}
SELECT user_primaryid, day AS access_date, date_first_login, first_brand_ranking_indicator FROM access
"""

LABELS_CTE = """
labels AS (
  SELECT user_primaryid, day, date_first_login, first_brand_ranking_indicator,
         max(day) OVER (PARTITION BY user_primaryid) AS max_access,
         coalesce(day - lag(day) OVER (PARTITION BY user_primaryid ORDER BY day), 0) AS days_last_access,
         CASE WHEN lead(day) OVER (PARTITION BY user_primaryid ORDER BY day) IS NULL
                OR lead(day) OVER (PARTITION BY user_primaryid ORDER BY day) - day >= 60
              THEN 1 ELSE 0 END AS churn_status,
         CASE WHEN day >= DATE '2024-06-01' - 60 THEN 'predict' ELSE 'train' END AS user_type,
         month(day) AS month_access_date,
         coalesce(day - date_first_login, 0) AS days_first_access
  FROM access)
"""

INACTIVITY_LABELS = f"""
WITH {CLEAN_EVENTS_CTE}, {COHORT_CTE}, {ACCESS_CTE}, {LABELS_CTE}
SELECT user_primaryid, day AS access_date, max_access, days_last_access, churn_status, user_type,
       month_access_date, days_first_access
FROM labels
"""


def _r(expr: str, digits: int = 3) -> str:
    scale = 10 ** digits
    return f"round(({expr}) * {scale}) / {scale}"


def _share(num: str, den: str) -> str:
    return _r(f"({num})::DOUBLE / nullif({den}, 0)")


def _trailing_columns(n: int) -> list[str]:
    w = f"e.day >= a.day - {n}"
    play = "e.action = 'play'"
    cols = [
        f"count(*) FILTER (WHERE {w} AND {play}) AS plays_L{n}D",
        f"count(*) FILTER (WHERE {w}) AS actions_L{n}D",
        f"count(e.custom_rule_id) FILTER (WHERE {w}) AS recs_L{n}D",
        "{} AS t20_plays_L{}D".format(
            _share(f"count(*) FILTER (WHERE {w} AND {play} AND e.top_flag = 1)",
                   f"count(*) FILTER (WHERE {w} AND {play})"), n),
        "{} AS day_bounce_rate_L{}D".format(
            _share(f"count(DISTINCT e.day) FILTER (WHERE {w} AND {play})",
                   f"count(DISTINCT e.day) FILTER (WHERE {w})"), n),
        f"count(DISTINCT e.brand) FILTER (WHERE {w} AND {play}) AS brands_played_L{n}D",
        f"count(DISTINCT e.subcat) FILTER (WHERE {w} AND {play}) AS subcats_played_L{n}D",
        f"count(DISTINCT e.day) FILTER (WHERE {w}) AS days_accessed_L{n}D",
        f"count(DISTINCT e.custom_rule_id) FILTER (WHERE {w}) AS unq_recs_L{n}D",
        f"count(DISTINCT e.custom_platform) FILTER (WHERE {w}) AS platforms_L{n}D",
        f"count(DISTINCT date_trunc('week', e.day)) FILTER (WHERE {w}) AS weeks_accessed_L{n}D",
        "{} AS avg_hour_L{}D".format(_r(f"avg(e.hour) FILTER (WHERE {w})", 1), n),
    ]
    return cols


def trailing_sql(windows: tuple[int, ...] = (7, 14, 60)) -> str:
    """Range-join CTE ``tr``: every trailing measure for each user-day."""
    longest = max(windows)
    cols = ",\n    ".join(c for n in windows for c in _trailing_columns(n))
    return f"""
anchors AS (SELECT DISTINCT user_primaryid, day FROM fev),
tr AS (
  SELECT a.user_primaryid, a.day,
    {cols}
  FROM anchors a LEFT JOIN fev e
    ON e.user_primaryid = a.user_primaryid AND e.day < a.day AND e.day >= a.day - {longest}
  GROUP BY a.user_primaryid, a.day)
"""


SAME_DAY_CTE = f"""
sd AS (
  SELECT user_primaryid, day,
         count(*) FILTER (WHERE action = 'play') AS plays,
         count(*) AS actions,
         {_share("count(*) FILTER (WHERE action = 'play' AND top_flag = 1)",
                 "count(*) FILTER (WHERE action = 'play')")} AS t20_plays
  FROM fev GROUP BY user_primaryid, day)
"""


def _trend(m: str) -> str:
    return f"coalesce({_r(f'{m}_L7D::DOUBLE / nullif({m}_L14D, 0) - 0.5')}, 0)"


TRENDS = {
    "plays_delta": _trend("plays"),
    "t20_plays_delta": _trend("t20_plays"),
    "recs_delta": _trend("recs"),
    "actions_delta": _trend("actions"),
    "day_bounce_rate_delta": f"coalesce({_r('day_bounce_rate_L7D - day_bounce_rate_L14D')}, 0)",
    "brands_played_delta": _trend("brands_played"),
    "subcats_played_delta": _trend("subcats_played"),
}


def _trailing_query(cols: list[str], windows=(7, 14, 60)) -> str:
    return f"""
WITH {CLEAN_EVENTS_CTE}, {trailing_sql(windows)}
SELECT user_primaryid, day AS access_date, {', '.join(cols)} FROM tr
"""


def _by_measure(m: str, windows=(7, 14, 60)) -> str:
    return _trailing_query([f"{m}_L{n}D" for n in windows])


SAME_DAY_ACTIVITY = f"""
WITH {CLEAN_EVENTS_CTE}, {SAME_DAY_CTE}
SELECT user_primaryid, day AS access_date, plays, actions, t20_plays FROM sd
"""

TRAILING_PLAY_COUNTS = _by_measure("plays")
TRAILING_ACTION_COUNTS = _by_measure("actions")
TRAILING_REC_COUNTS = _by_measure("recs")
TRAILING_POPULAR_SHARE = _by_measure("t20_plays")
TRAILING_PLAY_DAY_RATE = _by_measure("day_bounce_rate")
TRAILING_BRAND_COUNTS = _by_measure("brands_played")
TRAILING_SUBCAT_COUNTS = _by_measure("subcats_played")
TRAILING_ACTIVE_DAYS = _by_measure("days_accessed")
TRAILING_UNIQUE_RECS = _by_measure("unq_recs", (60,))
TRAILING_PLATFORM_COUNTS = _by_measure("platforms", (60,))
TRAILING_ACTIVE_WEEKS = _by_measure("weeks_accessed", (60,))
TRAILING_MEAN_HOUR = _by_measure("avg_hour", (60,))

ACTIVITY_TRENDS = f"""
WITH {CLEAN_EVENTS_CTE}, {trailing_sql((7, 14))}
SELECT user_primaryid, day AS access_date,
       {', '.join(f'{v} AS {k}' for k, v in TRENDS.items())}
FROM tr
"""


def _by_window_sql(windows=(3, 30, 90)) -> str:
    parts = []
    for n in windows:
        parts.append(f"""
SELECT user_primaryid, day AS access_date, {n} AS window_days, plays_L{n}D AS plays,
       actions_L{n}D AS actions, recs_L{n}D AS recs, days_accessed_L{n}D AS active_days,
       brands_played_L{n}D AS brands_played, platforms_L{n}D AS platforms, avg_hour_L{n}D AS mean_hour
FROM tr""")
    return f"WITH {CLEAN_EVENTS_CTE}, {trailing_sql(windows)}" + "\nUNION ALL".join(parts)


TRAILING_FEATURES_BY_WINDOW = _by_window_sql()

FEATURE_COLUMNS_SQL = """
  l.churn_status, l.user_type, l.days_last_access, l.month_access_date, l.days_first_access,
  l.first_brand_ranking_indicator,
  coalesce(sd.plays, 0) AS plays, coalesce(sd.t20_plays, 0) AS t20_plays, coalesce(sd.actions, 0) AS actions,
  coalesce(tr.plays_L60D, 0) AS plays_L60D, coalesce(tr.t20_plays_L60D, 0) AS t20_plays_L60D,
  coalesce(tr.recs_L60D, 0) AS recs_L60D, coalesce(tr.actions_L60D, 0) AS actions_L60D,
  coalesce(tr.brands_played_L60D, 0) AS brands_played_L60D,
  coalesce(tr.subcats_played_L60D, 0) AS subcats_played_L60D,
  coalesce(tr.platforms_L60D, 0) AS platforms_L60D,
  coalesce(tr.weeks_accessed_L60D, 0) AS weeks_accessed_L60D,
  coalesce(tr.unq_recs_L60D, 0) AS unq_recs_L60D,
  coalesce(tr.avg_hour_L60D, 12) AS avg_hour_L60D,
  coalesce(tr.plays_L7D, 0) AS plays_L7D, coalesce(tr.t20_plays_L7D, 0) AS t20_plays_L7D,
  coalesce(tr.recs_L7D, 0) AS recs_L7D, coalesce(tr.day_bounce_rate_L7D, 0) AS day_bounce_rate_L7D,
  coalesce(tr.brands_played_L7D, 0) AS brands_played_L7D, coalesce(tr.actions_L7D, 0) AS actions_L7D,
  coalesce(tr.days_accessed_L7D, 0) AS days_accessed_L7D,
""" + ",\n".join(f"  coalesce(tr_{k}, 0) AS {k}" for k in TRENDS)

FEATURES_CTE = f"""
{trailing_sql((7, 14, 60))},
trt AS (SELECT *, {', '.join(f'{v} AS tr_{k}' for k, v in TRENDS.items())} FROM tr),
feats AS (
  SELECT l.user_primaryid, l.day, l.max_access,
  {FEATURE_COLUMNS_SQL.replace('tr.', 'trt.').replace('tr_', 'trt.tr_')}
  FROM labels l
  LEFT JOIN trt ON trt.user_primaryid = l.user_primaryid AND trt.day = l.day
  LEFT JOIN sd ON sd.user_primaryid = l.user_primaryid AND sd.day = l.day)
"""

_FEATURE_LIST = """churn_status, user_type, days_last_access, month_access_date, days_first_access,
  first_brand_ranking_indicator, plays, t20_plays, actions, plays_L60D, t20_plays_L60D, recs_L60D,
  actions_L60D, brands_played_L60D, subcats_played_L60D, platforms_L60D, weeks_accessed_L60D,
  unq_recs_L60D, avg_hour_L60D, plays_L7D, t20_plays_L7D, recs_L7D, day_bounce_rate_L7D,
  brands_played_L7D, actions_L7D, days_accessed_L7D, plays_delta, t20_plays_delta, recs_delta,
  actions_delta, day_bounce_rate_delta, brands_played_delta, subcats_played_delta"""

_ALL_CTES = f"{CLEAN_EVENTS_CTE}, {COHORT_CTE}, {ACCESS_CTE}, {LABELS_CTE}, {SAME_DAY_CTE}, {FEATURES_CTE}"

USER_DAY_FEATURES = f"""
WITH {_ALL_CTES}
SELECT user_primaryid, day AS access_date, {_FEATURE_LIST} FROM feats
"""

BUILD_TRAINING_SET = f"""
WITH {_ALL_CTES}, {SAMPLE_DAYS_CTE}
SELECT CASE WHEN user_type = 'train' THEN NULL ELSE user_primaryid END AS user_primaryid,
       {_FEATURE_LIST}
FROM feats
WHERE (user_type = 'train' AND day IN (SELECT day FROM sampled))
   OR churn_status = 1
   OR (user_type = 'predict' AND day = max_access)
"""

BUILD_SCORING_ROWS = f"""
WITH {_ALL_CTES}
SELECT user_primaryid, {_FEATURE_LIST}, day AS access_date
FROM feats WHERE user_type = 'predict' AND day = max_access
"""


def backfill_sql(as_of_dates: list[str]) -> str:
    """The modelling table for each run date, tagged with it."""
    parts = []
    for d in as_of_dates:
        q = BUILD_TRAINING_SET.replace("DATE '2024-06-01'", f"DATE '{d}'")
        parts.append(f"SELECT DATE '{d}' AS as_of, * FROM ({q})")
    return "\nUNION ALL\n".join(parts)


BACKFILL_TRAINING_SETS = backfill_sql(
    ["2023-12-01", "2024-01-01", "2024-02-01", "2024-03-01", "2024-04-01", "2024-05-01", "2024-06-01"]
)
