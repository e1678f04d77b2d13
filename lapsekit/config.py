"""Run parameters and the feature lists of the modelling table."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

AS_OF = dt.date(2024, 6, 1)


@dataclass(frozen=True)
class Settings:
    """Parameters of the feature job.

    ``as_of`` is the run date: only partitions strictly before it are read.
    ``top_n`` / ``first_top_n`` are the dense-rank cut-offs that make a brand
    "popular" for a day and a first brand "popular" for a sign-up day; they
    depend on the catalogue size (20 and 10 for a full catalogue). ``windows``
    are the look-back lengths of the trailing measures, ascending; the modelling table always uses 7, 14 and 60 days.
    """

    as_of: dt.date = AS_OF
    history_months: int = 16
    horizon_days: int = 60
    min_idle_days: int = 7
    windows: tuple[int, ...] = (7, 14, 60)
    play_action: str = "play"
    top_n: int = 20
    first_top_n: int = 10
    n_days: int = 200
    default_hour: float = 12.0
    trend_centre: float = 0.5

    def with_as_of(self, as_of: dt.date) -> "Settings":
        return replace(self, as_of=as_of)


# Cut-offs for catalogues of a few dozen brands, where 20 and 10 would flag
# every brand and make the popularity features constant.
SMALL_CATALOGUE = Settings(top_n=3, first_top_n=1)


# Columns of the modelling table, in output order.
ID_COLUMNS = ["user_primaryid", "churn_status", "user_type"]

# The 31 model features, in the order of the modelling table.
FEATURES = [
    "days_last_access", "month_access_date", "days_first_access",
    "first_brand_ranking_indicator", "plays", "t20_plays", "actions",
    "plays_L60D", "t20_plays_L60D", "recs_L60D", "actions_L60D",
    "brands_played_L60D", "subcats_played_L60D", "platforms_L60D",
    "weeks_accessed_L60D", "unq_recs_L60D", "avg_hour_L60D", "plays_L7D",
    "t20_plays_L7D", "recs_L7D", "day_bounce_rate_L7D", "brands_played_L7D",
    "actions_L7D", "days_accessed_L7D", "plays_delta", "t20_plays_delta",
    "recs_delta", "actions_delta", "day_bounce_rate_delta",
    "brands_played_delta", "subcats_played_delta",
]

BINARY_FEATURES = ["first_brand_ranking_indicator"]
CONTINUOUS_FEATURES = [c for c in FEATURES if c not in BINARY_FEATURES]

MODEL_TABLE_COLUMNS = ID_COLUMNS + FEATURES

LABEL = "churn_status"


@dataclass(frozen=True)
class ModelSettings:
    """Parameters of the training job."""

    seed: int = 0
    test_size: float = 0.2
    smote_k: int = 5
    enn_k: int = 3
    normality_rows: int = 5000
    alpha: float = 0.05
    n_quantiles: int = 100
    max_depth: int = 5
    max_iter: int = 100
    step_size: float = 0.3
    max_bins: int = 64
    run_date: dt.date = AS_OF
