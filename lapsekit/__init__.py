"""lapsekit: retention analytics on Spark.

Turns a media service's event log, item catalogue and login tables into
per-user, per-day behavioural features with a lapse label, then rebalances,
normalises, trains a boosted-tree classifier and scores users by their risk
of staying away. Every step is a DataFrame operator or a ``pyspark.ml`` stage.
"""

from lapsekit.config import Settings

__all__ = ["Settings"]
