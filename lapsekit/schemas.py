"""Declared schemas of the input tables and the modelling table."""

from pyspark.sql import types as T

S, L, I, D = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType()

BEACON = T.StructType([
    T.StructField("user_primaryid", S),
    T.StructField("thing_id", S),
    T.StructField("datepartition", S),
    T.StructField("timestamp_initiated", S),
    T.StructField("action", S),
    T.StructField("custom_rule_id", S),
    T.StructField("custom_platform", S),
])

THING_METADATA = T.StructType([
    T.StructField("thing_id", S),
    T.StructField("thing_custom_brand_id", T.ArrayType(S)),
    T.StructField("thing_custom_subcategory_id", T.ArrayType(S)),
])

USER_FIRSTS = T.StructType([
    T.StructField("user_primaryid", S),
    T.StructField("timestamp_first_login", S),
    T.StructField("first_brand_played", S),
])

USER_SUB_STATS = T.StructType([
    T.StructField("user_primaryid", S),
    T.StructField("timestamp_last_login", S),
])

_LONG_FEATURES = {
    "days_last_access", "month_access_date", "days_first_access", "plays", "actions",
    "plays_L60D", "recs_L60D", "actions_L60D", "brands_played_L60D",
    "subcats_played_L60D", "platforms_L60D", "weeks_accessed_L60D", "unq_recs_L60D",
    "plays_L7D", "recs_L7D", "brands_played_L7D", "actions_L7D", "days_accessed_L7D",
}


def _feature_type(name: str) -> T.DataType:
    if name == "first_brand_ranking_indicator":
        return I
    return L if name in _LONG_FEATURES else D


def model_table_schema() -> T.StructType:
    from lapsekit.config import FEATURES

    fields = [
        T.StructField("user_primaryid", S),
        T.StructField("churn_status", I),
        T.StructField("user_type", S),
    ]
    fields += [T.StructField(c, _feature_type(c)) for c in FEATURES]
    return T.StructType(fields)


MODEL_TABLE = model_table_schema()
