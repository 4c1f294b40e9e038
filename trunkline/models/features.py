"""Features for the route models, limited to information available before a call attempt."""

from collections.abc import Sequence

from pyspark.ml.feature import FeatureHasher
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, hour, least, lit

from trunkline.functions.times import (
    HOUR,
    LOCAL_ZONE,
    epoch_micros,
    from_epoch_micros,
    local_time,
)
from trunkline.operators.joins import with_attributes

HELD_OUT_HOURS = 72

_NUM_HASH_FEATURES = 2**15
_MAX_ROUTE_DEPTH = 4
_HOURS_PER_DAY_PART = 4


def split_by_time(
    facts: DataFrame, held_out_hours: int = HELD_OUT_HOURS
) -> tuple[DataFrame, DataFrame]:
    """Split the facts into training and test sets, holding out the last ``held_out_hours`` for testing."""
    max_ts_micros = facts.agg(epoch_micros(F.max("call_ts"))).first()[0] or 0
    is_held_out = col("call_ts") > from_epoch_micros(
        lit(max_ts_micros - held_out_hours * HOUR)
    )
    return facts.filter(~is_held_out), facts.filter(is_held_out)


def with_route_features(
    facts: DataFrame, geography: DataFrame, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Add the categorical features ``country``, ``region``, ``vendor_region``, ``depth`` and ``day_part``."""
    enriched = with_attributes(facts, geography, "geo_id", "country_name", "state_name")
    return enriched.withColumns(
        {
            "country": expr("coalesce(country_name, '')"),
            "region": expr("concat_ws('/', country_name, state_name)"),
            "vendor_region": expr("concat_ws('/', vend_id, country_name, state_name)"),
            "depth": least("route", lit(_MAX_ROUTE_DEPTH)),
            "day_part": floor(hour(local_time("call_ts", zone)) / _HOURS_PER_DAY_PART),
        }
    )


def build_feature_hasher(categorical_cols: Sequence[str]) -> FeatureHasher:
    """Build a hashing one-hot encoder, which needs no pass over the data and handles unseen IDs."""
    cols = list(categorical_cols)
    return FeatureHasher(
        inputCols=cols,
        categoricalCols=cols,
        outputCol="features",
        numFeatures=_NUM_HASH_FEATURES,
    )
