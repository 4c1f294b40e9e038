"""Predict post-dial delay by vendor trunk and destination.

Vendor and destination effects are multiplicative, so log delay is modelled as a sum of effects,
each fitted to the residuals of the previous ones. Working in log space also predicts the typical
delay rather than an arithmetic mean inflated by outliers.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, exp, expr, lit

from trunkline.models.features import with_route_features
from trunkline.operators.joins import broadcast_if_small
from trunkline.workspace import new_job_folder, materialize, materialize_to_parquet

# Pseudo-counts: each effect is shrunk as if its category had this many extra calls with zero residual.
_PRIOR_CALLS = {"vend_id": 1, "country": 1, "region": 5, "vendor_region": 20}


def filter_calls_with_delay(facts: DataFrame) -> DataFrame:
    """Filter to final call records with a known egress post-dial delay."""
    return facts.filter("early_event = 0 AND e_pdd > 0")


def train_delay_model(facts: DataFrame, geography: DataFrame) -> DataFrame:
    """Fit the model in one pass over the facts and return a table of effects per vendor trunk and region."""
    route_stats = materialize(
        with_route_features(filter_calls_with_delay(facts), geography)
        .groupBy(*_PRIOR_CALLS)
        .agg(expr("count(*) AS calls"), expr("avg(ln(e_pdd)) AS unexplained"))
    )
    global_mean = route_stats.selectExpr(
        "sum(calls * unexplained) / sum(calls)"
    ).scalar()
    model = route_stats.withColumn("network", global_mean).withColumn(
        "unexplained", expr("unexplained - network")
    )
    for category, prior_calls in _PRIOR_CALLS.items():
        window = Window.partitionBy(category)
        effect = expr("sum(calls * unexplained)").over(window) / (
            F.sum("calls").over(window) + prior_calls
        )
        model = model.withColumn(f"{category}_effect", effect)
        model = model.withColumn(
            "unexplained", expr(f"unexplained - {category}_effect")
        )
    # Writing to Parquet gives accurate size statistics, which scoring uses to choose a broadcast join.
    return materialize_to_parquet(
        model.drop("unexplained"), new_job_folder(facts.sparkSession, "delay-model")
    )


def predict_delays(
    model: DataFrame, facts: DataFrame, geography: DataFrame
) -> DataFrame:
    """Return ``id``, ``e_pdd`` and ``predicted_ms`` for calls with a known delay; unseen categories have no effect."""
    calls = with_route_features(filter_calls_with_delay(facts), geography)
    log_delay = lit(model.agg(F.max("network")).first()[0])
    for category in _PRIOR_CALLS:
        effect_col = f"{category}_effect"
        effects = model.groupBy(category).agg(F.max(effect_col).alias(effect_col))
        calls = calls.join(broadcast_if_small(effects), category, "left")
        log_delay += coalesce(effect_col, lit(0.0))
    return calls.select(
        "id", "e_pdd", coalesce(exp(log_delay), lit(0.0)).alias("predicted_ms")
    )
