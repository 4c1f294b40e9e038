"""Logistic regression model for the probability that a call attempt is answered."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, least, lit

from trunkline.models.features import build_feature_hasher, with_route_features
from trunkline.workspace import materialize

_CATEGORIES = ("cust_id", "vend_id", "region", "vendor_region", "depth", "day_part")

# Prior standard deviation of a category's effect on the log odds; sets the L2 regularisation strength.
_PRIOR_SPREAD = 0.4
_MARGIN = 1e-6


def train_answer_model(
    facts: DataFrame, geography: DataFrame, max_iter: int = 25
) -> PipelineModel:
    """Train on weighted rows of identical attempts, so that the facts are scanned only once.

    Two pseudo-observations, one answered and one failed, keep the model well defined when the
    training data is empty or has only one class.
    """
    observed = (
        with_route_features(facts, geography)
        .groupBy(*_CATEGORIES, expr("double(connected = 1) AS label"))
        .agg(expr("count(*) AS weight"))
    )
    prior = facts.sparkSession.range(2, numPartitions=1).selectExpr(
        "double(id) AS label", "1L AS weight"
    )
    training_data = materialize(observed.unionByName(prior, allowMissingColumns=True))
    total_weight = training_data.agg(F.sum("weight")).first()[0]
    regression = LogisticRegression(
        weightCol="weight",
        regParam=1 / (_PRIOR_SPREAD**2 * total_weight),
        standardization=False,
        maxIter=max_iter,
    )
    return Pipeline(stages=[build_feature_hasher(_CATEGORIES), regression]).fit(
        training_data
    )


def predict_answer_probabilities(
    model: PipelineModel, facts: DataFrame, geography: DataFrame
) -> DataFrame:
    """Return each attempt's ``id``, actual ``answered`` outcome and predicted ``probability``."""
    probability = vector_to_array(col("probability"))[1]
    return model.transform(with_route_features(facts, geography)).select(
        "id",
        expr("connected = 1 AS answered"),
        least(greatest(probability, lit(_MARGIN)), lit(1 - _MARGIN)).alias(
            "probability"
        ),
    )
