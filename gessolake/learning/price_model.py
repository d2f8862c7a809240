"""Predict regular prices for offers that are missing one."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, exp, lit, log

from gessolake.functions.columns import coalesce_zero
from gessolake.learning.splits import is_train, split
from gessolake.operators.skew import lookup_join
from gessolake.sources.catalogue import Catalogue, Dataset
from gessolake.sources.schemas import OFFER_KEY
from gessolake.workspace import materialise

# Regularisation strength per factor, in fitting order. Each effect is shrunk towards zero as if it
# had this many additional offers at the expected price.
SHRINKAGE = {"size_id": 1.0, "style": 10.0, "artist_id": 5.0}

# Round effects so that floating-point summation order across tasks doesn't affect predictions.
ROUNDING_DIGITS = 6


def predict_regular_price(
    spark: SparkSession, dataset: Dataset, *, passes: int = 1
) -> DataFrame:
    """Predict every clean offer's regular price as a product of size, style and artist factors.

    The factors are fitted to log prices by backfitting: each in turn is set to the mean residual
    given the others. Additional ``passes`` help when artists and sizes are correlated. Sale prices
    and prices in the ``test`` split are never used for training.
    """
    catalogue = Catalogue.open(spark, dataset)
    works = catalogue.clean("artwork").select("work_id", "style", "artist_id")
    offers = catalogue.clean("product_size").select(*OFFER_KEY, "regular_price")
    offers = offers.dropna(subset=OFFER_KEY).withColumn(
        "split", split(col("regular_price") > 0)
    )
    offers = materialise(
        lookup_join(
            offers, works, "work_id", "left", profile=catalogue.raw("product_size")
        )
    )
    train = offers.filter(is_train())
    log_price = log("regular_price")
    intercept = lit(
        train.agg(F.round(avg(log_price), ROUNDING_DIGITS)).first()[0]
    ).cast("double")

    def with_estimate(df: DataFrame, effects: dict[str, DataFrame]) -> DataFrame:
        for factor, effect in effects.items():
            df = lookup_join(df, effect, factor, "left", profile=offers)
        return df.withColumn(
            "estimate", sum((coalesce_zero(f"{f}_effect") for f in effects), intercept)
        )

    effects: dict[str, DataFrame] = {}
    for factor in list(SHRINKAGE) * passes:
        effects.pop(factor, None)
        shrunk_residual = F.sum(log_price - col("estimate")) / (
            count("*") + SHRINKAGE[factor]
        )
        effect = F.round(shrunk_residual, ROUNDING_DIGITS).alias(f"{factor}_effect")
        fitted = with_estimate(train, effects).groupBy(factor).agg(effect)
        effects[factor] = materialise(fitted)
    return with_estimate(offers, effects).select(
        *OFFER_KEY, "split", "regular_price", exp("estimate").alias("predicted_price")
    )
