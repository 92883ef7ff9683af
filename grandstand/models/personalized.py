"""A generalized linear model over categorical view features, with a per-fan bias."""

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    coalesce,
    col,
    concat_ws,
    desc,
    exp,
    explode,
    get,
    lit,
    posexplode,
    size,
)

from grandstand.models.fitting import fit_regression
from grandstand.operators.joins import lookup_join
from grandstand.sources import files
from grandstand.sources.workspace import materialize, save

# Only the most frequent features are fitted jointly; the cost is quadratic in this limit.
_MAX_JOINT_FEATURES = 512
_RIDGE_PENALTY = 1e-3


def traits(**values: Column) -> Column:
    """Build the ``traits`` array of ``name=value`` features, treating null as its own category."""
    pairs = (
        concat_ws("=", lit(name), value.cast("string"))
        for name, value in values.items()
    )
    return array(*pairs).alias("traits")


@dataclass(frozen=True)
class PersonalizedModel:
    """A model that scores rows by ``fan_id`` and the categorical features in ``traits``.

    Every feature and fan seen in training contributes. The most frequent features have coefficients
    in the ``shared`` regression. Rare-feature ``effects`` and per-fan biases (``leanings``) are
    stored as tables, so their cardinality is unbounded. Unseen fans and features contribute zero.
    """

    shared: PipelineModel
    effects: DataFrame
    leanings: DataFrame

    @classmethod
    def fit(
        cls, train_df: DataFrame, family: str, prior: float, shrinkage: float, path: str
    ) -> "PersonalizedModel":
        """Fit the model to the ``label`` column and save it to the new directory ``path``.

        ``family`` is ``gaussian`` or ``binomial``. ``prior`` is the prediction when there is no
        training data. ``shrinkage`` is the regularization strength: an effect or bias is halved
        when its summed Hessian equals this value.
        """
        sums = [F.sum("label").alias("label"), F.sum("weight").alias("weight")]
        weighted = train_df.select(
            "fan_id", "traits", "label", lit(1.0).alias("weight")
        )
        per_fan = materialize(weighted.groupBy("fan_id", "traits").agg(*sums))
        # Aggregate examples with identical features into one weighted row to keep iterations cheap.
        prior_df = train_df.sparkSession.range(0, 1, 1, 1).select(
            traits(prior=lit(True)), lit(prior).alias("label"), lit(1.0).alias("weight")
        )
        grouped = materialize(
            per_fan.drop("fan_id").unionByName(prior_df).groupBy("traits").agg(*sums)
        )
        shared = _fit_shared(grouped, family)
        shared.save(files.join(path, "shared"))

        # Estimate effects and biases with a single Newton step from the current prediction.
        linear, weight = col("linear"), col("weight")
        mean = 1 / (1 + exp(-linear)) if family == "binomial" else linear
        hessian = weight * mean * (1 - mean) if family == "binomial" else weight
        residual_sum = F.sum(col("label") - weight * mean)

        vocabulary = lit(shared.stages[0].vocabulary)
        scored = shared.transform(grouped).withColumn(
            "rare", array_except("traits", vocabulary)
        )
        exploded = scored.select("*", posexplode("traits").alias("slot", "trait"))
        rare = exploded.filter(array_contains("rare", col("trait"))).groupBy(
            "slot", "trait"
        )
        # Split the step among co-occurring rare features.
        effect = residual_sum / (F.sum(hessian * size("rare")) + shrinkage)
        effects = save(rare.agg(effect.alias("effect")), files.join(path, "effects"))

        fans = _with_linear_predictor(
            per_fan.dropna(subset="fan_id"), shared, effects
        ).groupBy("fan_id")
        fan_biases = fans.agg(
            (residual_sum / (F.sum(hessian) + shrinkage)).alias("leaning")
        )
        return cls(shared, effects, save(fan_biases, files.join(path, "leanings")))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PersonalizedModel":
        """Load a model saved by ``fit``."""
        table_paths = (
            files.escape_glob(files.join(path, name))
            for name in ("effects", "leanings")
        )
        return cls(
            PipelineModel.load(files.join(path, "shared")),
            *map(spark.read.parquet, table_paths)
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``score``: the expected label, or its log-odds for a binomial model."""
        scored = lookup_join(
            _with_linear_predictor(df, self.shared, self.effects),
            self.leanings,
            ["fan_id"],
        )
        score = col("linear") + coalesce("leaning", lit(0.0))
        return scored.select(*df.columns, score.alias("score"))


def _fit_shared(train_df: DataFrame, family: str) -> PipelineModel:
    by_feature = train_df.select(explode("traits").alias("trait"), "weight").groupBy(
        "trait"
    )
    ranked = by_feature.agg(F.sum("weight").alias("weight")).orderBy(
        desc("weight"), "trait"
    )
    vocabulary = [row.trait for row in ranked.take(_MAX_JOINT_FEATURES)]
    vectorizer = CountVectorizerModel.from_vocabulary(
        vocabulary, "traits", "features", binary=True
    )
    regression = fit_regression(
        vectorizer.transform(
            train_df.withColumn("label", col("label") / col("weight"))
        ),
        family=family,
        weightCol="weight",
        regParam=_RIDGE_PENALTY,
        tol=1e-2,
        predictionCol="mean",
        linkPredictionCol="linear",
    )
    return PipelineModel([vectorizer, regression])


def _with_linear_predictor(
    df: DataFrame, shared: PipelineModel, effects: DataFrame
) -> DataFrame:
    """Add ``linear``: the shared model's linear predictor plus any rare-feature effects."""
    scored = shared.transform(df)
    for (slot,) in sorted(effects.select("slot").distinct().collect()):
        keyed = scored.withColumn("trait", get("traits", slot))
        joined = lookup_join(
            keyed, effects.filter(col("slot") == slot).drop("slot"), ["trait"]
        )
        linear = col("linear") + coalesce("effect", lit(0.0))
        scored = joined.withColumn("linear", linear).drop("trait", "effect")
    return scored
