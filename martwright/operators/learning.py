"""Model fitting shared by the jobs that train on the marts.

MLlib fits the coefficients of a few numeric features. IDs and other categorical features get one
effect per level, stored in a table and backfitted with grouped sums, so cardinality is unlimited.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martwright.filesystem import PathLike, join_path, escape_glob
from martwright.operators.joins import balanced_join
from martwright.operators.ranking import with_row_number
from martwright.operators.skew import join_facts
from martwright.scratch import checkpoint, materialize

SEED = 7


@dataclass(frozen=True)
class AdditiveModel:
    """A model that sums an intercept, linear terms for numeric features, and categorical effects.

    ``effects`` maps each categorical column to a table of ``level`` and ``effect``. Null is a
    separate level, unseen levels have no effect, and null numeric features are treated as 0.
    """

    intercept: float
    slopes: Sequence[float] = ()
    effects: Mapping[str, DataFrame] = field(default_factory=dict)

    def score(self, df: DataFrame, numeric_cols: Sequence[Column] = ()) -> DataFrame:
        """Add the ``score``, and each categorical contribution as ``_<category>_effect``."""
        level_cols = {f"_{name}_level": _category_level(name) for name in self.effects}
        effect_tables = {
            f"_{name}_level": [effects_df.toDF(f"_{name}_level", f"_{name}_effect")]
            for name, effects_df in self.effects.items()
        }
        terms = [
            slope * _zero_if_null(col)
            for slope, col in zip(self.slopes, numeric_cols, strict=True)
        ]
        terms += [_zero_if_null(F.col(f"_{name}_effect")) for name in self.effects]
        joined_df = join_facts(
            df.withColumns(level_cols), effect_tables, keep_unmatched=True
        )
        return joined_df.withColumn("score", sum(terms, F.lit(self.intercept))).drop(
            *level_cols
        )

    def with_effects(
        self,
        df: DataFrame,
        numeric_cols: Sequence[Column],
        categorical_cols: Sequence[str],
        update_expr: Column,
        n_iterations: int = 2,
    ) -> AdditiveModel:
        """Backfit an effect for every level, one categorical column at a time.

        ``update_expr`` aggregates a level's scored rows into the increment to its effect.
        """
        model = self
        for name in [*categorical_cols] * n_iterations:
            current_effect = (
                F.max(f"_{name}_effect") if name in model.effects else F.lit(0.0)
            )
            by_level = model.score(df, numeric_cols).groupBy(
                _category_level(name).alias("level")
            )
            effects_df = materialize(
                by_level.agg((current_effect + update_expr).alias("effect"))
            )
            model = replace(model, effects={**model.effects, name: effects_df})
        return model

    def save(self, spark: SparkSession, path: PathLike) -> None:
        """Write the model as Parquet under ``path``. An existing model is never overwritten."""
        for name, effects_df in self.effects.items():
            effects_df.write.parquet(join_path(path, "effects", name))
        spark.range(0, 1, 1, 1).select(
            F.lit([self.intercept, *self.slopes]).alias("weights"),
            F.lit(list(self.effects)).cast("array<string>").alias("categories"),
        ).write.parquet(join_path(path, "terms"))

    @classmethod
    def load(cls, spark: SparkSession, path: PathLike) -> AdditiveModel:
        """Load the model saved under ``path``."""
        weights, categorical_cols = spark.read.parquet(
            escape_glob(join_path(path, "terms"))
        ).first()
        effects = {
            name: spark.read.parquet(escape_glob(join_path(path, "effects", name)))
            for name in categorical_cols
        }
        return cls(weights[0], weights[1:], effects)


def _category_level(categorical_col: str) -> Column:
    return F.coalesce(
        F.concat(F.lit("="), F.col(categorical_col).cast("string")), F.lit("null")
    )


def _zero_if_null(number: Column) -> Column:
    return F.coalesce(number.cast("double"), F.lit(0.0))


def _with_features(df: DataFrame, numeric_cols: Sequence[Column]) -> DataFrame:
    return df.withColumn(
        "features", array_to_vector(F.array(*map(_zero_if_null, numeric_cols)))
    )


def sigmoid(score: Column | str = "score") -> Column:
    """Convert a logistic model's score (log-odds) to a probability."""
    return 1 / (1 + F.exp(F.negative(score)))


def fit_logistic(df: DataFrame, numeric_cols: Sequence[Column]) -> AdditiveModel:
    """Fit a logistic regression to rows with a ``label`` of 0 or 1 and a ``weight``."""
    regression = LogisticRegression(
        family="binomial", weightCol="weight", regParam=1e-3, maxIter=30, tol=1e-4
    )
    fitted = regression.fit(_with_features(df, numeric_cols))
    return AdditiveModel(fitted.intercept, fitted.coefficients.toArray().tolist())


def robust_weight() -> Column:
    """Divide ``weight`` by the absolute residual (at least 1) to bound outlier influence."""
    return F.col("weight") / F.greatest(
        F.abs(F.col("label") - F.col("score")), F.lit(1.0)
    )


def fit_robust_line(
    df: DataFrame, numeric_cols: Sequence[Column], n_iterations: int = 3
) -> AdditiveModel:
    """Fit a linear model by iteratively reweighted least squares, robust to outlier labels.

    ``df`` needs ``label`` and ``weight`` columns. The first iteration uses the residuals of
    predicting 0.
    """
    regression = LinearRegression(
        weightCol="damped", solver="normal", regParam=1e-3, standardization=False
    )
    model = AdditiveModel(0.0, [0.0] * len(numeric_cols))
    for _ in range(n_iterations):
        reweighted_df = model.score(df, numeric_cols).withColumn(
            "damped", robust_weight()
        )
        fitted = regression.fit(_with_features(reweighted_df, numeric_cols))
        model = AdditiveModel(fitted.intercept, fitted.coefficients.toArray().tolist())
    return model


def with_clusters(points_df: DataFrame, key: str, k: int) -> DataFrame:
    """Replace each point's ``numbers`` array with its zero-based k-means ``cluster``."""
    vectors_df = points_df.withColumn("features", array_to_vector("numbers")).drop(
        "numbers"
    )
    return _fit_predict_k_means(vectors_df, key, k)


def cluster_points(
    coordinates_df: DataFrame, key: str, feature_col: str, value_col: str, k: int
) -> DataFrame:
    """Assign each ``key`` a k-means ``cluster``, given one row per point and non-zero feature.

    Points are sparse vectors over all observed features; only the k centroids are dense.
    """
    feature_index_df = materialize(
        with_row_number(
            coordinates_df.select(feature_col).distinct(), [feature_col], "_axis"
        )
    )
    entry = F.struct(
        (F.col("_axis") - 1).alias("indices"), F.col(value_col).alias("values")
    )
    by_point = balanced_join(coordinates_df, feature_index_df, feature_col).groupBy(key)
    entries_df = by_point.agg(F.sort_array(F.collect_list(entry)).alias("entries"))
    features = _sparse_vector(feature_index_df.count(), F.col("entries"))
    return _fit_predict_k_means(
        entries_df.select(key, features.alias("features")), key, k
    )


def _fit_predict_k_means(vectors_df: DataFrame, key: str, k: int) -> DataFrame:
    # Initialization samples by row order, so a fixed order makes the clusters reproducible.
    vectors_df = checkpoint(vectors_df.repartition(key).sortWithinPartitions(key))
    if k == 1 or vectors_df.isEmpty():
        return vectors_df.withColumn("cluster", F.lit(0)).drop("features")
    # The block solver fails when there are fewer distinct points than clusters.
    k_means = KMeans(
        k=k, seed=SEED, maxIter=15, tol=0.01, solver="row", predictionCol="cluster"
    )
    return k_means.fit(vectors_df).transform(vectors_df).drop("features")


def _sparse_vector(size: int, entries: Column) -> Column:
    """Build a sparse vector through a JSON round trip, as Spark has no function to create one."""
    vector_struct = F.struct(
        F.lit(0).alias("type"),
        F.lit(size).alias("size"),
        *(entries[name].alias(name) for name in ("indices", "values")),
    )
    schema = StructType().add("vector", VectorUDT())
    return F.from_json(F.to_json(F.struct(vector_struct.alias("vector"))), schema)[
        "vector"
    ]
