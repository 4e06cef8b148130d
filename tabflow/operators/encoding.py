"""Feature encoding: category vocabularies, one-hot blocks and the assembled vector.

The encoders are Spark ML stages, so they are fitted together with the forest
(vocabularies come from the fitting rows only), saved with the model, and run
unchanged on batch and streaming inputs. Empty strings are turned into nulls by
a ``SQLTransformer`` stage first, because an empty category name cannot be
encoded; null and unseen categories share the extra "unknown" index, whose
one-hot block is all zeros.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabflow.functions.columns import empty_to_null


@dataclass(frozen=True)
class FeatureSpec:
    """Column roles of a tabular binary classification problem."""

    label: str = "Survived"
    numeric: tuple[str, ...] = ("Age", "Fare", "Pclass", "FamilySize", "IsSolo")
    categorical: tuple[str, ...] = ("Sex", "Embarked", "Title")
    key: str = "PassengerId"

    def key_col(self, c: str) -> str:
        return f"{c}__key"

    def index_col(self, c: str) -> str:
        return f"{c}__idx"

    def vector_col(self, c: str) -> str:
        return f"{c}__vec"


PASSENGER_FEATURES = FeatureSpec()


def encoder_stages(spec: FeatureSpec = PASSENGER_FEATURES, features_col: str = "features") -> list:
    """Stages that turn prepared rows into a feature vector: blank-to-null, index, one-hot, assemble."""
    blanks = ", ".join(f"nullif(`{c}`, '') AS `{spec.key_col(c)}`" for c in spec.categorical)
    cats = list(spec.categorical)
    return [
        SQLTransformer(statement=f"SELECT *, {blanks} FROM __THIS__"),
        StringIndexer(
            inputCols=[spec.key_col(c) for c in cats],
            outputCols=[spec.index_col(c) for c in cats],
            handleInvalid="keep",
            stringOrderType="frequencyDesc",
        ),
        OneHotEncoder(
            inputCols=[spec.index_col(c) for c in cats],
            outputCols=[spec.vector_col(c) for c in cats],
            dropLast=True,
        ),
        VectorAssembler(
            inputCols=[*spec.numeric, *[spec.vector_col(c) for c in cats]],
            outputCol=features_col,
            handleInvalid="error",
        ),
    ]


def fit_encoders(df: DataFrame, spec: FeatureSpec = PASSENGER_FEATURES) -> PipelineModel:
    """Fit the encoding stages alone on ``df``."""
    return Pipeline(stages=encoder_stages(spec)).fit(df)


def vocabularies(model: PipelineModel) -> list[list[str]]:
    """Category labels per categorical column, in index order, from a fitted pipeline."""
    for stage in model.stages:
        if hasattr(stage, "labelsArray"):
            return [list(labels) for labels in stage.labelsArray]
    raise ValueError("the pipeline has no fitted StringIndexer")


def feature_names(model: PipelineModel, spec: FeatureSpec = PASSENGER_FEATURES) -> list[str]:
    """Name of every slot of the assembled vector: numeric columns, then ``column=value`` per category."""
    names = list(spec.numeric)
    for c, labels in zip(spec.categorical, vocabularies(model)):
        names += [f"{c}={v}" for v in labels]
    return names


def vocabulary_table(df: DataFrame, spec: FeatureSpec = PASSENGER_FEATURES) -> DataFrame:
    """The category numbering an indexer fitted on ``df`` uses: ``column, category, idx, n_rows``.

    Non-null categories are numbered 0..k-1 by descending row count, ties in
    ascending code-point order; ``''`` counts as null. One more row per column
    has category null, idx k and the number of null rows. Counting is one
    aggregate over an unpivot; the numbering window only sees distinct
    categories.
    """
    cells = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column"), empty_to_null(c).alias("category")) for c in spec.categorical])
    ).alias("cell")
    counts = df.select(cells).select("cell.column", "cell.category").groupBy("column", "category").agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    known = counts.where(F.col("category").isNotNull())
    order = Window.partitionBy("column").orderBy(F.col("n_rows").desc(), F.col("category").asc())
    ranked = known.select("column", "category", (F.row_number().over(order) - 1).cast("int").alias("idx"), "n_rows")
    # Every column owns an unknown slot at index k, even without null rows.
    slots = df.sparkSession.createDataFrame([(c,) for c in spec.categorical], "column string")
    k = known.groupBy("column").agg(F.count(F.lit(1)).cast("int").alias("k"))
    nulls = counts.where(F.col("category").isNull()).select("column", F.col("n_rows").alias("n_null"))
    unknown = (
        F.broadcast(slots)
        .join(k, "column", "left")
        .join(nulls, "column", "left")
        .select(
            "column",
            F.lit(None).cast("string").alias("category"),
            F.coalesce(F.col("k"), F.lit(0)).alias("idx"),
            F.coalesce(F.col("n_null"), F.lit(0)).cast("bigint").alias("n_rows"),
        )
    )
    return ranked.unionByName(unknown)


def encoded_columns(model: PipelineModel, df: DataFrame, spec: FeatureSpec = PASSENGER_FEATURES) -> DataFrame:
    """``<c>_idx`` (int) and ``<c>_vec`` (array<double>) per categorical column, lower-cased names."""
    out = model.transform(df)
    cols = [F.col(spec.key)]
    for c in spec.categorical:
        cols += [
            F.col(spec.index_col(c)).cast("int").alias(f"{c.lower()}_idx"),
            vector_to_array(F.col(spec.vector_col(c))).alias(f"{c.lower()}_vec"),
        ]
    return out.select(*cols)


def assembled_features(model: PipelineModel, df: DataFrame, spec: FeatureSpec = PASSENGER_FEATURES) -> DataFrame:
    """The key and the assembled feature vector as ``array<double>``."""
    return model.transform(df).select(spec.key, vector_to_array(F.col("features")).alias("features"))
