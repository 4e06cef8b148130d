"""The preparation job: raw labelled and unlabelled tables to model-ready ones.

``prepare_dataset`` tags both raw tables, stacks them by name, derives
FamilySize, IsSolo and Title, imputes Age and Fare with means, fills Embarked,
drops identifying columns and splits the sides again. The means are pooled over
both tables by default; ``fit_on='train'`` takes
them from the labelled rows only, so unlabelled rows cannot leak into training.

The functions at the bottom take ``(spark, data_dir)`` and run one step of the
job on the tables stored in ``data_dir``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabflow.operators import prepare as P
from tabflow.session import new_run_folder, path_join
from tabflow.sources.csv import read_inferred_csv, write_csv
from tabflow.sources.tables import PASSENGERS_SCHEMA, UNLABELLED_SCHEMA, read_passengers, read_table

LABEL = "Survived"
IMPUTED = ("Age", "Fare")
CONSTANT_FILLS = {"Embarked": "S"}
SENTINELS = {"Cabin": "Unknown"}
DROPPED = ("Name", "Ticket", "Cabin")

PREPARED_COLUMNS = [
    "PassengerId", "dataset", "Survived", "Pclass", "Sex", "Age", "SibSp", "Parch",
    "Fare", "Embarked", "loaded_at", "FamilySize", "IsSolo", "Title",
]


@dataclass(frozen=True)
class PreparedTables:
    """Both prepared sides, how they were prepared, and where they were written (if they were)."""

    train: DataFrame
    test: DataFrame
    preparation: P.FittedPreparation
    train_path: str | None = None
    test_path: str | None = None

    def stacked(self) -> DataFrame:
        """Both sides again, tagged, in the prepared column order."""
        return P.union_by_name(P.tag_dataset(self.train, "train"), P.tag_dataset(self.test, "test")).select(
            *PREPARED_COLUMNS
        )


def prepare_stacked(
    labelled: DataFrame, unlabelled: DataFrame, fit_on: str = "pooled"
) -> tuple[DataFrame, P.FittedPreparation]:
    """The prepared rows of both tables, stacked and tagged, lazily, and the fitted preparation.

    Only the two means are computed eagerly (one aggregate over the fitting rows).
    """
    if fit_on not in ("pooled", "train"):
        raise ValueError("fit_on must be 'pooled' or 'train'")
    stacked = P.stack_tagged({"train": labelled, "test": unlabelled})
    fitting = stacked if fit_on == "pooled" else labelled
    preparation = P.fit_preparation(fitting, IMPUTED, CONSTANT_FILLS)
    out = preparation.transform(stacked)
    for column, sentinel in SENTINELS.items():
        out = P.fill_sentinel(out, column, sentinel)
    out = P.drop_columns(out, DROPPED)
    return out.select(*PREPARED_COLUMNS), preparation


def prepare_dataset(
    labelled: DataFrame,
    unlabelled: DataFrame,
    out_dir: str | None = None,
    fit_on: str = "pooled",
    fmt: str = "parquet",
) -> PreparedTables:
    """Prepare both sides; with ``out_dir``, write them (replacing earlier output) and read them back.

    Writing cuts the lineage, so training reads compact files instead of
    recomputing the cleaning plan for every fit. ``fmt`` is ``parquet`` or ``csv``.
    """
    stacked, preparation = prepare_stacked(labelled, unlabelled, fit_on)
    train = P.split_by_tag(stacked, "train")
    test = P.split_by_tag(stacked, "test", drop=[LABEL])
    if out_dir is None:
        return PreparedTables(train, test, preparation)
    train_path = path_join(out_dir, "train_processed")
    test_path = path_join(out_dir, "test_processed")
    written = []
    for frame, path in ((train, train_path), (test, test_path)):
        if fmt == "csv":
            write_csv(frame, path)
            written.append(declared(read_inferred_csv(labelled.sparkSession, path), frame.schema))
        else:
            frame.write.mode("overwrite").parquet(path)
            written.append(labelled.sparkSession.read.parquet(path))
    return PreparedTables(*written, preparation, train_path, test_path)


def declared(df: DataFrame, schema: T.StructType) -> DataFrame:
    """The columns of ``schema`` by name and in its types, which inferred ones may be narrower than.

    A missing column, or a value that its type can't hold, is an error.
    """
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def prepare_csv(spark: SparkSession, labelled_path: str, unlabelled_path: str, out_dir: str) -> PreparedTables:
    """Prepare raw extracts as they arrive: headered CSV tables without a declared schema, in any column order.

    Each side is written as a headered CSV folder, replacing earlier output.
    """
    labelled = declared(read_inferred_csv(spark, labelled_path), PASSENGERS_SCHEMA)
    unlabelled = declared(read_inferred_csv(spark, unlabelled_path), UNLABELLED_SCHEMA)
    return prepare_dataset(labelled, unlabelled, out_dir, fmt="csv")


def prepare_from_folder(spark: SparkSession, data_dir: str, out_dir: str, fit_on: str = "pooled") -> PreparedTables:
    """Read both raw passenger tables with their declared schemas and prepare them."""
    labelled, unlabelled = read_passengers(spark, data_dir)
    return prepare_dataset(labelled, unlabelled, out_dir=out_dir, fit_on=fit_on)


# ---------------------------------------------------------------------------
# Steps of the job over a folder of tables, each taking (spark, data_dir).
# ---------------------------------------------------------------------------


def tagged_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled table with ``dataset = 'train'`` on every row."""
    return P.tag_dataset(read_table(spark, data_dir, "passengers"), "train")


def stacked_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both raw tables stacked by column name; Survived is null on unlabelled rows."""
    labelled, unlabelled = read_passengers(spark, data_dir)
    return P.union_by_name(labelled, unlabelled)


def embarked_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passengers with a null Embarked replaced by the port code ``'S'``."""
    return P.fill_constant(read_table(spark, data_dir, "passengers"), CONSTANT_FILLS)


def cabin_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passengers with a null Cabin replaced by ``'Unknown'``."""
    return P.fill_sentinel(read_table(spark, data_dir, "passengers"), "Cabin", SENTINELS["Cabin"])


def identifying_columns_dropped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passengers without Name, Ticket and Cabin."""
    return P.drop_columns(read_table(spark, data_dir, "passengers"), DROPPED)


def unlabelled_side(spark: SparkSession, data_dir: str) -> DataFrame:
    """The test side of the tagged stack, without the tag and the label."""
    labelled, unlabelled = read_passengers(spark, data_dir)
    stacked = P.stack_tagged({"train": labelled, "test": unlabelled})
    return P.split_by_tag(stacked, "test", drop=[LABEL])


def family_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """PassengerId, SibSp, Parch and the derived FamilySize."""
    df = read_table(spark, data_dir, "passengers")
    return df.select("PassengerId", "SibSp", "Parch", P.family_size("SibSp", "Parch").alias("FamilySize"))


def solo_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """PassengerId, FamilySize and IsSolo."""
    df = read_table(spark, data_dir, "passengers")
    size = P.family_size("SibSp", "Parch")
    return df.select("PassengerId", size.alias("FamilySize"), P.solo_flag(size).alias("IsSolo"))


def titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """PassengerId, Name and the honorific extracted from it."""
    df = read_table(spark, data_dir, "passengers")
    return df.select("PassengerId", "Name", P.extract_title("Name").alias("Title"))


def pooled_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and count of Age and Fare over both raw tables."""
    means = P.column_means(stacked_passengers(spark, data_dir), IMPUTED)
    return means.select(
        F.col("mean_Age").alias("mean_age"),
        F.col("mean_Fare").alias("mean_fare"),
        F.col("n_Age").alias("n_age"),
        F.col("n_Fare").alias("n_fare"),
    )


def _imputed(spark: SparkSession, data_dir: str, fit_on: str) -> DataFrame:
    labelled, unlabelled = read_passengers(spark, data_dir)
    stacked = P.stack_tagged({"train": labelled, "test": unlabelled})
    fitting = stacked if fit_on == "pooled" else labelled
    filled = P.impute_mean(stacked, IMPUTED, fit_on=fitting)
    return filled.select("PassengerId", "dataset", "Age", "Fare")


def pooled_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age and Fare with null/NaN filled by means over both raw tables."""
    return _imputed(spark, data_dir, "pooled")


def train_only_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age and Fare on both sides filled by means of the labelled table alone."""
    return _imputed(spark, data_dir, "train")


def prepared_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole preparation job into a fresh run folder; both sides, tagged."""
    prepared = prepare_from_folder(spark, data_dir, new_run_folder(spark, "prepare"))
    return prepared.stacked()


def prepared_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliver both raw tables as CSV folders and prepare them from there into CSV folders; both sides, tagged."""
    folder = new_run_folder(spark, "prepare-csv")
    raw = [write_csv(read_table(spark, data_dir, name), path_join(folder, name)) for name in ("passengers", "passengers_new")]
    return prepare_csv(spark, *raw, folder).stacked().select(*PREPARED_COLUMNS)


def prepared_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of the prepared labelled side; an empty side is an error."""
    prepared = prepare_dataset(*read_passengers(spark, data_dir))
    return P.require_rows(prepared.train)


# ---------------------------------------------------------------------------
# Reference SQL for DuckDB over the same tables (views named after the tables).
# ---------------------------------------------------------------------------

STACKED_SQL = """
SELECT PassengerId, Survived, Pclass, Name, Sex, Age, SibSp, Parch, Ticket, Fare, Cabin, Embarked, loaded_at,
  'train' AS dataset FROM passengers
UNION ALL
SELECT PassengerId, CAST(NULL AS INTEGER), Pclass, Name, Sex, Age, SibSp, Parch, Ticket, Fare, Cabin, Embarked,
  loaded_at, 'test' FROM passengers_new
"""

TAGGED_PASSENGERS_SQL = "SELECT *, 'train' AS dataset FROM passengers"

STACKED_PASSENGERS_SQL = f"SELECT * EXCLUDE (dataset) FROM ({STACKED_SQL}) s"

EMBARKED_FILLED_SQL = "SELECT * REPLACE (coalesce(Embarked, 'S') AS Embarked) FROM passengers"

CABIN_FILLED_SQL = "SELECT * REPLACE (coalesce(Cabin, 'Unknown') AS Cabin) FROM passengers"

IDENTIFYING_DROPPED_SQL = "SELECT * EXCLUDE (Name, Ticket, Cabin) FROM passengers"

UNLABELLED_SIDE_SQL = f"SELECT * EXCLUDE (dataset, Survived) FROM ({STACKED_SQL}) s WHERE dataset = 'test'"

FAMILY_SIZES_SQL = "SELECT PassengerId, SibSp, Parch, SibSp + Parch + 1 AS FamilySize FROM passengers"

SOLO_FLAGS_SQL = """
SELECT PassengerId, SibSp + Parch + 1 AS FamilySize,
  CASE WHEN SibSp + Parch + 1 = 1 THEN 1 ELSE 0 END AS IsSolo FROM passengers
"""

TITLES_SQL = "SELECT PassengerId, Name, regexp_extract(Name, ' ([A-Za-z]+)[.]', 1) AS Title FROM passengers"

POOLED_MEANS_SQL = f"""
SELECT avg(Age) FILTER (WHERE NOT isnan(Age)) AS mean_age, avg(Fare) FILTER (WHERE NOT isnan(Fare)) AS mean_fare,
  count(Age) FILTER (WHERE NOT isnan(Age)) AS n_age, count(Fare) FILTER (WHERE NOT isnan(Fare)) AS n_fare
FROM ({STACKED_SQL}) s
"""

_FILL = """
SELECT PassengerId, dataset,
  CASE WHEN Age IS NULL OR isnan(Age) THEN m.mean_age ELSE Age END AS Age,
  CASE WHEN Fare IS NULL OR isnan(Fare) THEN m.mean_fare ELSE Fare END AS Fare
FROM ({stacked}) s, ({means}) m
"""

POOLED_IMPUTATION_SQL = _FILL.format(stacked=STACKED_SQL, means=POOLED_MEANS_SQL)

TRAIN_ONLY_IMPUTATION_SQL = _FILL.format(
    stacked=STACKED_SQL,
    means="""SELECT avg(Age) FILTER (WHERE NOT isnan(Age)) AS mean_age,
      avg(Fare) FILTER (WHERE NOT isnan(Fare)) AS mean_fare FROM passengers""",
)

PREPARED_SQL = f"""
SELECT PassengerId, dataset, Survived, Pclass, Sex,
  CASE WHEN Age IS NULL OR isnan(Age) THEN m.mean_age ELSE Age END AS Age, SibSp, Parch,
  CASE WHEN Fare IS NULL OR isnan(Fare) THEN m.mean_fare ELSE Fare END AS Fare,
  coalesce(nullif(Embarked, ''), 'S') AS Embarked, loaded_at,
  SibSp + Parch + 1 AS FamilySize, CASE WHEN SibSp + Parch + 1 = 1 THEN 1 ELSE 0 END AS IsSolo,
  regexp_extract(Name, ' ([A-Za-z]+)[.]', 1) AS Title
FROM ({STACKED_SQL}) s, ({POOLED_MEANS_SQL}) m
"""

PREPARED_ROW_COUNT_SQL = "SELECT count(*) AS n_rows FROM passengers"
