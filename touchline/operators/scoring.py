"""Lead scoring: a logistic model on point-in-time features and conversion labels.

Training rows are (person, as-of date) feature rows labelled by whether the
person reached the stage within the horizon; the label window starts after
the as-of date, so no feature sees its label.  Rows whose horizon runs past
the newest transition are held out of training, since their label is not
known yet.  Scoring applies the model to each current person's latest
feature row.  Training is Spark MLlib's distributed logistic regression.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.operators.history import as_of
from touchline.sources.sinks import materialize

FEATURE_COLUMNS = [
    "days_since_first_touch",
    "days_since_last_touch",
    "touchpoint_count_7d",
    "touchpoint_count_30d",
    "touchpoint_count_all",
    "distinct_channel_count_30d",
    "page_view_count_7d",
    "page_view_count_30d",
    "form_submit_count_all",
    "content_download_count_all",
    "has_demo_request",
    "session_count_30d",
    "avg_days_between_touchpoints",
]


def _vectorisable(df: DataFrame) -> DataFrame:
    return df.select(
        "person_id",
        "as_of_date",
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in FEATURE_COLUMNS],
        *[c for c in ("label",) if c in df.columns],
    )


def still_open(features: DataFrame, transitions: DataFrame, stage: str = "MQL") -> tuple[DataFrame, DataFrame]:
    """Feature rows dated before the person reached ``stage``, and all rows of people who never have.

    Someone who has converted already can't convert in the horizon, so their later rows would teach that
    conversion looks like its opposite.
    """
    reached = transitions.where(F.col("to_stage") == stage).groupBy("person_id").agg(F.min("transitioned_at").alias("_reached"))
    rows = features.join(reached, "person_id", "left")
    before = F.col("_reached").isNull() | (F.col("_reached") > F.col("as_of_date").cast("timestamp_ntz"))
    return rows.where(before).drop("_reached"), rows.where(F.col("_reached").isNull()).drop("_reached")


def train_lead_scoring(features: DataFrame, labels: DataFrame, known_until=None, max_iter: int = 50):
    """Fit the scaler and logistic regression on labelled feature rows, which are joined and written once, since fitting reads them repeatedly."""
    rows = features.join(labels, ["person_id", "as_of_date"], "inner")
    if known_until is not None:
        rows = rows.where(F.col("as_of_date") <= known_until)
    data = materialize(_vectorisable(rows).drop("person_id", "as_of_date").withColumn("label", F.col("label").cast("double")), "training-rows")
    pipe = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURE_COLUMNS, outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(maxIter=max_iter, regParam=0.01, labelCol="label", featuresCol="features"),
        ]
    )
    return pipe.fit(data)


def score_current_people(model, features: DataFrame) -> DataFrame:
    """Conversion probability for each person's latest feature row."""
    w = Window.partitionBy("person_id").orderBy(F.col("as_of_date").desc())
    latest = features.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r")
    scored = model.transform(_vectorisable(latest))
    return scored.select(
        "person_id",
        "as_of_date",
        vector_to_array("probability")[1].alias("score"),
        (F.col("prediction") == 1.0).alias("predicted_conversion"),
    )


#: Stages from which on a person counts as qualified.
QUALIFIED = ("mql", "qualified", "converted")


def training_set(features: DataFrame, history: DataFrame, known_until: DataFrame, horizon_days: int = 30) -> DataFrame:
    """Features and status of people as of each date, and whether they qualified in the ``horizon_days`` days from then on.

    A person qualifies at the first version with a stage in QUALIFIED; later ones change nothing, and dates from then on are left
    out. So are dates at which no version of the person holds, and those whose horizon ends after ``known_until`` (one row, one
    timestamp), for which the outcome isn't known yet.
    """
    at = F.col("as_of_date").cast("timestamp_ntz")
    end = F.timestamp_add("DAY", F.lit(horizon_days), at)
    stage = F.lower(F.trim("person_status"))
    qualified = history.where(stage.isin(*QUALIFIED)).groupBy("person_id").agg(F.min("valid_from").alias("_qualified_at"))
    found = as_of(features.drop("inserted_at", "updated_at"), at, history, ["person_key", "person_status"]).where(F.col("_version.person_key").isNotNull())
    rows = found.join(qualified, "person_id", "left").crossJoin(F.broadcast(known_until.toDF("_known_until")))
    open_ = (end <= F.col("_known_until")) & (F.col("_qualified_at").isNull() | (F.col("_qualified_at") > at))
    columns = [F.col("_version.person_status").alias(c) if c == "person_status" else F.col(c) for c in features.columns if c not in ("inserted_at", "updated_at")]
    return rows.where(open_).select(*columns, F.coalesce(F.col("_qualified_at") <= end, F.lit(False)).alias("label"))
