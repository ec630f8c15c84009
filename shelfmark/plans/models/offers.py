"""Models trained on offer history: stockout prediction and segmentation for refresh scheduling."""

from datetime import datetime, timedelta

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    avg,
    ceil,
    col,
    count,
    count_if,
    explode,
    expr,
    get,
    isnotnull,
    lit,
    ln,
    log1p,
    max_by,
    struct,
    when,
    zeroifnull,
)

from shelfmark.functions.times import SECONDS_PER_DAY, instant, seconds_between
from shelfmark.functions.values import differs
from shelfmark.operators.keyed import repeat_rows
from shelfmark.operators.timeline import previous_non_null
from shelfmark.operators.versions import OFFER_VALUES, get_offer_versions
from shelfmark.plans.models.store import ModelStore
from shelfmark.schemas import OFFER_KEY
from shelfmark.session import materialize
from shelfmark.sources.warehouse import Warehouse, read_table

# Counts are converted to smoothed rates, as they would otherwise grow between training and inference.
STOCK_FEATURES = (
    "ln(quantity)",
    "pow(ln(quantity), 2)",
    "1 / quantity",
    "usual_level",
    "top_level",
    "log1p(idle)",
    "ln(versions / months)",
    "ln((stockouts + 0.3) / months)",
    "ln((repricings + 0.5) / months)",
    "ln((sales + 0.5) / months)",
    "log1p(sold / months / quantity)",
    "log1p(shares_sold / months)",
    "(shares_sold + 0.3) / (sales + 1)",
)

ACTIVITY_COLUMNS = ("price_changes", "quantity_changes", "stockout_versions")
POINT_COPIES = 5_000


def _steps(price_history: DataFrame) -> DataFrame:
    """Return each offer version with the previous version's values in `before`."""
    versions, timeline = get_offer_versions(price_history)
    return timeline.scan(versions, before=previous_non_null(struct(*OFFER_VALUES)))


def _changed(col_name: str) -> Column:
    return isnotnull("before") & differs(col_name, f"before.{col_name}")


def build_stock_snapshots(
    price_history: DataFrame, moment: datetime, horizon: timedelta
) -> DataFrame:
    """Build snapshots of in-stock offers at `moment` and one horizon earlier (flagged `is_training`).

    `features` use the versions before each snapshot; the `ran_out` label covers the horizon after it.
    The training snapshot's horizon ends at `moment`, so no later data leaks into training.
    """
    cutoff = explode(array(instant(moment - horizon), instant(moment)))
    is_before_cutoff = col("valid_from") < col("cutoff")
    is_out_of_stock = col("quantity") <= 0
    was_in_stock = col("before.quantity") > 0
    quantity_drop = col("before.quantity").cast("double") - col("quantity")
    units_sold = when(
        is_before_cutoff & (quantity_drop > 0) & (col("quantity") >= 0), quantity_drop
    )

    def when_before_cutoff(value: Column) -> Column:
        return when(is_before_cutoff, value)

    def days_to_cutoff(timestamp: Column) -> Column:
        return seconds_between(timestamp, "cutoff").cast("double") / SECONDS_PER_DAY

    snapshots = (
        _steps(price_history)
        .withColumn("cutoff", cutoff)
        .filter(col("valid_from") < col("cutoff") + lit(horizon))
        .groupBy(*OFFER_KEY, "cutoff")
        .agg(
            max_by("quantity", when_before_cutoff(col("valid_from"))).alias("quantity"),
            (count_if(~is_before_cutoff & is_out_of_stock) > 0).alias("ran_out"),
            (1 + days_to_cutoff(F.min("valid_from")) / 30).alias("months"),
            days_to_cutoff(F.max(when_before_cutoff(col("valid_from")))).alias("idle"),
            count_if(is_before_cutoff).alias("versions"),
            count_if(is_before_cutoff & is_out_of_stock & was_in_stock).alias(
                "stockouts"
            ),
            count_if(is_before_cutoff & _changed("price")).alias("repricings"),
            count(units_sold).alias("sales"),
            zeroifnull(F.sum(units_sold)).alias("sold"),
            zeroifnull(F.sum(units_sold / col("before.quantity"))).alias("shares_sold"),
            avg(when_before_cutoff(ln("quantity"))).alias("usual_level"),
            F.max(when_before_cutoff(ln("quantity"))).alias("top_level"),
        )
        .filter("quantity > 0")
    )
    return snapshots.select(
        *OFFER_KEY,
        "quantity",
        "ran_out",
        (col("cutoff") < instant(moment)).alias("is_training"),
        array(*map(expr, STOCK_FEATURES)).alias("features"),
    )


def predict_stockouts(snapshots: DataFrame, store: ModelStore) -> DataFrame:
    """Fit a logistic regression on the training snapshot and predict `risk` for the later snapshot."""
    snapshots = materialize(snapshots, "snapshots").withColumn(
        "features", array_to_vector("features")
    )
    training_df = snapshots.filter("is_training")
    scoring_df = snapshots.filter("NOT is_training")
    num_rows, num_positives = training_df.agg(count("*"), count_if("ran_out")).first()
    labelled_df = training_df.select(
        "features", col("ran_out").cast("double").alias("label"), lit(1).alias("weight")
    )
    if not 0 < num_positives < num_rows:
        # With fewer than two classes, fit the Laplace-smoothed base rate using two all-zero feature rows.
        labelled_df = snapshots.sparkSession.range(2).select(
            array_to_vector(array_repeat(lit(0.0), len(STOCK_FEATURES))).alias(
                "features"
            ),
            col("id").cast("double").alias("label"),
            when(col("id") == 1, num_positives + 1)
            .otherwise(num_rows - num_positives + 1)
            .alias("weight"),
        )
    regression = LogisticRegression(
        regParam=1 / max(num_rows, 1), maxIter=20, tol=1e-5, weightCol="weight"
    )
    store.save(PipelineModel([regression.fit(labelled_df)]))
    risk = vector_to_array("probability")[1].alias("risk")
    return (
        store.load()
        .transform(scoring_df)
        .select(*OFFER_KEY, "quantity", "ran_out", risk)
    )


def offer_activity(price_history: DataFrame) -> DataFrame:
    """Count price changes, quantity changes and out-of-stock versions per offer."""
    change_counts = (
        count_if(_changed(name)).alias(f"{name}_changes") for name in OFFER_VALUES
    )
    stockout_count = count_if(col("quantity") <= 0).alias("stockout_versions")
    return _steps(price_history).groupBy(*OFFER_KEY).agg(*change_counts, stockout_count)


def segment_offers(
    activity: DataFrame, num_segments: int = 4, num_restarts: int = 3
) -> DataFrame:
    """Assign a `segment` by k-means on the log-transformed counts; segment 0 is the least active.

    Billions of offers share a few thousand count combinations, so k-means runs on the distinct ones,
    weighted by offer count. This preserves the objective. The restart with the lowest cost is kept.
    """
    activity = materialize(activity, "activity")
    features = array_to_vector(
        array(*(log1p(name) for name in ACTIVITY_COLUMNS))
    ).alias("features")
    num_offers = activity.count()
    if not num_offers:
        return activity.withColumn("segment", lit(0))
    # Spark ignores weights when initialising centroids, so high-weight points are split into copies.
    num_copies = ceil(col("count") * POINT_COPIES / num_offers)
    weighted = (
        activity.groupBy(*ACTIVITY_COLUMNS)
        .count()
        .withColumns({"copies": num_copies, "weight": col("count") / num_copies})
    )
    points = materialize(repeat_rows(weighted, "copies"), "points").select(
        features, "weight"
    )
    models = (
        KMeans(k=num_segments, weightCol="weight", seed=n, tol=0.01).fit(points)
        for n in range(num_restarts)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    activity_levels = [
        (centroid.sum(), cluster)
        for cluster, centroid in enumerate(best_model.clusterCenters())
    ]
    segment_ids = lit(
        [sorted(activity_levels).index(level) for level in activity_levels]
    )
    clustered = best_model.transform(activity.select("*", features))
    return clustered.select(
        *activity.columns, get(segment_ids, "prediction").alias("segment")
    )


def stockout_risk(
    spark: SparkSession,
    data_dir: str,
    moment: datetime = datetime(2024, 6, 1),
    horizon: timedelta = timedelta(days=28),
    location: str | None = None,
) -> DataFrame:
    """Use stock history to predict which in-stock offers will go out of stock within the horizon."""
    snapshots = build_stock_snapshots(
        read_table(spark, data_dir, "price_history"), moment, horizon
    )
    return predict_stockouts(
        snapshots, ModelStore(Warehouse(spark, location), "stockout")
    )


def offer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster offers by how often price and stock change, to decide how often to refresh them."""
    return segment_offers(offer_activity(read_table(spark, data_dir, "price_history")))
