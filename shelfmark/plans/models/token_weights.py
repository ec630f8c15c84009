"""Linear models over token sets. Weights are stored as a table, so they scale to any vocabulary size.

Examples have a unique `example` ID, an array of distinct `tokens` and, for training, a `label`.
Training and scoring are joins on the token, and only a few aggregates are collected to the driver.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    exp,
    explode,
    ln,
    log1p,
    max_by,
    posexplode,
    size,
    struct,
    when,
)

from shelfmark.operators.keyed import gather, null_safe_join
from shelfmark.operators.skew import broadcast_or_skew_join, fits_broadcast, skew_join
from shelfmark.session import materialize

# Appended to every example; its weight represents the intercept or the class prior.
BIAS_TOKEN = ""

# A token with at most this many labels has a weight list small enough to shuffle with each occurrence.
FEW_LABELS_THRESHOLD = 4

# Conjugate gradient stopping criteria: relative squared residual and maximum number of iterations.
TOLERANCE, MAX_STEPS = 1e-4, 20


def fit_naive_bayes(examples: DataFrame, smoothing: float = 0.1) -> DataFrame:
    """Fit multinomial naive Bayes, returning one row per observed (`token`, `label`) pair.

    A known token's log-probability given a label is that label's `floor` plus the token's `weight`, if any.
    """
    counts = materialize(
        _explode_tokens(examples, "label").groupBy("token", "label").count(),
        "token-counts",
    )
    vocab_size = counts.select("token").distinct().count()
    log_prob_floor = ln(smoothing / (F.sum("count") + smoothing * vocab_size))
    weight = when(col("token") == BIAS_TOKEN, ln("count")).otherwise(
        log1p(col("count") / smoothing)
    )
    with_floors = broadcast_or_skew_join(
        counts, counts.groupBy("label").agg(log_prob_floor.alias("floor")), ["label"]
    )
    return with_floors.select("token", "label", weight.alias("weight"), "floor")


def classify(examples: DataFrame, model: DataFrame) -> DataFrame:
    """Predict the most likely naive Bayes `label` per `example`, with its probability as `confidence`."""
    weights = _join_token_weights(examples, model).select(
        "example", posexplode("votes").alias("place", "vote")
    )
    label_totals = weights.groupBy("example", "vote.label", "vote.floor").agg(
        F.sum("vote.weight").alias("weight"),
        count_if(col("place") == 0).alias("first_votes"),
    )
    example_window = Window.partitionBy("example")
    num_known_tokens = F.sum("first_votes").over(example_window) - 1
    return (
        label_totals.withColumn(
            "score", col("weight") + num_known_tokens * col("floor")
        )
        .withColumn("odds", exp(col("score") - F.max("score").over(example_window)))
        .groupBy("example")
        .agg(
            max_by("label", struct("score", "label")).alias("label"),
            (1 / F.sum("odds")).alias("confidence"),
        )
    )


def fit_ridge(examples: DataFrame, penalty: float) -> DataFrame:
    """Fit a ridge regression on mean-centred labels, returning a `weight` for each `token`.

    Solves the normal equations by the conjugate gradient method with a diagonal (Jacobi) preconditioner.
    """
    label_mean = examples.agg(avg("label")).first()[0] or 0.0
    occurrences = materialize(_explode_tokens(examples, "label"), "occurrences")
    scaled_residual = col("residual") / col("diagonal")
    state = occurrences.groupBy("token").agg(
        (count("*") + penalty).alias("diagonal"),
        F.sum(col("label") - label_mean).alias("residual"),
    )
    state = state.withColumns(
        {
            "weight": when(col("token") == BIAS_TOKEN, label_mean).otherwise(0.0),
            "direction": scaled_residual,
        }
    )
    initial_error = error = (
        state.agg(F.sum(col("residual") * scaled_residual)).first()[0] or 0.0
    )

    for _ in range(MAX_STEPS):
        if error <= TOLERANCE * initial_error:
            break
        state = materialize(
            _with_matrix_vector_product(state, occurrences, penalty), "ridge"
        )
        curvature, cross_term, quadratic_term = state.selectExpr(
            "sum(direction * response)",
            "sum(residual * response / diagonal)",
            "sum(response * response / diagonal)",
        ).first()
        step_size = error / curvature
        previous_error = error
        error = error - 2 * step_size * cross_term + step_size**2 * quadratic_term
        state = (
            state.withColumn("weight", col("weight") + step_size * col("direction"))
            .withColumn("residual", col("residual") - step_size * col("response"))
            .withColumn(
                "direction", scaled_residual + error / previous_error * col("direction")
            )
            .drop("response")
        )
    return state.select("token", "weight")


def estimate(examples: DataFrame, model: DataFrame) -> DataFrame:
    """Compute the regression `estimate` for each `example` by summing its token weights."""
    weighted = broadcast_or_skew_join(
        _explode_tokens(examples), model, ["token"], "inner"
    )
    return weighted.groupBy("example").agg(F.sum("weight").alias("estimate"))


def _explode_tokens(examples: DataFrame, *extra_cols: str) -> DataFrame:
    return examples.select(
        "example",
        *extra_cols,
        explode(array_append("tokens", BIAS_TOKEN)).alias("token")
    )


def _join_token_weights(examples: DataFrame, model: DataFrame) -> DataFrame:
    """Join each example's tokens to their model rows (as `votes`), partitioned by `example`.

    Each example is scored for every label, so partitions are sized by examples times labels. The longest
    weight lists, as many as fit in a broadcast, are joined only after the shuffle.
    """
    by_token = model.groupBy("token").agg(
        collect_list(struct("label", "weight", "floor")).alias("votes")
    )
    by_token = materialize(by_token, "votes")
    list_size = size("votes")
    num_labels = model.filter(col("token") == BIAS_TOKEN).count()
    threshold = FEW_LABELS_THRESHOLD
    while threshold < num_labels and not fits_broadcast(
        by_token.filter(list_size > threshold)
    ):
        threshold *= 2
    with_short_lists = broadcast_or_skew_join(
        _explode_tokens(examples), by_token.filter(list_size <= threshold), ["token"]
    )
    repartitioned = gather(with_short_lists, ["example"], examples.count() * num_labels)
    long_lists = by_token.filter(list_size > threshold).withColumnRenamed(
        "votes", "many_votes"
    )
    return null_safe_join(
        repartitioned, broadcast(long_lists), ["token"], "left"
    ).select("example", coalesce("votes", "many_votes").alias("votes"))


def _with_matrix_vector_product(
    state: DataFrame, occurrences: DataFrame, penalty: float
) -> DataFrame:
    """Add `response`, the product of the normal equations' matrix and the `direction` vector."""
    with_direction = skew_join(
        occurrences, state.select("token", "direction"), ["token"], "inner"
    )
    effects = with_direction.select(
        "token", F.sum("direction").over(Window.partitionBy("example")).alias("effect")
    )
    totals = state.join(
        effects.groupBy("token").agg(F.sum("effect").alias("response")), "token"
    )
    return totals.withColumn("response", col("response") + penalty * col("direction"))
