"""Link prediction: estimate which suggested pairs are likely to start messaging each other.

Training uses a temporal split. Candidate pairs and their point-in-time features are built from
the events up to a cutoff date, and each pair is labelled by whether either user messaged the
other after it. The model then scores the current candidate pairs on the same features.
"""

import datetime as dt
import logging
from dataclasses import replace

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waypost.dataset import Dataset
from waypost.functions.columns import aliased_exprs, suffix_columns
from waypost.operators.joins import lookup_join
from waypost.plans.friends.suggestions import with_mutual_contacts
from waypost.plans.selections import with_actor
from waypost.plans.social import PAIR_KEYS, Neighbourhood, flag_messaged_pairs
from waypost.storage.scratch import materialize, materialize_measured

log = logging.getLogger(__name__)

_RECENT_DAYS = 28
_MAX_ITERATIONS = 50

# Share of events used as history for training. The scoring date is also a quantile, so outlier dates cannot shift it.
_HISTORY_SHARE = 0.8
_TODAY_SHARE = 0.999

_FEATURES = {
    "mutual_contacts": "log1p(score)",
    "channels_shared": "ln(shared_channels)",
    "channel_rarity": "ln(rarity)",
    "distance": "distance_km",
    "lesser_activity": "log1p(least(recent_days_left, recent_days_right))",
    "greater_activity": "log1p(greatest(recent_days_left, recent_days_right))",
    "longer_silence": "log1p(greatest(silent_days_left, silent_days_right, 0))",
    "shorter_tenure": "log1p(greatest(least(known_days_left, known_days_right), 0))",
}


def build_pair_features(events: DataFrame, as_of_date: dt.date | None) -> DataFrame:
    """Return the pairs suggested from `events`, with the model's features computed at `as_of_date`."""
    neighbourhood = Neighbourhood.of(events).stored()
    activity = materialize(
        _build_activity_features(events, as_of_date), "user-activity"
    )
    return (
        with_mutual_contacts(
            _build_pairs_with_rarity(neighbourhood), neighbourhood.in_touch
        )
        .join(suffix_columns(activity, "left"), "user_left")
        .join(suffix_columns(activity, "right"), "user_right")
        .select(*PAIR_KEYS, *aliased_exprs(**_FEATURES))
    )


def _build_pairs_with_rarity(neighbourhood: Neighbourhood) -> DataFrame:
    """Materialize the suggested pairs with `rarity`, the sum over shared channels of 1 / geolocated member count."""
    channel_sizes = neighbourhood.members.groupBy("channel_id").agg(
        F.expr("count(*) AS size")
    )
    with_sizes = replace(
        neighbourhood,
        members=lookup_join(neighbourhood.members, channel_sizes, ["channel_id"]),
    )
    pairs = with_sizes.suggested_pairs(rarity="sum(1 / size_right)")
    return materialize(
        pairs.select(*PAIR_KEYS, "shared_channels", "rarity", "distance_km"),
        "suggested-pairs",
    )


def _build_activity_features(
    events: DataFrame, as_of_date: dt.date | None
) -> DataFrame:
    """Compute, per `user`, the number of recent active days and the days since their last and first event."""
    events_with_age = with_actor(events).withColumn(
        "age", F.datediff(F.lit(as_of_date).cast("date"), "date")
    )
    return events_with_age.groupBy(F.expr("user_id AS user")).agg(
        *aliased_exprs(
            recent_days=f"bit_count(bit_or(if(age BETWEEN 0 AND {_RECENT_DAYS - 1}, shiftleft(1L, age), 0L)))",
            silent_days="min(age)",
            known_days="max(age)",
        )
    )


def build_training_examples(
    events: DataFrame, cutoff_date: dt.date | None
) -> DataFrame:
    """Build pairs and features only from events through `cutoff_date`, and the `wrote` label from later events."""
    is_history = F.col("date") <= F.lit(cutoff_date)
    return flag_messaged_pairs(
        build_pair_features(events.filter(is_history), cutoff_date),
        events.filter(~is_history),
        "wrote",
    )


def fit_link_model(examples: DataFrame) -> Column:
    """Fit a logistic regression and return its predicted probability as an expression over the features.

    If the examples do not contain both classes, fall back to the smoothed base rate for every pair.
    """
    examples, counts = materialize_measured(
        examples, "link-examples", total="count(*)", wrote="count_if(wrote)"
    )
    if counts["wrote"] in (0, counts["total"]):
        return F.lit((counts["wrote"] + 1) / (counts["total"] + 2))
    training_data = examples.select(
        F.expr("double(wrote) AS label"),
        array_to_vector(F.array(*_FEATURES)).alias("features"),
    )
    # The L2 penalty is worth a few dozen examples, so it stabilizes small fits and has little effect on large ones.
    model = LogisticRegression(
        regParam=30 / counts["total"], maxIter=_MAX_ITERATIONS, tol=1e-5
    ).fit(training_data)
    if model.summary.totalIterations < _MAX_ITERATIONS:
        log.info(
            "The link model converged after %d iterations",
            model.summary.totalIterations,
        )
    else:
        log.warning(
            "The link model had not converged after %d iterations", _MAX_ITERATIONS
        )
    terms = [
        f"{float(weight)!r}D * {name}"
        for name, weight in zip(_FEATURES, model.coefficients.toArray())
    ]
    return F.expr(f"1 / (1 + exp(-({model.intercept!r}D + {' + '.join(terms)})))")


def score_suggestions(events: DataFrame) -> DataFrame:
    """Return every suggested pair with `score`, the predicted probability that its users start messaging."""
    quantile_template = "date_from_unix_date(int(percentile(unix_date(date), {})))"
    cutoff_date, as_of_date = events.selectExpr(
        quantile_template.format(_HISTORY_SHARE), quantile_template.format(_TODAY_SHARE)
    ).first()
    score = fit_link_model(build_training_examples(events, cutoff_date))
    return build_pair_features(events, as_of_date).select(
        *PAIR_KEYS, score.alias("score")
    )


def friend_link_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each friend suggestion's probability of leading to a message, with the actual outcome from the feed."""
    dataset = Dataset(spark, data_dir)
    return flag_messaged_pairs(
        score_suggestions(dataset.events()), dataset.feed(), "wrote_later"
    )
