"""Skip prediction from the features available when a play starts.

The model consists of historical skip counts per listener, track, artist and device, and a logistic
regression over the four target-encoded features. The counts are stored and joined as ordinary tables,
so the model scales with the number of listeners.
"""

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, log, zeroifnull

from playstats.models import logistic
from playstats.scratch import materialized
from playstats.session import run_concurrently

FACTORS = ("user_id", "track_id", "artist_id", "device")
# Smoothing strength: at this many plays, a factor's own skip rate and the global rate have equal weight.
_PRIOR_PLAYS = 10


def train(plays: DataFrame, path: str) -> None:
    """Train on deduplicated plays with a non-null skip flag, and save the model to a new directory."""
    labelled = plays.filter(col("skipped").isNotNull()).select(
        *FACTORS, "event_time", "skipped"
    )

    def save_history(factor: str) -> None:
        history = training_df.groupBy(factor).agg(
            count("*").alias("plays"), count_if("skipped").alias("skips")
        )
        history.write.parquet(f"{path}/{factor}")

    with materialized(labelled.distinct().drop("event_time")) as training_df:
        run_concurrently(plays.sparkSession, save_history, FACTORS)
        # Leave-one-out encoding: exclude each play from its own history, as it will be at scoring time.
        examples, features = _with_skip_history(
            training_df, path, own_plays=1, own_skips=col("skipped").cast("int")
        )
        logistic.fit(examples, features, col("skipped")).save(f"{path}/weights")


def score(plays: DataFrame, path: str) -> DataFrame:
    """Add `skip_probability` from a saved model. Unseen and null factor values fall back to the global skip rate."""
    examples, features = _with_skip_history(plays, path, own_plays=0, own_skips=lit(0))
    probability = logistic.predict_probability(
        LogisticRegressionModel.load(f"{path}/weights"), features
    )
    return examples.select(*plays.columns, probability.alias("skip_probability"))


def _with_skip_history(
    plays: DataFrame, path: str, own_plays: int, own_skips: Column
) -> tuple[DataFrame, list[Column]]:
    """Return the plays joined to each factor's skip history, and the smoothed skip log-odds for each factor."""
    reader = plays.sparkSession.read
    histories = {
        factor: reader.schema(f"{factor} string, plays bigint, skips bigint").parquet(
            f"{path}/{factor}"
        )
        for factor in FACTORS
    }
    total_plays, total_skips = (
        histories["device"]
        .agg(zeroifnull(F.sum("plays")), zeroifnull(F.sum("skips")))
        .first()
    )
    global_skip_rate = (total_skips + 1) / (total_plays + 2)

    features = []
    for factor, history in histories.items():
        plays = plays.join(
            history.toDF(factor, f"{factor}_plays", f"{factor}_skips"), factor, "left"
        )
        smoothed_skips = (
            zeroifnull(col(f"{factor}_skips") - own_skips)
            + _PRIOR_PLAYS * global_skip_rate
        )
        smoothed_plays = zeroifnull(col(f"{factor}_plays") - own_plays) + _PRIOR_PLAYS
        features.append(log(smoothed_skips / (smoothed_plays - smoothed_skips)))
    return plays, features
