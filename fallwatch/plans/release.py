"""Export pseudonymized score histories for the balance study, without emails, calendar dates or rare birth years."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fallwatch.functions.clock import utc_date
from fallwatch.functions.pseudonyms import pseudonymise
from fallwatch.operators.customers import get_latest_customers
from fallwatch.operators.ordered import running_count, running_min, with_window_measures
from fallwatch.operators.risk import READING_ORDER, readings
from fallwatch.operators.skew import salted_join
from fallwatch.session import new_scratch_path
from fallwatch.sinks.outputs import FolderSink, Sink, stored
from fallwatch.sources.dataset import Dataset
from fallwatch.sources.topics import Topic

MIN_GROUP_SIZE = 5
RELEASE_SCHEMA = "participant string, birthYear string, reading_number bigint, study_day int, score float"

# For trial runs only: this secret is public, so anyone could recompute the pseudonyms.
TRIAL_SECRET = b"trial release, not to be handed out"


def _k_anonymous_birth_years(
    participants: DataFrame, store_changes: DataFrame, secret: bytes, min_peers: int
) -> DataFrame:
    """Return (participant, birthYear) for four-digit years shared by at least ``min_peers`` participants."""
    customers = get_latest_customers(store_changes, ["birthYear"]).filter(
        F.col("birthYear").rlike(r"\A[0-9]{4}\z")
    )
    birth_years = customers.select(
        pseudonymise(F.col("email"), secret).alias("participant"), "birthYear"
    )
    birth_years = stored(
        birth_years.join(participants, "participant", "left_semi"), "birth-years"
    )
    # Safe to broadcast: there are at most 10,000 distinct four-digit years.
    eligible_years = F.broadcast(
        birth_years.groupBy("birthYear").count().filter(F.col("count") >= min_peers)
    )
    return birth_years.join(eligible_years, "birthYear", "left_semi")


def pseudonymize_histories(
    risk_events: DataFrame,
    store_changes: DataFrame,
    secret: bytes,
    min_peers: int = MIN_GROUP_SIZE,
) -> DataFrame:
    """Return pseudonymized readings with a 1-based sequence number and days since the participant's first reading.

    Emails are pseudonymized before sorting so the output order does not leak information about them.
    """
    pseudonymized = readings(risk_events).select(
        pseudonymise(F.col("customer"), secret).alias("participant"), *READING_ORDER
    )
    day = utc_date(F.col("risk_time"))
    numbered = with_window_measures(
        pseudonymized,
        ["participant"],
        READING_ORDER,
        reading_number=running_count(),
        first_day=running_min(day),
    )
    birth_years = _k_anonymous_birth_years(
        numbered.select("participant").distinct(), store_changes, secret, min_peers
    )
    return salted_join(
        numbered, birth_years, ["participant"], ["reading_number"], "left"
    ).select(
        "participant",
        "birthYear",
        "reading_number",
        F.datediff(day, "first_day").alias("study_day"),
        "score",
    )


def export_study_release(
    risk: Topic,
    changes: Topic,
    secret: bytes,
    sink: Sink,
    min_peers: int = MIN_GROUP_SIZE,
) -> None:
    """Pseudonymize all score histories and write them to ``sink`` for researchers.

    Releases can be joined on ``participant`` only if they were generated with the same secret.
    """
    sink.write(pseudonymize_histories(risk.read(), changes.read(), secret, min_peers))


def study_release_export(
    spark: SparkSession, data_dir: str, secret: bytes = TRIAL_SECRET
) -> DataFrame:
    """Write a trial release of a dataset to the shared scratch directory and read it back."""
    dataset = Dataset(spark, data_dir)
    sink = FolderSink(new_scratch_path(spark, "study-release"))
    export_study_release(dataset.risk_topic, dataset.change_topic, secret, sink)
    return sink.read(spark, RELEASE_SCHEMA)
