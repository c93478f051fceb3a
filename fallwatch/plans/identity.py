"""Identity resolution: link email addresses that belong to the same person."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fallwatch.functions.people import folded, identifying_phone, is_blank
from fallwatch.operators.components import connected_components, build_edges_by_key
from fallwatch.operators.customers import parse_customer_records
from fallwatch.operators.risk import (
    READING_COLUMNS,
    READING_ORDER,
    parse_events_with_customer,
    readings,
)
from fallwatch.operators.skew import salted_join
from fallwatch.operators.typos import fuzzy_join
from fallwatch.session import materialize
from fallwatch.sources.dataset import Dataset


def resolve_identities(store_changes: DataFrame) -> DataFrame:
    """Return (email, person) for each non-blank email, using the cluster's minimum email as the person ID.

    Emails are linked if they differ only in case and surrounding whitespace, or if their records share
    a phone number and birthday. Links are transitive.
    """
    records = parse_customer_records(store_changes).filter(~is_blank(F.col("email")))
    email_key = F.concat(F.lit("address "), folded(F.col("email")))
    contact_key = F.concat(
        F.lit("contact "),
        identifying_phone(F.col("phone")),
        F.nullif("birthDay", F.lit("")),
    )
    match_keys = records.select(
        F.col("email").alias("node"),
        F.explode(F.array(email_key, contact_key)).alias("key"),
    )
    match_keys = materialize(match_keys.dropna().distinct())
    components = connected_components(
        match_keys.select("node").distinct(), build_edges_by_key(match_keys)
    )
    return components.selectExpr("node AS email", "root AS person")


def build_identity_clusters(store_changes: DataFrame) -> DataFrame:
    """Return each email with its person ID and the number of emails in that cluster."""
    identities = resolve_identities(store_changes)
    alias_counts = (
        identities.filter("email != person")
        .groupBy("person")
        .agg(F.count("*").alias("aliases"))
    )
    clusters = salted_join(identities, alias_counts, ["person"], ["email"], "left")
    return clusters.select(
        "email", "person", (F.zeroifnull("aliases") + 1).alias("addresses")
    )


def summarize_by_person(scores: DataFrame, store_changes: DataFrame) -> DataFrame:
    """Aggregate each person's readings across all their emails, ignoring case and surrounding whitespace.

    Readings sent under several of a person's emails are deduplicated. An email with no customer record is
    treated as a separate person, with the normalized email as the ID.
    """
    identities = (
        resolve_identities(store_changes)
        .select(folded(F.col("email")).alias("address"), "person")
        .distinct()
    )
    normalized = scores.withColumn("address", folded(F.col("customer")))
    resolved = salted_join(normalized, identities, ["address"], READING_ORDER, "left")
    resolved = materialize(
        resolved.select(
            F.coalesce("person", "address").alias("person"), *READING_COLUMNS
        )
    )
    address_counts = resolved.groupBy("person").agg(
        F.count_distinct("customer").alias("scored_addresses")
    )
    by_person = resolved.drop("customer").distinct().groupBy("person")
    summaries = by_person.agg(
        F.count("*").alias("readings"),
        F.min("risk_time").alias("first_time"),
        F.max("risk_time").alias("last_time"),
        F.avg("score").alias("mean_score"),
    )
    return address_counts.join(summaries, "person")


def find_typo_matches(risk_events: DataFrame, store_changes: DataFrame) -> DataFrame:
    """Fuzzy-match each scored email with no customer record to the closest known email within one edit, if any."""
    known_emails = materialize(
        parse_customer_records(store_changes).select("email").distinct()
    )
    scored_emails = (
        parse_events_with_customer(risk_events).select("customer").distinct()
    )
    unmatched = scored_emails.join(
        known_emails, F.col("customer") == F.col("email"), "left_anti"
    )
    unmatched = materialize(unmatched.withColumn("typed", folded(F.col("customer"))))

    # Deduplicate both sides by normalized email so variants of one address are compared only once.
    candidates = known_emails.groupBy(folded(F.col("email")).alias("meant")).agg(
        F.min("email").alias("email"), F.count("*").alias("spellings")
    )
    best_matches = (
        fuzzy_join(unmatched.select("typed").distinct(), "typed", candidates, "meant")
        .groupBy("typed")
        .agg(
            F.min(F.struct("distance", "email")).alias("nearest"),
            F.sum("spellings").alias("candidates"),
        )
    )
    matches = salted_join(unmatched, best_matches, ["typed"], ["customer"])
    return matches.select("customer", "nearest.email", "nearest.distance", "candidates")


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster emails by person so their score histories can be merged."""
    return build_identity_clusters(Dataset(spark, data_dir).store_changes)


def person_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each person's score history across all their registered emails."""
    dataset = Dataset(spark, data_dir)
    return summarize_by_person(readings(dataset.risk_events), dataset.store_changes)


def email_typo_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the likely customer for scores with a mistyped email."""
    dataset = Dataset(spark, data_dir)
    return find_typo_matches(dataset.risk_events, dataset.store_changes)
