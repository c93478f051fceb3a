"""Customer history, as-of enrichment and field validation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fallwatch.functions.clock import parse_date, utc_date
from fallwatch.functions.people import is_blank, is_plausible_age, phone_digits
from fallwatch.operators.customers import parse_customer_records
from fallwatch.operators.enrichment import join_record_as_of
from fallwatch.operators.ordered import (
    recent_values,
    running_count,
    with_window_measures,
)
from fallwatch.operators.risk import READING_COLUMNS, readings
from fallwatch.schemas import MESSAGE_ID, MESSAGE_ORDER
from fallwatch.sinks.outputs import stored
from fallwatch.sources.dataset import Dataset

_EMAIL_PATTERN = r"\A[^@\s]+@[^@\s]+\z"


def build_customer_history(store_changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history per email, with each version's validity period and save count."""
    details = F.struct("customerName", "phone", "birthDay").alias("details")
    records = (
        parse_customer_records(store_changes)
        .select("email", *MESSAGE_ORDER, details)
        .distinct()
    )
    saves = with_window_measures(
        records,
        ["email"],
        MESSAGE_ORDER,
        last_two=recent_values(F.col("details"), 2),
        saves_left=running_count(backwards=True),
    )
    version_starts = saves.filter(
        ~F.col("details").eqNullSafe(F.get("last_two", 1))
    ).drop("last_two")
    versions = with_window_measures(
        version_starts,
        ["email"],
        MESSAGE_ORDER,
        version_number=running_count(),
        next_two=recent_values(F.struct("msg_time", "saves_left"), 2, backwards=True),
    )
    next_version = F.get("next_two", 1)
    return versions.select(
        "email",
        F.col("version_number").cast("int"),
        "details.*",
        F.col("msg_time").alias("valid_from"),
        next_version.msg_time.alias("valid_to"),
        (F.col("saves_left") - F.zeroifnull(next_version.saves_left)).alias("saves"),
    )


def enrich_scores_as_of(risk_events: DataFrame, store_changes: DataFrame) -> DataFrame:
    """Enrich each distinct reading with the customer record in effect at its risk time, or nulls if unmatched."""
    fields = ["phone", "birthYear"]
    records = (
        parse_customer_records(store_changes)
        .select("email", *MESSAGE_ORDER, *fields)
        .distinct()
    )
    scores = join_record_as_of(
        readings(risk_events), records, F.col("risk_time"), fields
    )
    return scores.select(
        *READING_COLUMNS,
        F.col("record.msg_time").alias("record_time"),
        "record.phone",
        "record.birthYear"
    )


def find_invalid_fields(store_changes: DataFrame) -> DataFrame:
    """Return one row per invalid field in each customer record."""
    birth_date = parse_date(F.col("birthDay"))
    validation_errors = F.array(
        F.when(~F.col("email").rlike(_EMAIL_PATTERN), "bad_email"),
        F.when(birth_date.isNull(), "bad_birthday"),
        F.when(
            ~is_plausible_age(F.year(utc_date(F.col("msg_time"))) - F.year(birth_date)),
            "implausible_age",
        ),
        F.when(phone_digits(F.col("phone")).isNull(), "bad_phone"),
        F.when(is_blank(F.col("customerName")), "no_name"),
    )
    check_results = parse_customer_records(store_changes).select(
        *MESSAGE_ID, F.explode(validation_errors).alias("fault"), "email"
    )
    return check_results.filter(F.col("fault").isNotNull()).distinct()


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the table of customer versions and their validity periods."""
    return stored(
        build_customer_history(Dataset(spark, data_dir).store_changes),
        "customer-history",
    )


def risk_asof_customer_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each score to the customer record in effect at its risk time."""
    dataset = Dataset(spark, data_dir)
    return enrich_scores_as_of(dataset.risk_events, dataset.store_changes)


def customer_field_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report customer records that pass the null filter but have an invalid email, birthday, phone or name."""
    return find_invalid_fields(Dataset(spark, data_dir).store_changes)
