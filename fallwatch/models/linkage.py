"""Unsupervised record linkage for customers registered under multiple email addresses.

Implements the Fellegi-Sunter model. A field's match weight compares its agreement rate among true matches
(the m-probability, learned by expectation-maximisation) with the chance that non-matches share that value
(the u-probability, from value frequencies). A common name or a care home's phone therefore has a low weight.
"""

import math
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fallwatch.functions.people import (
    identifying_phone,
    is_blank,
    parse_birthday_lenient,
    mailbox,
    normalised_name_tokens,
)
from fallwatch.models.linear import logistic
from fallwatch.models.storage import PersistenceMixin, new_model_path
from fallwatch.operators.changes import CUSTOMER_SET, explode_set_entries
from fallwatch.operators.components import connected_components, build_edges_by_key
from fallwatch.operators.customers import with_customer_fields
from fallwatch.operators.skew import last_per_key, salted_join
from fallwatch.session import materialize
from fallwatch.sources.dataset import Dataset

# Agreement levels for each field, strictest first, mapped to the column that must match at that level.
COMPARISON_LEVELS = {
    "name": {"same": "name_text", "similar": "name_sound"},
    "birthday": {"same": "birth_date", "similar": "birth_day_and_month"},
    "phone": {"same": "phone_number"},
    "address": {"same": "mailbox"},
}
DIFFERENT = "different"
MATCH_THRESHOLD = 0.5

_COMPARISON_COLUMNS = [
    column for levels in COMPARISON_LEVELS.values() for column in levels.values()
]
_OUTCOMES = {field: [*levels, DIFFERENT] for field, levels in COMPARISON_LEVELS.items()}
_CONVERGENCE_TOLERANCE = 0.005
MAX_ITERATIONS = 200


def registrations(store_changes: DataFrame, customer_dump: DataFrame) -> DataFrame:
    """Return distinct customer versions from the changelog and dump, with ``email`` and normalised comparison columns."""
    changelog_entries = explode_set_entries(store_changes).filter(
        F.col("set_name") == CUSTOMER_SET
    )
    members = changelog_entries.select("member_text").union(
        customer_dump.select("member_text")
    )
    customers = with_customer_fields(members).filter(~is_blank(F.col("email")))
    customers = customers.withColumn(
        "words", normalised_name_tokens(F.col("customerName"))
    )
    customers = customers.withColumn("born", parse_birthday_lenient(F.col("birthDay")))
    day_and_month = F.sort_array(F.array(F.day("born"), F.month("born")))
    attributes = {
        "name_text": F.array_join("words", " "),
        "name_sound": F.array_join(F.sort_array(F.transform("words", F.soundex)), " "),
        "birth_date": F.col("born").cast("string"),
        "birth_day_and_month": F.array_join(day_and_month.cast("array<string>"), " "),
        "phone_number": identifying_phone(F.col("phone")),
        "mailbox": mailbox(F.col("email")),
    }
    versions = (
        customers.select(
            "email", *(attributes[name].alias(name) for name in _COMPARISON_COLUMNS)
        )
        .distinct()
        .replace("", None)
    )
    return materialize(
        versions.withColumn("version", F.xxhash64(F.to_json(F.struct("*"))))
    )


def _with_value_frequencies(versions: DataFrame) -> DataFrame:
    """Return (version, details) rows holding each comparison value and the number of emails that share it."""
    values = versions.unpivot(
        ["version", "email"], _COMPARISON_COLUMNS, "trait", "value"
    ).dropna()
    counts = values.groupBy("trait", "value").agg(
        F.count_distinct("email").alias("addresses")
    )
    with_counts = salted_join(values, counts, ["trait", "value"], ["version"], lanes=2)
    attributes = (
        F.max(F.when(F.col("trait") == name, F.struct("value", "addresses"))).alias(
            name
        )
        for name in _COMPARISON_COLUMNS
    )
    return (
        with_counts.groupBy("version", "email")
        .agg(F.struct("email", *attributes).alias("details"))
        .drop("email")
    )


def _candidate_pairs(versions: DataFrame) -> DataFrame:
    """Generate candidate version pairs (a, b) by blocking.

    The blocking rules are the mailbox and every combination of name, phone and birthday agreement levels,
    except birthday alone. Each version is paired with the hub of each of its blocks. Unpaired versions in
    a block therefore share a hub that agrees with both as closely as they do with each other, which
    connects them without generating a quadratic number of pairs for common values.
    """
    field_options = (
        [None, *COMPARISON_LEVELS[field].values()]
        for field in ("name", "phone", "birthday")
    )
    blocking_rules = [
        [*filter(None, (name, phone, birthday))]
        for name, phone, birthday in product(*field_options)
        if name or phone
    ]
    blocking_keys = (
        F.when(F.concat(*columns).isNotNull(), F.xxhash64(F.lit(rule_id), *columns))
        for rule_id, columns in enumerate([*blocking_rules, ["mailbox"]])
    )
    version_keys = versions.select(
        "version", F.explode(F.array(*blocking_keys)).alias("key")
    ).dropna()
    # XOR each version with the blocking key to vary the hub by block, so small groups get all their pairs.
    edges = build_edges_by_key(version_keys.selectExpr("key", "version ^ key AS node"))
    return edges.selectExpr(
        "least(a ^ key, b ^ key) AS a", "greatest(a ^ key, b ^ key) AS b"
    ).distinct()


def compare_pairs(
    versions: DataFrame, pairs: DataFrame, num_addresses: int
) -> DataFrame:
    """Compare version pairs (a, b), returning their emails and each field's agreement level (null if either lacks it).

    ``surprise`` is the negative log probability that a non-match would share the agreeing values by chance.
    """
    details = materialize(_with_value_frequencies(versions))
    for side, other_side in ("ab", "ba"):
        side_details = details.toDF(side, f"{side}_details")
        pairs = salted_join(pairs, side_details, [side], [other_side], lanes=2)
    a, b = F.col("a_details"), F.col("b_details")

    agreements, surprisal = [], F.lit(0.0)
    for field, levels in COMPARISON_LEVELS.items():
        level_conditions = {
            level: a[column].value == b[column].value
            for level, column in levels.items()
        }
        matched_levels = (
            F.when(condition, level) for level, condition in level_conditions.items()
        )
        agreements.append(
            F.coalesce(
                *matched_levels, F.when(~level_conditions["same"], DIFFERENT)
            ).alias(field)
        )
        level_surprisals = (
            F.when(
                level_conditions[level],
                F.log(F.try_divide(F.lit(num_addresses - 1), a[column].addresses - 1)),
            )
            for level, column in levels.items()
        )
        surprisal += F.coalesce(*level_surprisals, F.lit(0.0))
    emails = F.least(a.email, b.email).alias("email_a"), F.greatest(
        a.email, b.email
    ).alias("email_b")
    comparisons = pairs.filter(a.email != b.email).select(
        *emails, *agreements, surprisal.alias("surprise")
    )
    return materialize(comparisons.distinct())


@dataclass(frozen=True)
class LinkageModel(PersistenceMixin):
    """Fellegi-Sunter parameters: the expected matches per email address and each field's m-probabilities."""

    matches_per_address: float
    agreement_rates: dict[str, dict[str, float]]

    def score(self, comparisons: DataFrame, num_addresses: int) -> DataFrame:
        """Return one row per email pair, with the ``match_probability`` of its best-matching versions."""
        log_odds = F.col("surprise") + math.log(
            self.matches_per_address / max(num_addresses, 1)
        )
        for field, rates in self.agreement_rates.items():
            weights = (
                F.when(F.col(field) == level, math.log(rate))
                for level, rate in rates.items()
            )
            log_odds += F.coalesce(*weights, F.lit(0.0))
        scored_pairs = comparisons.withColumn("log_odds", log_odds).drop("surprise")
        best_matches = last_per_key(scored_pairs, ["email_a", "email_b"], ["log_odds"])
        return best_matches.withColumn(
            "match_probability", logistic(F.col("log_odds"))
        ).drop("log_odds")


def _reestimate_model(scored_pairs: DataFrame, num_addresses: int) -> LinkageModel:
    """Re-estimate the model from scored pairs (the M-step), with add-one smoothing to avoid zero probabilities."""

    def smoothed_match_count(condition: str) -> Column:
        return F.expr(
            f"zeroifnull(sum(match_probability) FILTER (WHERE {condition})) + 1"
        )

    level_counts = (
        F.array(
            *(smoothed_match_count(f"{field} = '{level}'") for level in levels)
        ).alias(field)
        for field, levels in _OUTCOMES.items()
    )
    counts = scored_pairs.agg(
        smoothed_match_count("true").alias("matches"), *level_counts
    ).first()
    rates = {
        field: {
            level: count / sum(counts[field])
            for level, count in zip(levels, counts[field])
        }
        for field, levels in _OUTCOMES.items()
    }
    return LinkageModel(2 * counts.matches / (num_addresses + 1), rates)


def fit_linkage(
    comparisons: DataFrame, num_addresses: int, most_passes: int = MAX_ITERATIONS
) -> LinkageModel:
    """Fit the model by expectation-maximisation, iterating until the agreement rates converge."""
    model = LinkageModel(
        0.1,
        {
            field: dict.fromkeys(levels, 1 / len(levels))
            for field, levels in _OUTCOMES.items()
        },
    )
    for _ in range(most_passes):
        prev_rates = model.agreement_rates
        model = _reestimate_model(
            model.score(comparisons, num_addresses), num_addresses
        )
        rates = model.agreement_rates
        deltas = (
            abs(rates[field][level] - prev_rates[field][level])
            for field in rates
            for level in rates[field]
        )
        if max(deltas) < _CONVERGENCE_TOLERANCE:
            return model
    raise RuntimeError(f"The linkage model did not settle in {most_passes} passes.")


def with_person(scored_pairs: DataFrame) -> DataFrame:
    """Add ``person``, the minimum email in each match's connected component; null below the match threshold."""
    scored_pairs = materialize(scored_pairs)
    is_match = F.col("match_probability") >= MATCH_THRESHOLD
    edges = scored_pairs.filter(is_match).selectExpr("email_a AS a", "email_b AS b")
    components = connected_components(
        edges.selectExpr("a AS node").distinct(), edges
    ).toDF("email_a", "person")
    joined = salted_join(
        scored_pairs, components, ["email_a"], ["email_b"], "left", lanes=2
    )
    return joined.withColumn("person", F.when(is_match, F.col("person")))


def customer_record_linkage(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return candidate email pairs with their field agreement levels and match probability.

    A person with many emails gets only enough pairs to connect them all, so a missing pair does not imply
    a non-match. Use ``score_address_pairs`` to score arbitrary pairs.
    """
    model_path = model_path or new_model_path(spark, "linkage")
    dataset = Dataset(spark, data_dir)
    versions = registrations(dataset.store_changes, dataset.customer_dump)
    num_addresses = versions.select("email").distinct().count()
    comparisons = compare_pairs(versions, _candidate_pairs(versions), num_addresses)
    fit_linkage(comparisons, num_addresses).save(spark, model_path)
    return with_person(
        LinkageModel.load(spark, model_path).score(comparisons, num_addresses)
    )


def score_address_pairs(
    spark: SparkSession, data_dir: str, address_pairs: DataFrame, saved_model: str
) -> DataFrame:
    """Compute the match probability of the given email pairs using a saved linkage model.

    Returns one row per distinct pair, with the email that sorts first as ``email_a``. The probability is null if
    the emails are equal or either was never registered.
    """
    dataset = Dataset(spark, data_dir)
    versions = registrations(dataset.store_changes, dataset.customer_dump)
    num_addresses = versions.select("email").distinct().count()
    requested = address_pairs.select("email_a", "email_b").dropna()
    pairs = requested = (
        requested.select(F.least(*requested.columns), F.greatest(*requested.columns))
        .toDF(*requested.columns)
        .distinct()
    )
    for side, other_side in ("ab", "ba"):
        side_versions = versions.select("email", "version").toDF(f"email_{side}", side)
        pairs = salted_join(
            pairs, side_versions, [f"email_{side}"], [f"email_{other_side}"], lanes=2
        )
    comparisons = compare_pairs(versions, pairs.select("a", "b"), num_addresses)
    return requested.join(
        LinkageModel.load(spark, saved_model).score(comparisons, num_addresses),
        requested.columns,
        "left",
    )
