"""Linear regression of risk score on age, for the trend line of the risk graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fallwatch.functions.clock import parse_date, utc_date
from fallwatch.functions.people import age_in_years, is_plausible_age
from fallwatch.operators.customers import get_latest_customers
from fallwatch.operators.risk import READING_ORDER, readings
from fallwatch.operators.skew import salted_join
from fallwatch.sources.dataset import Dataset


def age_trend(scores: DataFrame, store_changes: DataFrame) -> DataFrame:
    """Return the least-squares fit of score on age as one row. The fit columns are null unless both vary."""
    birthdays = get_latest_customers(store_changes, ["birthDay"]).select(
        F.col("email").alias("customer"), parse_date(F.col("birthDay")).alias("born")
    )
    scores_with_age = salted_join(
        scores, birthdays, ["customer"], READING_ORDER
    ).select(
        "score", age_in_years(F.col("born"), utc_date(F.col("risk_time"))).alias("age")
    )
    both_vary = (F.min("age") < F.max("age")) & (F.min("score") < F.max("score"))
    regression_aggs = {
        "slope": F.regr_slope,
        "intercept": F.regr_intercept,
        "r_squared": F.regr_r2,
    }
    return scores_with_age.filter(is_plausible_age(F.col("age"))).agg(
        F.count("*").alias("readings"),
        *(
            F.when(both_vary, agg_fn("score", "age")).alias(name)
            for name, agg_fn in regression_aggs.items()
        ),
    )


def score_age_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress risk score on customer age."""
    dataset = Dataset(spark, data_dir)
    return age_trend(readings(dataset.risk_events), dataset.store_changes)
