"""Customer reports: which record was in force when, how well customers are retained, and how many are active."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.dates import date_literal
from starloom.plans.gold import star
from starloom.plans.quality.rules import SALES_DATES_FROM, SALES_DATES_TO
from starloom.plans.silver import entities as E

HISTORY_COLUMNS = ("customer_sk", "customer_id", "customer_key", "first_name", "last_name", "marital_status", "gender",
                   "birth_date", "valid_from", "valid_to", "is_current", "records")

ACTIVE_DAYS = 28


def customer_validity(dim_customers: DataFrame) -> DataFrame:
    """Each customer record with the days on which it was in force.

    A record holds from its created_date (NULL: since ever) to the day before
    the customer's next one. Of records created on one day, the one with the
    highest surrogate is shown. Rows without a customer id are unrelated
    people, so each stays as it is, outside the window over ids.
    """
    records = dim_customers.withColumnRenamed("created_date", "valid_from")
    others = [c for c in records.columns if c not in ("customer_id", "valid_from", "customer_sk")]
    shown = (
        records.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "valid_from")
        .agg(F.max(F.struct("customer_sk", *others)).alias("_shown"), F.count(F.lit(1)).alias("records"))
        .select("customer_id", "valid_from", "_shown.*", "records")
    )
    following = F.lead("valid_from").over(Window.partitionBy("customer_id").orderBy(F.asc_nulls_first("valid_from")))
    known = shown.withColumn("valid_to", F.date_sub(following, 1)).withColumn("is_current", F.col("valid_to").isNull())
    unknown = records.where(F.col("customer_id").isNull()).withColumns(
        {"valid_to": F.lit(None).cast("date"), "is_current": F.lit(True), "records": F.lit(1).cast("bigint")}
    )
    return known.select(*HISTORY_COLUMNS).unionByName(unknown.select(*HISTORY_COLUMNS))


def customer_history(spark: SparkSession, folder: str) -> DataFrame:
    return customer_validity(star.dim_customers(spark, folder))


def cohort_retention(sales: DataFrame) -> DataFrame:
    """Of the customers who first ordered in a month, how many order again in later months.

    Lines without a customer or with an order date outside the accepted range
    are left out. Lines are reduced to one row per customer and month first.
    """
    accepted = F.col("order_date").between(date_literal(SALES_DATES_FROM), date_literal(SALES_DATES_TO))
    monthly = (
        sales.where(F.col("customer_id").isNotNull() & accepted)
        .groupBy("customer_id", F.trunc("order_date", "month").alias("month"))
        .agg(F.sum("sales_amount").alias("revenue"))
        .withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
    )
    since = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    active = monthly.groupBy("cohort_month", since.alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers"), F.sum("revenue").alias("revenue")
    )
    # Every customer of a cohort is active in its first month, and no later month has more.
    size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return active.withColumn("cohort_size", size).select(
        "cohort_month", "months_since", "cohort_size", "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"), "revenue",
    )


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return cohort_retention(E.silver_sales(spark, folder))


def active_customers(sales: DataFrame, days: int = ACTIVE_DAYS) -> DataFrame:
    """For every day from the first order to the last, how many customers ordered within the last ``days`` days.

    An order makes its customer active for ``days`` days. Orders that follow in
    that time prolong it, so only the days on which a customer becomes active
    and inactive are counted, and added up over the calendar.
    """
    accepted = F.col("order_date").between(date_literal(SALES_DATES_FROM), date_literal(SALES_DATES_TO))
    ordered = sales.where(F.col("customer_id").isNotNull() & accepted).select("customer_id", F.col("order_date").alias("day"))
    own = Window.partitionBy("customer_id").orderBy("day")
    gaps = ordered.distinct().select(
        "day", F.datediff("day", F.lag("day").over(own)).alias("since"), F.datediff(F.lead("day").over(own), "day").alias("until"))
    changes = gaps.select(F.explode(F.array(
        F.struct("day", F.when(F.coalesce("since", F.lit(days + 1)) > days, 1).otherwise(0).alias("change")),
        F.struct(F.date_add("day", days).alias("day"), F.when(F.coalesce("until", F.lit(days + 1)) > days, -1).otherwise(0)
                 .alias("change")))).alias("at")).select("at.*").where("change <> 0")
    # One row a day from here on.
    daily = changes.groupBy("day").agg(F.sum("change").alias("change"))
    span = ordered.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first IS NOT NULL")
    calendar = span.select(F.explode(F.sequence("first", "last")).alias("day"))
    return calendar.join(daily, "day", "left").select(
        "day", F.sum(F.coalesce("change", F.lit(0))).over(Window.orderBy("day")).alias("active_customers"))


def rolling_active_customers(spark: SparkSession, folder: str) -> DataFrame:
    return active_customers(E.silver_sales(spark, folder))
