"""How many customers come, how they come back and what they buy in turn."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storepulse.functions import day_grain, month_grain, month_index, parse_order_time
from storepulse.sources.tables import materialize

#: Base-2 logarithm of a sketch's buckets: an error of about 0.8 %, and 16 KB at most.
SKETCH_SIZE = 14
#: Longest sequence that is looked for; none is longer than this.
ANY_LENGTH = 2**31 - 1


def customer_cohort_retention(sales: DataFrame) -> DataFrame:
    """For the customers won in each month, how many bought again in each later month.

    A customer is active in a month with any sale or return. Only one row for each customer
    and month is put in order; messages are reduced to these before the shuffle.
    """
    # A time that can't be parsed gives no row. A filter would parse each time once more.
    month = F.explode(F.array_compact(F.array(month_grain(parse_order_time("OrderTime")))))
    active = sales.where("CustomerID is not null").select("CustomerID", month.alias("month")).distinct()
    won = active.withColumn("cohort_month", F.min("month").over(Window.partitionBy("CustomerID")))
    since = (month_index("month") - month_index("cohort_month")).cast("int")
    counts = won.groupBy("cohort_month", since.alias("months_since")).agg(F.count(F.lit(1)).alias("active_customers"))
    # All customers of a cohort are active in its first month.
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    sized = counts.withColumn("cohort_size", size)
    return sized.select("cohort_month", "months_since", "cohort_size", "active_customers", (F.col("active_customers") / F.col("cohort_size")).alias("retention"))


def daily_customer_sketches(sales: DataFrame) -> DataFrame:
    """One mergeable sketch of the customers for each day and region.

    Sales without a customer or a parsable time are left out. A NULL region is one of its own.
    """
    bought = sales.select(day_grain(parse_order_time("OrderTime")).alias("day"), "Region", "CustomerID").where("CustomerID is not null and day is not null")
    # A sketch skips empty texts, which are customer IDs like others here.
    customer = F.concat(F.lit("="), "CustomerID")
    return bought.groupBy("day", "Region").agg(F.hll_sketch_agg(customer, SKETCH_SIZE).alias("customers"))


def customer_reach_by_period(sketches: DataFrame) -> DataFrame:
    """The estimated number of different customers in each month, quarter and year, by region
    and over all regions, from ``daily_customer_sketches`` alone."""
    periods = F.array(*(F.struct(F.lit(p).alias("period"), F.trunc("month", p).alias("period_start")) for p in ("month", "quarter", "year")))
    levels = F.array(
        F.struct(F.lit("region").alias("level"), "Region"),
        F.struct(F.lit("all").alias("level"), F.lit(None).cast("string").alias("Region")),
    )
    # Quarters, years and the whole are merged from months, which are few.
    months = sketches.groupBy(F.trunc("day", "month").alias("month"), "Region").agg(F.hll_union_agg("customers").alias("customers"))
    placed = months.select("customers", "Region", F.explode(periods).alias("p")).select("customers", "p.*", F.explode(levels).alias("l"))
    merged = placed.select("customers", "period", "period_start", "l.*").groupBy("period", "period_start", "level", "Region")
    return merged.agg(F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("approx_customers"))


def customer_purchase_sequences(sales: DataFrame, scratch: str, percent: int = 3) -> DataFrame:
    """Sequences of two or more products that at least ``percent`` % of the customers bought in
    this order, each at a later instant than the one before.

    ``sales`` has one row for each order. Those without an order, customer, product or
    parsable time are left out. Products bought at one instant have no order. Without
    customers there are no sequences.
    """
    bought = sales.select("OrderID", "CustomerID", "Product", parse_order_time("OrderTime").alias("at")).dropna()
    instants = bought.groupBy("CustomerID", "at").agg(F.sort_array(F.collect_set("Product")).alias("products"))
    in_order = F.sort_array(F.collect_list(F.struct("at", "products")))
    histories = materialize(instants.groupBy("CustomerID").agg(in_order["products"].alias("sequence")).select("sequence"), scratch)
    customers = histories.count()
    # The exact limit is applied below, as a share times a count is rounded.
    miner = PrefixSpan(minSupport=max(0.0, percent / 100 - 1e-9), maxPatternLength=ANY_LENGTH)
    found = miner.findFrequentSequentialPatterns(histories).where(F.size("sequence") > 1)
    one_each = found.where(F.forall("sequence", lambda products: F.size(products) == 1) & (F.col("freq") * 100 >= percent * customers))
    return one_each.select(F.flatten("sequence").alias("products"), F.col("freq").alias("customers"), (F.col("freq") / customers).alias("support"))


# Reference SQL (DuckDB).
CUSTOMER_COHORT_RETENTION_SQL = """
SELECT cohort_month, months_since, cohort_size, active_customers, active_customers / cohort_size AS retention
FROM (WITH active AS (SELECT DISTINCT CustomerID, sp_month(t) AS month
                      FROM (SELECT CustomerID, sp_parse_time(OrderTime) AS t FROM sales)
                      WHERE CustomerID IS NOT NULL AND t IS NOT NULL),
           won AS (SELECT CustomerID, min(month) AS cohort_month FROM active GROUP BY CustomerID),
           sizes AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM won GROUP BY cohort_month)
      SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since,
             cohort_size, COUNT(*) AS active_customers
      FROM active JOIN won USING (CustomerID) JOIN sizes USING (cohort_month)
      GROUP BY 1, 2, 3)"""
