"""What was the case at an instant: device states at sales, device incidents and the sales
they cost, and monthly sales as they were known when the month closed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storepulse.functions import anomaly_flag, day_grain, month_grain, normalize_store_id, parse_order_time
from storepulse.schemas import SALE_COLUMNS
from storepulse.sources.messages import parse_sale_messages

DELIVERY = ["enqueued_at", "hub_partition", "seq_no"]
#: Earlier weeks that tell what a store would have sold during an incident.
COMPARED_WEEKS = 4
#: Sums of amounts are subtracted from each other, so they are kept exact.
EXACT_AMOUNT = "decimal(28, 10)"


def first_sales(messages: DataFrame, fields: list[str] = SALE_COLUMNS) -> DataFrame:
    """Each OrderID's sale as first sent: by enqueue time, then hub partition and sequence number.

    All messages without an OrderID count as one order. Each task reduces its messages to one
    for each order before the shuffle. The delivery columns are kept, and of the sale only
    ``fields`` and the OrderID, so that tasks sort narrow rows.
    """
    sales = parse_sale_messages(messages, keep=DELIVERY)
    rest = [c for c in fields if c != "OrderID"]
    first = sales.groupBy("OrderID").agg(F.min(F.struct(*DELIVERY, *rest)).alias("first"))
    return first.select(*(f"first.{c}" for c in DELIVERY), "OrderID", *(f"first.{c}" for c in rest))


def device_state_at_sale(messages: DataFrame, readings: DataFrame) -> DataFrame:
    """Each sale with its store's latest reading instant up to then, and whether any reading
    of that instant was anomalous.

    Sales and readings of a store are put in order day by day, so a busy store is spread over
    many tasks. A sale before its day's first reading takes the last state of an earlier
    day, which is found among one row for each store and day.
    """
    sales = first_sales(messages, ["StoreID", "OrderTime"]).select("OrderID", normalize_store_id("StoreID").alias("store"), parse_order_time("OrderTime").alias("at")).where("at is not null")
    states = (
        readings.select(normalize_store_id("StoreID").alias("store"), parse_order_time("OrderTime").alias("at"), anomaly_flag("AnomalyFlag").alias("anomaly"))
        .where("store is not null and at is not null").groupBy("store", "at").agg(F.max("anomaly").alias("anomaly"))
        .select("store", "at", F.struct("at", "anomaly").alias("state"))
    )
    events = sales.withColumn("is_sale", F.lit(True)).unionByName(states.withColumn("is_sale", F.lit(False)), allowMissingColumns=True)
    events = events.withColumn("day", day_grain("at"))
    so_far = Window.partitionBy("store", "day").orderBy("at", "is_sale").rowsBetween(Window.unboundedPreceding, 0)
    placed = events.withColumn("state", F.last("state", ignorenulls=True).over(so_far)).where("is_sale")

    days = events.groupBy("store", "day").agg(F.max("state").alias("last"))
    earlier = Window.partitionBy("store").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    before = days.select("store", "day", F.last("last", ignorenulls=True).over(earlier).alias("before")).where("before is not null")
    state = F.coalesce("state", "before")
    return placed.join(before, ["store", "day"], "left").select(
        "OrderID", F.col("store").alias("StoreID_norm"), F.col("at").alias("OrderTime"),
        state["at"].alias("reading_time"), state["anomaly"].alias("anomaly"),
    )


def device_incidents(readings: DataFrame) -> DataFrame:
    """Each device's runs of anomalous instants, and the next instant after each, when the
    device had recovered; NULL while it is still failing. Instants without a parsable time
    don't count, and all readings of a device at one instant count as one."""
    instants = readings.select("DeviceID", parse_order_time("OrderTime").alias("at"), anomaly_flag("AnomalyFlag").alias("flag"))
    instants = instants.where("at is not null").groupBy("DeviceID", "at").agg(F.max("flag").alias("flag"))
    in_order = Window.partitionBy("DeviceID").orderBy("at")
    # A run is named by the number of normal instants before it.
    runs = instants.select("DeviceID", "at", "flag", F.sum(1 - F.col("flag")).over(in_order).alias("run"), F.lead("at").over(in_order).alias("next"))
    return runs.where("flag = 1").groupBy("DeviceID", "run").agg(
        F.min("at").alias("started_at"), F.max("at").alias("last_anomaly_at"), F.count(F.lit(1)).alias("anomalous_instants"),
        F.max(F.struct("at", "next")).getField("next").alias("recovered_at"),
    ).drop("run")


def incident_sales_impact(messages: DataFrame, readings: DataFrame) -> DataFrame:
    """Each incident with its store's sales until recovery, and the mean sales of the same
    hours one to four weeks earlier.

    An incident that goes on ends with the latest reading. Weeks that begin before the first
    sale aren't compared; without any the expectation is NULL. An amount beyond 10^18 counts
    as missing. The sales of a period are what the store had sold by its end less what it had
    by its start, so incidents aren't paired with sales. These totals are summed within
    each day and over days, which spreads a busy store over many tasks.
    """
    sold = first_sales(messages, ["StoreID", "OrderTime", "SalesAmount"]).select(
        normalize_store_id("StoreID").alias("store"), parse_order_time("OrderTime").alias("at"), F.col("SalesAmount").try_cast(EXACT_AMOUNT).alias("amount"),
    ).where("at is not null")
    stores = readings.groupBy("DeviceID").agg(F.min(normalize_store_id("StoreID")).alias("store")).where("store is not null")
    latest = readings.agg(F.max(parse_order_time("OrderTime"))).scalar()
    earliest = sold.agg(F.min("at")).scalar()

    incidents = device_incidents(readings).alias("i").join(stores.alias("s"), F.col("i.DeviceID").eqNullSafe(F.col("s.DeviceID")))
    incidents = incidents.select("i.DeviceID", "store", "started_at", F.coalesce("recovered_at", latest).alias("ended_at"))
    weeks = incidents.select("*", F.explode(F.sequence(F.lit(0), F.lit(COMPARED_WEEKS))).alias("week"))
    back = F.make_dt_interval(F.col("week") * 7)
    weeks = weeks.where((F.col("week") == 0) | (F.col("started_at") - back >= earliest))
    edges = F.array(*(F.struct((F.col(c) - back).alias("at"), F.lit(c == "ended_at").alias("is_end")) for c in ("started_at", "ended_at")))
    edges = weeks.select("*", F.explode(edges).alias("edge")).select("DeviceID", "store", "started_at", "ended_at", "week", "edge.*")

    amounts = sold.where("store is not null").groupBy("store", "at").agg(F.sum("amount").alias("amount"))
    events = amounts.withColumn("is_sale", F.lit(True)).unionByName(edges.withColumn("is_sale", F.lit(False)), allowMissingColumns=True)
    events = events.withColumn("day", day_grain("at"))
    # At one instant edges come first: sales at the start count, those at the end don't.
    so_far = Window.partitionBy("store", "day").orderBy("at", "is_sale").rowsBetween(Window.unboundedPreceding, 0)
    placed = events.withColumn("in_day", F.sum("amount").over(so_far)).where("not is_sale")
    earlier = Window.partitionBy("store").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = events.groupBy("store", "day").agg(F.sum("amount").alias("amount"))
    before = days.select("store", "day", F.sum("amount").over(earlier).alias("before"))

    def change(total: str, counted: Column) -> Column:
        signed = F.when(F.col("is_end"), F.col(total)).otherwise(-F.col(total))
        return F.coalesce(F.sum(F.when(counted, signed)).cast("double"), F.lit(0.0))

    now, compared = F.col("week") == 0, F.col("week") > 0
    return placed.join(before, ["store", "day"]).groupBy("DeviceID", "started_at", "ended_at", F.col("store").alias("StoreID_norm")).agg(
        (change("in_day", now) + change("before", now)).alias("sales"),
        F.try_divide(change("in_day", compared) + change("before", compared), F.count_if(compared & F.col("is_end"))).alias("expected_sales"),
    )


def month_close_restatements(messages: DataFrame) -> DataFrame:
    """Orders and sales per month and region as known when the month closed, and as known now.

    The latest message of an order decides its month, region and amount. A message counts at
    its month's close if it came before and the order's next one didn't; so one pass over
    each order's messages serves all months, and no month is compared with all messages.
    """
    sales = parse_sale_messages(messages, keep=DELIVERY).where("OrderID is not null").select(*DELIVERY, "OrderID", "Region", "SalesAmount", "OrderTime")
    following = F.lead("enqueued_at").over(Window.partitionBy("OrderID").orderBy(*DELIVERY))
    month = month_grain("at")
    known = sales.withColumns({"at": parse_order_time("OrderTime"), "next": following}).where("at is not null").withColumn("order_month", month)
    # 32 days after its first day a month has always ended, and the next one hasn't.
    close = month_grain(F.col("order_month") + F.expr("interval 32 days"))
    known = known.withColumns({
        "at_close": (F.col("enqueued_at") < close) & (F.col("next").isNull() | (F.col("next") >= close)), "now": F.col("next").isNull(),
    })
    sums = [
        measure.alias(f"{name}_{kind}") for flag, name in (("at_close", "closing"), ("now", "final"))
        for kind, measure in (("orders", F.count_if(flag)), ("sales", F.sum(F.when(F.col(flag), F.col("SalesAmount")))))
    ]
    return known.where("at_close or now").groupBy("order_month", "Region").agg(*sums)


# Reference SQL (DuckDB).
FIRST_SALES_SQL = """
SELECT *, sp_parse_time(OrderTime) AS t
FROM (SELECT *, row_number() OVER (PARTITION BY OrderID ORDER BY enqueued_at, hub_partition, seq_no) AS rn
      FROM parsed_messages)
WHERE rn = 1"""
DEVICE_STATE_AT_SALE_SQL = f"""
SELECT s.OrderID, s.store AS StoreID_norm, s.t AS OrderTime, r.t AS reading_time, r.anomaly
FROM (SELECT *, sp_store_norm(StoreID) AS store FROM ({FIRST_SALES_SQL}) WHERE t IS NOT NULL) s
ASOF LEFT JOIN (SELECT sp_store_norm(StoreID) AS store, sp_parse_time(OrderTime) AS t, max(sp_flag(AnomalyFlag)) AS anomaly
                FROM readings GROUP BY 1, 2 HAVING sp_parse_time(OrderTime) IS NOT NULL AND sp_store_norm(StoreID) IS NOT NULL) r
  ON s.store = r.store AND s.t >= r.t"""
DEVICE_INCIDENTS_SQL = """
SELECT DeviceID, min(t) AS started_at, max(t) AS last_anomaly_at, COUNT(*) AS anomalous_instants,
       recovered_at
FROM (SELECT a.DeviceID, a.t, a.flag,
             (SELECT min(n.t) FROM instants n WHERE n.DeviceID = a.DeviceID AND n.t > a.t AND n.flag = 0)
               AS recovered_at
      FROM instants a)
WHERE flag = 1 GROUP BY DeviceID, recovered_at"""
DEVICE_INCIDENTS_SQL = "SELECT * FROM (WITH instants AS (" + """
  SELECT DeviceID, sp_parse_time(OrderTime) AS t, max(sp_flag(AnomalyFlag)) AS flag
  FROM readings GROUP BY 1, 2 HAVING sp_parse_time(OrderTime) IS NOT NULL)""" + DEVICE_INCIDENTS_SQL + ")"
INCIDENT_SALES_IMPACT_SQL = f"""
SELECT * FROM (
WITH sold AS (SELECT sp_store_norm(StoreID) AS store, t, SalesAmount FROM ({FIRST_SALES_SQL}) WHERE t IS NOT NULL),
     stores AS (SELECT DeviceID AS device, min(sp_store_norm(StoreID)) AS store FROM readings GROUP BY DeviceID),
     incidents AS (SELECT DeviceID, started_at, store,
                          coalesce(recovered_at, (SELECT max(sp_parse_time(OrderTime)) FROM readings)) AS ended_at
                   FROM ({DEVICE_INCIDENTS_SQL}) JOIN stores ON DeviceID IS NOT DISTINCT FROM device WHERE store IS NOT NULL),
     weeks AS (SELECT *, started_at - to_days(CAST(7 * week AS INTEGER)) AS a, ended_at - to_days(CAST(7 * week AS INTEGER)) AS b
               FROM incidents, range(5) AS w(week)),
     sums AS (SELECT DeviceID, started_at, ended_at, weeks.store, week, coalesce(sum(SalesAmount), 0) AS amount
              FROM weeks LEFT JOIN sold ON sold.store = weeks.store AND t >= a AND t < b
              WHERE week = 0 OR a >= (SELECT min(t) FROM sold) GROUP BY ALL)
SELECT DeviceID, started_at, ended_at, store AS StoreID_norm, sum(amount) FILTER (week = 0) AS sales,
       avg(amount) FILTER (week > 0) AS expected_sales
FROM sums GROUP BY ALL)"""
MONTH_CLOSE_RESTATEMENTS_SQL = """
SELECT order_month, Region, SUM(closing) AS closing_orders, SUM(CASE WHEN closing = 1 THEN SalesAmount END) AS closing_sales,
       SUM(1 - closing) AS final_orders, SUM(CASE WHEN closing = 0 THEN SalesAmount END) AS final_sales
FROM (WITH m AS (SELECT *, sp_month(t) AS order_month
                 FROM (SELECT *, sp_parse_time(OrderTime) AS t FROM parsed_messages WHERE OrderID IS NOT NULL)),
           closes AS (SELECT DISTINCT order_month AS month, order_month + INTERVAL 1 MONTH AS close FROM m
                      WHERE order_month IS NOT NULL
                      UNION ALL SELECT NULL, TIMESTAMP '9999-01-01')
      SELECT CASE WHEN month IS NULL THEN 0 ELSE 1 END AS closing, month, order_month, Region, SalesAmount
      FROM (SELECT *, row_number() OVER (PARTITION BY close, OrderID
                                         ORDER BY enqueued_at DESC, hub_partition DESC, seq_no DESC) AS rn
            FROM closes JOIN m ON enqueued_at < close)
      WHERE rn = 1 AND order_month IS NOT NULL AND (month IS NULL OR month = order_month))
GROUP BY order_month, Region"""
