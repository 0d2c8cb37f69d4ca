"""Successions of events: addresses over time, deliveries after reviews, days against their past."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketmart import functions as mf
from marketmart.operators.frames import write_and_read


def customer_address_history(dim_order: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Periods in which a person ordered to one zip prefix, with the first order's city and state.

    Orders go by purchase time, ties by ``order_id``; a return to an earlier prefix starts a new
    period.  Each period ends when the next one begins, the last one is open.
    """
    orders = (dim_order.where("order_purchase_timestamp is not null")
              .select("order_id", "customer_id", F.col("order_purchase_timestamp").alias("at"))
              .join(dim_customer.where("customer_zip_code_prefix is not null"), "customer_id"))
    person = Window.partitionBy("customer_unique_id").orderBy("at", "order_id")
    before = F.lag("customer_zip_code_prefix").over(person)
    periods = (orders.withColumn("moved", F.coalesce((before != F.col("customer_zip_code_prefix")).cast("int"), F.lit(1)))
               .withColumn("period_no", F.sum("moved").over(person))
               .groupBy("customer_unique_id", "period_no")
               .agg(F.min(F.struct("at", "order_id", F.col("customer_zip_code_prefix").alias("zip_code_prefix"),
                                   F.col("customer_city").alias("city"), F.col("customer_state").alias("state")))
                    .alias("first"), F.count("*").alias("order_count")))
    later = F.lead("first.at").over(Window.partitionBy("customer_unique_id").orderBy("period_no"))
    return periods.select("customer_unique_id", "period_no", "first.zip_code_prefix", "first.city", "first.state",
                          F.col("first.at").alias("valid_from"), later.alias("valid_to"), "order_count")


def next_deliveries(reviews: DataFrame, deliveries: DataFrame) -> DataFrame:
    """``reviews`` (seller_id, order_id, at, ...) with ``next_at``, the seller's earliest delivery
    after ``at`` of another order; null if there is none.

    ``deliveries`` holds each (seller_id, order_id) once, with ``at``.  Reviews and deliveries are
    sorted together, day by day, and each review sees the next two deliveries, of which one at most
    is its own order.  Days without enough of them look at the following days of the seller, of
    which there are as many as the time span has.  So a seller with a large share of all orders is
    spread over many tasks, and no review meets all deliveries.
    """
    event = F.struct("at", "order_id")
    day = F.to_date("at")
    seller_day = Window.partitionBy("seller_id", "day")
    # latest first, so that each window only looks back
    following = F.lag("event").over(seller_day.orderBy(F.desc("at"), F.desc("order_id")))
    coming = (deliveries.select("seller_id", day.alias("day"), event.alias("event"), "at", "order_id")
              .withColumn("pair", F.array("event", following)))
    rows = (reviews.select("*", day.alias("day"), F.lit(0).alias("kind"))
            .unionByName(coming.select("seller_id", "day", "at", "order_id", "pair", F.lit(1).alias("kind")),
                         allowMissingColumns=True))
    # a review comes before the deliveries of the same moment: those aren't later than it
    back = seller_day.orderBy(F.desc("at"), "kind").rowsBetween(Window.unboundedPreceding, 0)
    seen = rows.withColumn("soon", F.last("pair", ignorenulls=True).over(back)).where("kind = 0")

    firsts = coming.groupBy("seller_id", "day").agg(F.min(F.struct("at", "order_id", "pair")).alias("first"))
    days = (firsts.select("seller_id", "day", "first.pair")
            .unionByName(reviews.select("seller_id", day.alias("day")).distinct(), allowMissingColumns=True)
            .groupBy("seller_id", "day").agg(F.first("pair", ignorenulls=True).alias("pair")))
    by_day = Window.partitionBy("seller_id").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    after = F.last("pair", ignorenulls=True).over(by_day)
    # a day with one delivery is completed by the first of the next day with any
    full = days.withColumn("pair", F.when(F.col("pair").isNotNull(), F.slice(F.array_compact(
        F.concat("pair", F.coalesce(after, F.array().cast("array<struct<at:timestamp_ntz,order_id:string>>")))), 1, 2)))
    later = write_and_read(full.select("seller_id", "day", after.alias("later")), "later_deliveries")

    none = F.array().cast("array<struct<at:timestamp_ntz,order_id:string>>")
    others = F.filter(F.concat(F.coalesce("soon", none), F.coalesce("later", none)),
                      lambda x: x.isNotNull() & (x.order_id != F.col("order_id")))
    return (seen.join(later, ["seller_id", "day"], "left").withColumn("next_at", F.get(others, F.lit(0)).at)
            .select(*reviews.columns, "next_at"))


def seller_response_to_reviews(order_reviews: DataFrame, order_lines: DataFrame, dim_order: DataFrame) -> DataFrame:
    """Per seller, low reviews and the mean days to the seller's next delivered order.

    A review of a score of 1 or 2 counts for every seller of its order.
    """
    created = mf.parse_timestamp("review_creation_date")
    low = (order_reviews.where("review_score in (1, 2)").dropDuplicates(["src_line"])
           .select("order_id", "src_line", created.alias("at")).where("at is not null"))
    sold = write_and_read(order_lines.select("order_id", "seller_id").distinct(), "sold_orders")
    delivered = (dim_order.where("order_status = 'delivered' and order_delivered_customer_date is not null")
                 .select("order_id", F.col("order_delivered_customer_date").alias("at")))
    found = next_deliveries(low.join(sold, "order_id"), delivered.join(sold, "order_id"))
    micros = F.expr("timestampdiff(MICROSECOND, at, next_at)")
    return found.groupBy("seller_id").agg(
        F.count("*").alias("low_reviews"), F.count("next_at").alias("followed_reviews"),
        (F.avg(micros / 86_400_000_000)).alias("mean_days"))


def daily_sales_anomalies(fact_order_item: DataFrame, window: int = 28, limit: float = 3) -> DataFrame:
    """Item revenue per calendar day against the mean and deviation of the ``window`` days before.

    Days without sales count as 0.  The windows run over one row per day of the time span.
    """
    sales = (fact_order_item.where("date_key is not null").groupBy("date_key")
             .agg(F.coalesce(F.sum("price"), F.lit(0)).cast("decimal(28,2)").alias("revenue"))
             .select(F.to_date(F.col("date_key").cast("string"), "yyyyMMdd").alias("day"), "revenue"))
    last = F.lead("day").over(Window.orderBy("day"))
    # every day with sales brings the days without any up to the next one
    calendar = (sales.withColumn("until", F.coalesce(F.date_sub(last, 1), "day"))
                .select(F.explode(F.sequence("day", "until")).alias("date"), "day", "revenue")
                .select(F.col("date").alias("day"), F.when(F.col("date") == F.col("day"), F.col("revenue"))
                        .otherwise(F.lit(0)).cast("decimal(28,2)").alias("revenue")))
    before = Window.orderBy("day").rowsBetween(-window, -1)
    value = F.col("revenue").cast("double")
    full = F.count("*").over(before) == window
    return (calendar.withColumn("baseline_mean", F.when(full, F.avg(value).over(before)))
            .withColumn("baseline_std", F.when(full, F.stddev_samp(value).over(before)))
            .withColumn("is_anomaly", F.coalesce(
                F.abs(value - F.col("baseline_mean")) > limit * F.col("baseline_std"), F.lit(False))))


def late_delivery_causes(days_late: DataFrame, dim_order: DataFrame, order_lines: DataFrame) -> DataFrame:
    """For each late order, the hours from the latest shipping limit to the hand-over to the carrier.

    ``seller_late`` tells whether the hand-over came after the limit; both are null where one of
    the two times is missing.
    """
    limits = order_lines.groupBy("order_id").agg(F.max(mf.parse_timestamp("shipping_limit_date")).alias("limit"))
    handed = dim_order.select("order_id", F.col("order_delivered_carrier_date").alias("handed"))
    hours = F.expr("timestampdiff(MICROSECOND, limit, handed)") / 3_600_000_000
    return (days_late.where("days_late > 0").select("order_id", "days_late")
            .join(handed, "order_id").join(limits, "order_id", "left")
            .select("order_id", "days_late", hours.alias("handover_delay_hours"), (hours > 0).alias("seller_late")))


def order_backlog_daily(orders: DataFrame) -> DataFrame:
    """Orders waiting at the end of each day for approval, for the carrier or on their way.

    ``orders`` holds the current state of each order.  An order enters and leaves each state on at
    most one day, so the backlog is the running sum of entries less exits, over one row per day.
    """
    never = F.lit("9999-12-31").cast("date")
    at = lambda c: F.coalesce(F.to_date(c), never)
    bought, approved, carried, delivered = (at(f"order_{c}") for c in (
        "purchase_timestamp", "approved_at", "delivered_carrier_date", "delivered_customer_date"))
    counted = orders.where("""order_purchase_timestamp is not null and order_status not in ('canceled', 'unavailable')
        and (order_status != 'delivered' or order_delivered_customer_date is not null)""")
    stays = {"awaiting_approval": (bought, F.least(approved, carried, delivered)),
             "awaiting_carrier": (F.greatest(bought, approved), F.least(carried, delivered)),
             "in_transit": (F.greatest(bought, carried), delivered)}
    changes = F.array(*[F.struct(F.lit(state).alias("state"), begin.alias("begin"), end.alias("end"))
                        for state, (begin, end) in stays.items()])
    moves = (counted.select(F.explode(changes).alias("stay")).where("stay.begin < stay.end")
             .select("stay.state", F.explode(F.array(F.struct(F.col("stay.begin").alias("day"), F.lit(1).alias("n")),
                                                     F.struct(F.col("stay.end").alias("day"), F.lit(-1).alias("n")))).alias("move"))
             .groupBy("move.day").agg(*[F.sum(F.when(F.col("state") == s, F.col("move.n"))).alias(s) for s in stays]))
    span = counted.agg(F.min(bought).alias("first"), F.max(bought).alias("last"))
    days = span.where("first is not null").select(F.explode(F.sequence("first", "last")).alias("day"))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return days.join(moves, "day", "left").select("day", *[F.coalesce(F.sum(s).over(so_far), F.lit(0)).alias(s) for s in stays])


def repeat_purchase_curve(people_orders: DataFrame) -> DataFrame:
    """Share of buyers who have ordered again within so many days of their first order.

    People with a single order have waited until the latest order of all, and count as long as
    that (a Kaplan-Meier estimate).  ``people_orders`` has customer_unique_id, order_id and
    order_purchase_timestamp.  People are counted by day first, so the running products cover one
    row per number of days.
    """
    last = people_orders.agg(F.max("order_purchase_timestamp")).first()[0]
    person = Window.partitionBy("customer_unique_id").orderBy("order_purchase_timestamp", "order_id")
    firsts = (people_orders.withColumn("second", F.lead("order_purchase_timestamp").over(person))
              .withColumn("place", F.row_number().over(person)).where("place = 1"))
    until = F.coalesce("second", F.lit(last).cast("timestamp_ntz"))
    waited = F.floor(mf.days_between(F.col("order_purchase_timestamp"), until)).cast("int")
    days = firsts.groupBy(waited.alias("day")).agg(F.count("*").alias("people"), F.count("second").alias("returned"))
    at_risk = F.sum("people").over(Window.orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, 0))
    left = F.product(1 - F.col("returned") / F.col("at_risk")).over(
        Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0))
    return (days.withColumn("at_risk", at_risk).where("returned > 0")
            .select("day", "at_risk", "returned", (1 - left).alias("returned_share")))


def totals_before(sales: DataFrame, events: DataFrame, values: list[str]) -> DataFrame:
    """``sales`` (seller_id, at, ...) with the sums of ``values`` over the seller's ``events``
    (seller_id, at, values) strictly before ``at``.

    Sums run within a day of a seller, on top of the sums of all days before, so a seller with a
    large share of all orders is spread over many tasks.
    """
    day = F.to_date("at").alias("day")
    daily = events.groupBy("seller_id", day).agg(*[F.sum(v).alias(v) for v in values])
    days = (daily.unionByName(sales.select("seller_id", day).distinct(), allowMissingColumns=True)
            .groupBy("seller_id", "day").agg(*[F.sum(v).alias(v) for v in values]))
    earlier = Window.partitionBy("seller_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    before = write_and_read(days.select("seller_id", "day", *[F.sum(v).over(earlier).alias(f"{v}_until") for v in values]),
                            "daily_totals")
    # a sale comes before the events of the same moment
    rows = sales.select("*", day, F.lit(0).alias("kind")).unionByName(
        events.select("seller_id", "at", *values, day, F.lit(1).alias("kind")), allowMissingColumns=True)
    so_far = Window.partitionBy("seller_id", "day").orderBy("at", "kind").rowsBetween(Window.unboundedPreceding, 0)
    seen = rows.select(*sales.columns, "day", "kind", *[F.sum(v).over(so_far).alias(v) for v in values]).where("kind = 0")
    total = lambda v: F.coalesce(v, F.lit(0)) + F.coalesce(f"{v}_until", F.lit(0))
    return seen.join(before, ["seller_id", "day"], "left").select(*sales.columns, *[total(v).alias(v) for v in values])


def seller_record_at_purchase(order_lines: DataFrame, dim_order: DataFrame, days_late: DataFrame,
                              order_reviews: DataFrame) -> DataFrame:
    """Deliveries, late share and reviews of a seller's other orders, as known when an order was placed."""
    sold = write_and_read(order_lines.select("order_id", "seller_id").distinct(), "sold_orders")
    bought = dim_order.select("order_id", F.col("order_purchase_timestamp").alias("at")).where("at is not null")
    created = mf.parse_timestamp("review_creation_date")
    reviews = (order_reviews.dropDuplicates(["src_line"]).where("review_score is not null")
               .select("order_id", created.alias("at"), F.lit(1).alias("reviews"), F.col("review_score").alias("score"))
               .where("at is not null"))
    deliveries = (days_late.join(dim_order.select("order_id", F.col("order_delivered_customer_date").alias("at")), "order_id")
                  .select("order_id", "at", F.lit(1).alias("delivered"), (F.col("days_late") > 0).cast("int").alias("late")))
    events = deliveries.unionByName(reviews, allowMissingColumns=True)
    values = ["delivered", "late", "reviews", "score"]
    # what the order's own events add is taken off again
    own = (events.join(bought.withColumnRenamed("at", "bought"), "order_id").where("at < bought")
           .groupBy("order_id").agg(*[F.sum(v).alias(f"own_{v}") for v in values]))
    found = totals_before(sold.join(bought, "order_id"), events.join(sold, "order_id"), values).join(own, "order_id", "left")
    n = {v: F.col(v) - F.coalesce(f"own_{v}", F.lit(0)) for v in values}
    return found.select("order_id", "seller_id", n["delivered"].alias("delivered_before"),
                        F.try_divide(n["late"], n["delivered"]).alias("late_share_before"),
                        n["reviews"].alias("reviews_before"), F.try_divide(n["score"], n["reviews"]).alias("avg_score_before"))
