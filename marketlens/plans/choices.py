"""Headline cards for every single slicer choice, and the words that mark each seller's reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.dates import in_period, shift_back
from marketlens.functions.rounding import money, ratio
from marketlens.operators.warehouse import Warehouse
from marketlens.params import CANCELLED_STATUSES, DEFAULT_MIN_REVIEWS, DEFAULT_PERIOD, DELIVERED, Filters, Period
from marketlens.plans.slicing import Slicer

#: Slicers with the dimension column that lists their members.
SLICERS = {
    "category": ("dim_product", "category"),
    "customer_state": ("dim_customer", "most_recent_customer_state"),
    "seller_state": ("dim_seller", "seller_state"),
}


def cards_by_slicer_choice(wh: Warehouse, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """The headline cards as each single choice in each slicer shows them.

    One row per slicer and member, those without sales included; NULL is no member. The lines
    are read once: each order's lines are summed by their three members, and one order then
    counts for each of them. On-time rate and review score come from orders, which category
    and seller state don't reach, so these two slicers show the same figure on every row.
    """
    before = shift_back(period, 1)
    both = Period(min(before.start, period.start), max(before.end, period.end))
    lines = Slicer(wh, Filters(period=both)).lines([*SLICERS])
    order = ["order_id", "customer_unique_id", "order_status", "purchase_date"]
    per_order = lines.groupBy(*order, *SLICERS).agg(F.sum("price").alias("price"))
    members = F.explode(F.array(*(F.struct(F.lit(name).alias("slicer"), F.col(name).alias("member")) for name in SLICERS)))
    chosen = per_order.select(*order, "price", members.alias("choice")).select(*order, "price", "choice.*").where("member is not null")
    now, delivered = in_period(F.col("purchase_date"), period), F.col("order_status") == DELIVERED
    earlier = in_period(F.col("purchase_date"), before)
    per_person = (
        chosen.groupBy("slicer", "member", *order)
        .agg(F.sum("price").alias("price"))
        .groupBy("slicer", "member", "customer_unique_id")
        .agg(
            F.sum(F.when(now & delivered, F.col("price"))).alias("revenue"),
            F.sum(F.when(earlier & delivered, F.col("price"))).alias("before"),
            F.count_if(now & delivered).alias("orders"),
            F.count_if(now).alias("carried"),
            F.count_if(now & F.col("order_status").isin(*CANCELLED_STATUSES)).alias("cancelled"),
        )
    )
    sales = per_person.groupBy("slicer", "member").agg(
        *(F.sum(name).alias(name) for name in ("revenue", "before", "orders", "carried", "cancelled")), F.count_if(F.col("orders") > 0).alias("people")
    )

    reviews = wh.fact_reviews.groupBy("order_id").agg(F.count("*").alias("reviews"), F.sum("review_score").alias("score"))
    orders = Slicer(wh, Filters(period=period)).delivered_orders(["customer_state"]).join(reviews, "order_id", "left")
    # One scan gives the figures of each state and, where `every` is 1, of all orders.
    figures = orders.rollup("customer_state").agg(
        F.grouping("customer_state").alias("every"),
        ratio(F.count_if(F.col("is_late") == 0), F.count("*")).alias("on_time_delivery_rate"),
        ratio(F.sum("score"), F.sum("reviews")).alias("average_review_score"),
    )
    listed = [
        getattr(wh, table).where(F.col(column).isNotNull()).select(F.lit(name).alias("slicer"), F.col(column).alias("member")).distinct()
        for name, (table, column) in SLICERS.items()
    ]
    every_member = listed[0].unionByName(listed[1]).unionByName(listed[2])
    by_state = F.col("slicer") == "customer_state"
    reached = F.when(by_state, (F.col("every") == 0) & (F.col("customer_state") == F.col("member"))).otherwise(F.col("every") == 1)
    count = {name: F.coalesce(name, F.lit(0)).cast("long") for name in ("orders", "people")}
    # A few figures per state at most, so they go to every task.
    return every_member.join(sales, ["slicer", "member"], "left").join(F.broadcast(figures), reached, "left").select(
        "slicer",
        "member",
        money(F.col("revenue")).alias("total_revenue"),
        count["orders"].alias("total_orders"),
        ratio(F.col("revenue"), F.col("orders")).alias("average_order_value"),
        count["people"].alias("active_customers"),
        "on_time_delivery_rate",
        ratio(F.coalesce("revenue", F.lit(0)) - F.col("before"), F.col("before")).alias("revenue_mom_change"),
        "average_review_score",
        ratio(F.col("cancelled"), F.col("carried")).alias("seller_cancellation_rate"),
    )


def seller_review_words(
    wh: Warehouse, order_reviews: DataFrame, filters: Filters = Filters(period=DEFAULT_PERIOD), min_reviews: int = DEFAULT_MIN_REVIEWS, words: int = 10
) -> DataFrame:
    """The words most over-represented in each seller's review messages.

    ``order_reviews`` are the raw reviews, which hold the messages. A comment is a valid review
    of an order with selected lines whose message holds a word: a longest run of Unicode letters and
    combining marks, in lower case. It belongs once to each seller of its order and counts a
    word once. A word's share among a seller's comments is compared with its share among all
    comments; as the latter has one denominator, whole numbers decide the order exactly.
    Sellers need ``min_reviews`` different reviews, with or without a message.
    """
    bridge = Slicer(wh, filters).bridge(["seller_id"], columns=("order_id",))
    reviewed = bridge.join(wh.fact_reviews.select("order_id", "review_id"), "order_id")
    sellers = reviewed.groupBy("seller_id").agg(F.count_distinct("review_id").alias("reviews")).where(F.col("reviews") >= min_reviews).select("seller_id")

    found = F.array_distinct(F.regexp_extract_all(F.lower("review_comment_message"), F.lit(r"[\p{L}\p{M}]+"), F.lit(0)))
    comments = order_reviews.where(F.col("review_score").between(1, 5)).select("order_id", found.alias("words")).where(F.size("words") > 0)
    # One row per order, however many sellers it has: its comments, each with its words.
    selected = comments.join(bridge.groupBy("order_id").agg(F.collect_set("seller_id").alias("sellers")), "order_id")
    everywhere = selected.select(F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("n_everywhere"))
    total = selected.agg(F.count("*").alias("all_comments"))
    by_seller = selected.select(F.explode("sellers").alias("seller_id"), "words").join(sellers, "seller_id")
    counts = by_seller.groupBy("seller_id").agg(F.count("*").alias("seller_comments"))
    per_word = by_seller.select("seller_id", F.explode("words").alias("word")).groupBy("seller_id", "word").agg(F.count("*").alias("comments"))

    wide = {name: F.col(name).cast("decimal(18,0)") for name in ("comments", "all_comments", "n_everywhere", "seller_comments")}
    excess = wide["comments"] * wide["all_comments"] - wide["n_everywhere"] * wide["seller_comments"]
    rank = F.row_number().over(Window.partitionBy("seller_id").orderBy(F.desc("excess"), "word"))
    return (
        per_word.join(everywhere, "word").join(counts, "seller_id").crossJoin(total)
        .withColumn("excess", excess)
        .withColumn("word_rank", rank)
        .where(F.col("word_rank") <= words)
        .select(
            "seller_id", "word_rank", "word", "comments", ratio(F.col("comments"), F.col("seller_comments")).alias("share"),
            ratio(F.col("n_everywhere"), F.col("all_comments")).alias("marketplace_share"),
        )
    )
