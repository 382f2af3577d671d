"""Customer and courier chat: who writes first, how fast the other side answers.

Input: ``chat_messages`` (``index`` is the stored row position; one row per
message of a delivery order, sent by the customer, the courier or, rarely,
support) and ``chat_orders`` (``order_id, city_code``).

Messages of an order are ordered by ``(message_sent_time, index)``. Every
per-order summary is an aggregation: partial aggregates are combined on each
task before the shuffle, so a very busy order does not overload one task. Where
a value depends on the order's first message, the first message is found by an
aggregate and joined back (adaptive execution splits a skewed join partition).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.functions import seconds_between
from tablekit.operators.ordered import with_position, with_row_no
from tablekit.sources.sinks import replace_table
from tablekit.sources.tables import read_input

MESSAGE_COLUMNS = ("index", "order_id", "customer_id", "courier_id", "from_id",
                   "order_stage", "message_sent_time")


def _messages(spark: SparkSession, root: str) -> DataFrame:
    return read_input(spark, root, "chat_messages")


def _orders(spark: SparkSession, root: str) -> DataFrame:
    return read_input(spark, root, "chat_orders")


def _position_key() -> Column:
    return F.struct(F.col("message_sent_time").alias("t"), F.col("index").alias("i"))


def sender_role(from_id: Column, customer_id: Column) -> Column:
    """``customer`` when the sender is the order's customer, else ``courier``."""
    return F.when(from_id == customer_id, F.lit("customer")).otherwise(F.lit("courier"))


# --- per-order summaries --------------------------------------------------------------

def first_messages(messages: DataFrame) -> DataFrame:
    """Per order, the first message in time order: ``first`` struct of
    ``(t, i, from_id, customer_id)``."""
    return messages.groupBy("order_id").agg(F.min(F.struct(
        F.col("message_sent_time").alias("t"), F.col("index").alias("i"),
        F.col("from_id").alias("from_id"), F.col("customer_id").alias("customer_id"))).alias("first"))


def per_sender(messages: DataFrame) -> DataFrame:
    """One row per (order, sender): the sender's first message ``(t, i)`` and the
    customer of that message, the sender's last message with its stage, and the
    courier / customer message counts and first times. Computed with partial
    aggregation, so raw messages are never shuffled."""
    key = _position_key()
    by_courier = F.col("from_id") == F.col("courier_id")
    by_customer = F.col("from_id") == F.col("customer_id")
    return messages.groupBy("order_id", "from_id").agg(
        F.min(key).alias("first"),
        F.min_by(F.col("customer_id"), key).alias("first_customer_id"),
        F.max(F.struct(key.alias("k"), F.col("order_stage").alias("stage"))).alias("last"),
        F.count_if(by_courier).alias("courier_messages"),
        F.count_if(by_customer).alias("customer_messages"),
        F.min(F.when(by_courier, F.col("message_sent_time"))).alias("first_courier_time"),
        F.min(F.when(by_customer, F.col("message_sent_time"))).alias("first_customer_time"))


def _order_summary(senders: DataFrame) -> DataFrame:
    """Per order from the per-sender rows. The senders' first messages, sorted,
    give the order's first message and the first message by a different sender
    (the second entry); an order has only a handful of distinct senders."""
    firsts = F.array_sort(F.collect_list(F.struct(
        F.col("first.t").alias("t"), F.col("first.i").alias("i"), F.col("from_id").alias("from_id"),
        F.col("first_customer_id").alias("customer_id"))))
    return senders.groupBy("order_id").agg(
        firsts.alias("_firsts"),
        F.max("last").alias("last"),
        F.sum("courier_messages").cast("long").alias("courier_messages"),
        F.sum("customer_messages").cast("long").alias("customer_messages"),
        F.min("first_courier_time").alias("first_courier_time"),
        F.min("first_customer_time").alias("first_customer_time")) \
        .withColumn("first", F.get(F.col("_firsts"), 0)) \
        .withColumn("response_time", F.get(F.col("_firsts"), 1)["t"]).drop("_firsts")


def response_times(messages: DataFrame) -> DataFrame:
    """Orders answered by someone other than the first sender: first sender and
    time, the earliest message time from another sender, and the whole seconds
    between them (difference of whole epoch seconds)."""
    summary = _order_summary(per_sender(messages))
    return (summary.where(F.col("response_time").isNotNull())
            .select("order_id", F.col("first.from_id").alias("first_sender_id"),
                    F.col("first.t").alias("first_time"), "response_time",
                    seconds_between(F.col("first.t"), F.col("response_time")).cast("long")
                    .alias("response_seconds")))


def conversations(messages: DataFrame, orders: DataFrame, adjacent: bool = False) -> DataFrame:
    """One summary row per order, with the alphabetically first of its known cities.

    Default: the delay runs from the first message to the first message by a
    different sender, in whole seconds, and counts include every message; all
    of it comes from per-sender partial aggregates.
    ``adjacent=True``: the delay runs to the second message whoever sent it, in
    fractional seconds, and counts skip messages without an order stage; the
    order's first message is found by an aggregate and joined back.
    """
    if adjacent:
        per_order = _adjacent_summary(messages)
        delay = seconds_between(F.col("first.t"), F.col("second.t"), whole=False)
    else:
        per_order = _order_summary(per_sender(messages))
        delay = seconds_between(F.col("first.t"), F.col("response_time")).cast("long")
    cities = orders.groupBy("order_id").agg(F.min("city_code").alias("city_code"))
    return (per_order.join(cities, "order_id", "left")
            .select("order_id", "city_code", "first_courier_time", "first_customer_time",
                    F.col("courier_messages").cast("long").alias("courier_messages"),
                    F.col("customer_messages").cast("long").alias("customer_messages"),
                    sender_role(F.col("first.from_id"), F.col("first.customer_id")).alias("first_message_by"),
                    F.col("first.t").alias("conversation_started_at"),
                    delay.alias("first_response_seconds"),
                    F.col("last.k.t").alias("last_message_time"),
                    F.col("last.stage").alias("last_message_order_stage")))


def _adjacent_summary(messages: DataFrame) -> DataFrame:
    joined = messages.join(first_messages(messages), "order_id")
    key = _position_key()
    counted = F.col("order_stage").isNotNull()
    by_courier = F.col("from_id") == F.col("courier_id")
    by_customer = F.col("from_id") == F.col("customer_id")
    first_key = F.struct(F.col("first.t").alias("t"), F.col("first.i").alias("i"))
    return joined.groupBy("order_id").agg(
        F.min("first").alias("first"),
        F.min(F.when(by_courier, F.col("message_sent_time"))).alias("first_courier_time"),
        F.min(F.when(by_customer, F.col("message_sent_time"))).alias("first_customer_time"),
        F.count_if(by_courier & counted).alias("courier_messages"),
        F.count_if(by_customer & counted).alias("customer_messages"),
        F.max(F.struct(key.alias("k"), F.col("order_stage").alias("stage"))).alias("last"),
        F.min(F.when(key > first_key, key)).alias("second"))


def response_by_city(messages: DataFrame, orders: DataFrame) -> DataFrame:
    """Per city (NULL when the order has none): answered orders and the mean and
    exact median of the whole-second response delay. The median ranks delays
    over balanced ranges, so one large city is not gathered in one task."""
    from tablekit.operators.ordered import exact_quantiles_by
    cities = orders.groupBy("order_id").agg(F.min("city_code").alias("city_code"))
    delays = response_times(messages).join(cities, "order_id", "left").select("city_code", "response_seconds")
    stats = delays.groupBy("city_code").agg(F.count(F.lit(1)).alias("answered_orders"),
                                            F.avg("response_seconds").alias("mean_response_seconds"))
    median = exact_quantiles_by(delays.select("city_code", F.col("response_seconds").cast("double").alias("v")),
                                "city_code", "v", [0.5]).select(F.col("city_code").alias("_city"), "q0")
    return stats.join(median, F.col("city_code").eqNullSafe(F.col("_city")), "left").select(
        "city_code", "answered_orders", "mean_response_seconds", F.col("q0").alias("median_response_seconds"))


def stored_extreme(messages: DataFrame, last: bool = False) -> DataFrame:
    """Per order, the whole row with the smallest (or largest) stored index."""
    pick = F.max_by if last else F.min_by
    row = F.struct(*[F.col(c) for c in MESSAGE_COLUMNS])
    return messages.groupBy("order_id").agg(pick(row, F.col("index")).alias("m")) \
        .select(*[F.col(f"m.{c}").alias(c) for c in MESSAGE_COLUMNS])


# --- jobs -------------------------------------------------------------------------------

def chat_load(spark: SparkSession, root: str) -> DataFrame:
    """Store messages and orders as the ``chat_messages`` and ``chat_orders``
    tables, unchanged, replacing earlier versions; return the messages."""
    replace_table(_orders(spark, root), "chat_orders")
    return replace_table(_messages(spark, root).select(*MESSAGE_COLUMNS), "chat_messages")


def chat_orders_by_id(spark: SparkSession, root: str) -> DataFrame:
    """Orders with their 1-based position by order id (then city, NULL last)."""
    ranked = with_position(_orders(spark, root).select("order_id", "city_code"),
                           [F.col("order_id").asc(), F.col("city_code").asc_nulls_last()])
    return ranked.select("position", "order_id", "city_code")


def chat_orders_by_city(spark: SparkSession, root: str) -> DataFrame:
    """Orders with their 1-based position by city (NULL last), then order id."""
    ranked = with_position(_orders(spark, root).select("order_id", "city_code"),
                           [F.col("city_code").asc_nulls_last(), F.col("order_id").asc()])
    return ranked.select("position", "order_id", "city_code")


def chat_first_sender(spark: SparkSession, root: str) -> DataFrame:
    """Sender and role of the message with the smallest stored index."""
    m = _messages(spark, root)
    first = m.agg(F.min_by(F.struct("index", "order_id", "from_id", "customer_id"), F.col("index")).alias("m"))
    return first.where(F.col("m").isNotNull()).select(
        F.col("m.index").alias("index"), F.col("m.order_id").alias("order_id"),
        F.col("m.from_id").alias("from_id"),
        sender_role(F.col("m.from_id"), F.col("m.customer_id")).alias("sender_role"))


def chat_message_counts(spark: SparkSession, root: str) -> DataFrame:
    """Messages per (customer, order), both parties counted."""
    return (_messages(spark, root).groupBy("customer_id", "order_id")
            .agg(F.count(F.lit(1)).alias("messages")))


def chat_first_message(spark: SparkSession, root: str) -> DataFrame:
    """The stored row with the smallest index in each order."""
    return stored_extreme(_messages(spark, root))


def chat_last_message(spark: SparkSession, root: str) -> DataFrame:
    """The stored row with the largest index in each order (stored position, not time)."""
    return stored_extreme(_messages(spark, root), last=True)


def chat_response_time(spark: SparkSession, root: str) -> DataFrame:
    """Whole seconds from each order's first message to the first reply by another sender."""
    return response_times(_messages(spark, root))


def chat_conversations(spark: SparkSession, root: str, publish: bool = True) -> DataFrame:
    """Conversation summary per order, stored as the ``chat_conversations`` table."""
    out = conversations(_messages(spark, root), _orders(spark, root))
    return replace_table(out, "chat_conversations") if publish else out


def chat_conversations_adjacent(spark: SparkSession, root: str) -> DataFrame:
    """Conversation summary with the delay to the second message and staged-only counts."""
    return conversations(_messages(spark, root), _orders(spark, root), adjacent=True)


def chat_response_by_city(spark: SparkSession, root: str) -> DataFrame:
    """Answered orders and mean and median response seconds per city."""
    return response_by_city(_messages(spark, root), _orders(spark, root))


def row_numbering(spark: SparkSession, root: str) -> DataFrame:
    """Dense 0-based row index of all messages in time order (then index)."""
    numbered = with_row_no(_messages(spark, root).select("index", "order_id", "message_sent_time"),
                           ["message_sent_time", "index"])
    return numbered.select("row_no", "index", "order_id", "message_sent_time")


def stage_durations(messages: DataFrame) -> DataFrame:
    """Per order and stage: first and last message and the whole seconds between them."""
    stages = messages.where(F.col("order_stage").isNotNull()).groupBy("order_id", "order_stage").agg(
        F.min("message_sent_time").alias("first_time"), F.max("message_sent_time").alias("last_time"))
    return stages.withColumn("stage_seconds", seconds_between("first_time", "last_time").cast("long"))


def chat_stage_durations(spark: SparkSession, root: str) -> DataFrame:
    """Time spent in each stage of an order as seen in the chat."""
    return stage_durations(_messages(spark, root))
