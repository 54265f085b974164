"""What the message sender's log says about messages and chats.

The log holds one row per step of a message.  Everything here is an aggregate
per message or per chat, combined before the shuffle, so neither the order of
the log nor one very busy chat matters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MESSAGE = ["message_id", "run_id", "chat_id"]
#: One try and three retries.
MOST_TRIES = 4

SENT = "status = 'sent'"
FAILED = "status = 'failed'"


def _ever(condition: Column) -> Column:
    return F.coalesce(F.bool_or(condition), F.lit(False))


def message_states(delivery_log: DataFrame) -> DataFrame:
    """One row per message: its deliveries, tries and whether it must still go out.

    Log rows repeated exactly count once.  A message is ``waiting`` while it was
    never sent, has tries left and no error that a retry cannot mend (a chat that
    forbids it, a request that is wrong).  ``last_error`` is that of the newest try.
    """
    final = F.expr(FAILED) & (F.col("error").startswith("Forbidden") | F.col("error").startswith("Bad Request"))
    states = delivery_log.distinct().groupBy(*MESSAGE).agg(
        F.count_if(F.expr(SENT)).alias("deliveries"),
        F.min(F.when(F.expr(SENT), F.col("logged_at"))).alias("delivered_at"),
        F.count_if(F.expr(FAILED)).alias("tries"),
        _ever(final).alias("_final"),
        F.min("logged_at").alias("first_logged"),
        F.max(F.when(F.expr(FAILED), F.col("logged_at"))).alias("last_try"),
        F.max(F.when(F.expr(FAILED), F.struct("logged_at", "error")))["error"].alias("last_error"))
    waiting = (F.col("deliveries") == 0) & (F.col("tries") < MOST_TRIES) & ~F.col("_final")
    return states.withColumn("waiting", waiting).drop("_final")


def resend_undelivered(states: DataFrame) -> DataFrame:
    """The messages that must be sent (again)."""
    return states.where("waiting").select(*MESSAGE, "tries", "first_logged", "last_try")


def given_up(states: DataFrame) -> DataFrame:
    """The messages that were never sent and won't be, with their last error."""
    return states.where((F.col("deliveries") == 0) & ~F.col("waiting")).select(*MESSAGE, "tries", "last_error")


def delivery_report(states: DataFrame, fetch_runs: DataFrame) -> DataFrame:
    """Per run: messages delivered, waiting, given up and sent more than once,
    and the minutes from the fetch until each delivered message first went out."""
    runs = fetch_runs.select("run_id", "venue_id", "started_at")
    minutes = (F.unix_micros(F.col("delivered_at").cast("timestamp"))
               - F.unix_micros(F.col("started_at").cast("timestamp"))) / F.lit(6e7)
    delivered = F.col("deliveries") > 0
    return (states.join(runs, "run_id", "left").groupBy("venue_id", "run_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(delivered).alias("delivered"),
        F.count_if(F.col("waiting")).alias("waiting"),
        F.count_if(~delivered & ~F.col("waiting")).alias("given_up"),
        F.count_if(F.col("deliveries") > 1).alias("repeated"),
        F.avg(minutes).alias("mean_minutes"), F.max(minutes).alias("max_minutes")))


def unreachable_chats(delivery_log: DataFrame) -> DataFrame:
    """Chats that refused a message and received none since (chat_id, refused_at).

    A refusal says that the chat blocked the bot or doesn't exist.
    """
    refusal = F.expr(FAILED) & (F.col("error").startswith("Forbidden") | (F.col("error") == "Bad Request: chat not found"))
    chats = delivery_log.groupBy("chat_id").agg(F.max(F.when(refusal, F.col("logged_at"))).alias("refused_at"),
                                                F.max(F.when(F.expr(SENT), F.col("logged_at"))).alias("_sent"))
    return (chats.where(F.col("refused_at").isNotNull()
                        & (F.col("_sent").isNull() | (F.col("_sent") < F.col("refused_at")))).drop("_sent"))
