"""How loans are repaid: instalments settled per loan, and monthly moves between delay statuses."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskspark.functions.columns import is_missing

# A shortfall below half a cent is none.
SETTLED_WITHIN = 0.005


def settle_loans(payments: DataFrame) -> DataFrame:
    """One row per loan: how many instalments are paid in full, in part or not at all, and what is in arrears.

    Exact copies of a payment count once. Payments first settle their own instalment, so overpaying one
    never covers another. Every step aggregates partially before its shuffle, and none needs all of a loan's payments in one task.
    """
    known = payments.select([F.when(~is_missing(f.name, f.dataType), F.col(f.name)).alias(f.name) for f in payments.schema.fields]).distinct()
    instalments = known.groupBy("SK_ID_PREV", "NUM_INSTALMENT_NUMBER", "DAYS_INSTALMENT").agg(
        F.coalesce(F.max("AMT_INSTALMENT"), F.lit(0.0)).alias("due"), F.coalesce(F.sum("AMT_PAYMENT"), F.lit(0.0)).alias("paid"))
    lacking = F.col("due") - F.col("paid")
    settled = instalments.withColumn("shortfall", F.when(lacking >= SETTLED_WITHIN, lacking).otherwise(0.0))
    short = F.col("shortfall") > 0
    return settled.groupBy("SK_ID_PREV").agg(
        F.count(F.lit(1)).alias("instalments"),
        F.count_if(~short).alias("paid_in_full"),
        F.count_if(short & (F.col("paid") > 0)).alias("part_paid"),
        F.count_if(short & (F.col("paid") <= 0)).alias("unpaid"),
        F.sum("due").alias("amount_due"), F.sum("paid").alias("amount_paid"), F.sum("shortfall").alias("arrears"),
        F.min(F.when(short, F.col("DAYS_INSTALMENT"))).alias("oldest_arrears_day"))


def status_transitions(months: DataFrame) -> DataFrame:
    """How often credits go from one delay status to another within a month: from_status, to_status, transitions, share.

    Every month is counted as the start of its own successor and as the end of its predecessor's, so both
    ends of a transition meet in one aggregation, without a join or a window over a credit. Gaps aren't bridged.
    """
    status = F.coalesce("STATUS", F.lit("X"))
    nothing = F.lit(None).cast("string")
    ends = F.array(F.struct((F.col("MONTHS_BALANCE") + 1).alias("month"), status.alias("start"), nothing.alias("end")),
                   F.struct(F.col("MONTHS_BALANCE").alias("month"), nothing.alias("start"), status.alias("end")))
    moves = (months.where("MONTHS_BALANCE IS NOT NULL").select("SK_ID_BUREAU", F.explode(ends).alias("e"))
             .groupBy("SK_ID_BUREAU", "e.month").agg(F.min("e.start").alias("from_status"), F.min("e.end").alias("to_status"))
             .where("from_status IS NOT NULL AND to_status IS NOT NULL"))
    counts = moves.groupBy("from_status", "to_status").agg(F.count(F.lit(1)).alias("transitions"))
    return counts.withColumn("share", F.col("transitions") / F.sum("transitions").over(Window.partitionBy("from_status")))
