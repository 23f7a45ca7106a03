"""What applicants already owe each month, set against their income."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskspark.functions.columns import with_known_values

KEY = "SK_ID_CURR"
DAYS_A_MONTH = 30
# Months over which a debt without an end date is taken to be repaid.
MONTHS_WITHOUT_END = 12


def _total(amount: Column) -> Column:
    return F.sum(F.greatest(F.coalesce(amount, F.lit(0.0)), F.lit(0.0)))


def monthly_burden(applications: DataFrame, bureau: DataFrame, earlier: DataFrame, cards: DataFrame) -> DataFrame:
    """Per application: income, the instalment requested, instalments due to other lenders, on own loans and own cards,
    and burden, all instalments as a share of income (NULL where income or the request is unknown or income isn't positive).

    Copies count once. Each kind of debt is summed per applicant before it meets the applications.
    """
    months_left = F.greatest(F.coalesce(F.col("DAYS_CREDIT_ENDDATE") / DAYS_A_MONTH, F.lit(float(MONTHS_WITHOUT_END))), F.lit(1.0))
    instalment = F.when(F.col("AMT_ANNUITY") > 0, F.col("AMT_ANNUITY")).otherwise(F.col("AMT_CREDIT_SUM_DEBT") / months_left)
    other_lenders = (with_known_values(bureau).where("CREDIT_ACTIVE = 'Active'").dropDuplicates(["SK_ID_BUREAU"])
                     .groupBy(KEY).agg(_total(instalment).alias("other_lenders")))
    running = (F.col("NAME_CONTRACT_STATUS") == "Approved") & ~F.col("NAME_CONTRACT_TYPE").eqNullSafe("Revolving loans") & (F.col("DAYS_TERMINATION") > 0)
    own_loans = with_known_values(earlier).where(running).groupBy(KEY).agg(_total(F.col("AMT_ANNUITY")).alias("own_loans"))
    latest = with_known_values(cards).groupBy(KEY, "SK_ID_PREV").agg(
        F.max(F.struct("MONTHS_BALANCE", "NAME_CONTRACT_STATUS", "AMT_INST_MIN_REGULARITY")).alias("card"))
    own_cards = latest.where("card.NAME_CONTRACT_STATUS = 'Active'").groupBy(KEY).agg(_total(F.col("card.AMT_INST_MIN_REGULARITY")).alias("own_cards"))
    found = with_known_values(applications).groupBy(KEY).agg(F.max(F.struct("AMT_INCOME_TOTAL", "AMT_ANNUITY")).alias("a")).select(
        KEY, F.col("a.AMT_INCOME_TOTAL").alias("income"), F.col("a.AMT_ANNUITY").alias("requested"))
    debts = ("other_lenders", "own_loans", "own_cards")
    for debt in (other_lenders, own_loans, own_cards):
        found = found.join(debt, KEY, "left")
    found = found.fillna(0.0, subset=list(debts))
    due = F.col("requested") + sum((F.col(d) for d in debts), F.lit(0.0))
    return found.withColumn("burden", F.when(F.col("income") > 0, due / F.col("income")))
