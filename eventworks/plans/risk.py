"""Risk in the loan portfolio: a report, and a model learned from loans whose end is known.

The model sees only what was known when the money was paid out: the loan itself and what
the same customer had been paid before.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventworks.operators.ordered import with_running
from eventworks.plans.credit import MONEY, OVERDUE, SETTLED
from eventworks.session import use_utc, work_dir
from eventworks.tables import read_table

PAID_OUT = 3
FEATURES = ["product_type", "amount", "paid_day", "paid_unknown", "earlier_times", "earlier_amount"]


def payout_features(loans: DataFrame) -> DataFrame:
    """``id``, ``label`` (1 overdue, 0 settled, else NULL) and ``FEATURES`` of paid-out loans.

    ``earlier_times`` and ``earlier_amount`` count the customer's earlier payout times and sum
    their amounts (as a logarithm); loans paid at the same second are not earlier.  Missing or
    unreadable values become zeros, so that no loan is lost.
    """
    paid = loans.where(F.col("payment_status") == PAID_OUT).select(
        "id", "cust_id", "product_type", F.col("loan_amt").cast("double").alias("amt"),
        F.try_to_timestamp("payment_time", F.lit("yyyy-MM-dd HH:mm:ss")).alias("paid_at"),
        F.when(F.col("repay_status") == OVERDUE, 1).when(F.col("repay_status") == SETTLED, 0).alias("label"),
    )
    times = paid.where("cust_id is not null and paid_at is not null").groupBy("cust_id", "paid_at").agg(F.sum("amt").alias("amt"))
    history = with_running(times, "cust_id", [F.col("paid_at")], F.trunc("paid_at", "month"), "amt", aggs=("count", "sum"), include_current=False)
    history = history.select("cust_id", "paid_at", "count_so_far", "sum_so_far")

    def size(amount: str):
        return F.log1p(F.greatest(F.coalesce(amount, F.lit(0.0)), F.lit(0.0)))

    return paid.join(history, ["cust_id", "paid_at"], "left").select(
        "id", "label", F.coalesce("product_type", F.lit("")).alias("product_type"), size("amt").alias("amount"),
        F.coalesce(F.unix_timestamp("paid_at") / 86400, F.lit(0.0)).alias("paid_day"),
        F.col("paid_at").isNull().cast("double").alias("paid_unknown"),
        F.coalesce("count_so_far", F.lit(0)).cast("double").alias("earlier_times"), size("sum_so_far").alias("earlier_amount"),
    )


def train_risk_model(features: DataFrame, model_dir: str) -> None:
    """Fit a logistic regression to the labelled rows and save it in ``model_dir``."""
    hasher = FeatureHasher(inputCols=FEATURES, outputCol="features", numFeatures=1024)
    Pipeline(stages=[hasher, LogisticRegression(maxIter=50)]).fit(features.where("label is not null")).write().save(model_dir)


def overdue_risk(loans: DataFrame, work: str) -> DataFrame:
    """``id``, ``label`` and ``score``, the probability of going overdue, of each paid-out loan.

    Features go to ``<work>/features``, the model to ``<work>/model``; scores come from the
    model as loaded from there.  Where all labels are alike, every score is that label; where
    no loan has one, nothing can be learned and every score is 0.5.
    """
    spark = loans.sparkSession
    payout_features(loans).write.parquet(f"{work}/features")
    features = spark.read.parquet(f"{work}/features")
    if features.where("label is not null").isEmpty():
        return features.select("id", "label", F.lit(0.5).alias("score"))
    train_risk_model(features, f"{work}/model")
    scored = PipelineModel.load(f"{work}/model").transform(features)
    return scored.select("id", "label", vector_to_array("probability")[1].alias("score"))


def overdue_risk_model_query(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return overdue_risk(read_table(spark, data_dir, "loans"), work_dir(spark, "overdue-risk"))


def loan_risk_report(loans: DataFrame, plans: DataFrame, fees: DataFrame, days: int = 30) -> DataFrame:
    """Money lent, principal open and at risk, late charges and fees by payout month and product.

    A loan is late when one of its instalments is overdue by more than ``days``.  Fees are added
    up by instalment and instalments by loan before each join, so a loan counts once.
    """

    def money(total: str):
        return F.coalesce(F.sum(total), F.lit(0)).cast(MONEY)

    charged = fees.groupBy(F.col("repay_id").alias("id")).agg(F.sum("tot_money").alias("fees"))
    charges = F.coalesce("ovd_tot_interest", F.lit(0)) + F.coalesce("ovd_tot_fee", F.lit(0))
    by_loan = plans.join(charged, "id", "left").groupBy(F.col("loan_id").alias("number")).agg(
        F.max(F.coalesce(F.col("accum_ovd_days") > days, F.lit(False))).alias("late"), F.sum(charges).alias("charges"), F.sum("fees").alias("fees")
    )
    paid = loans.where(F.col("payment_status") == PAID_OUT).withColumn("number", F.col("id").try_cast("bigint")).join(by_loan, "number", "left")
    month = F.date_format(F.try_to_timestamp("payment_time", F.lit("yyyy-MM-dd HH:mm:ss")), "yyyy-MM")
    report = paid.withColumn("late_capital", F.when(F.col("late"), F.col("remain_capital"))).groupBy(month.alias("month"), "product_type").agg(
        F.count(F.lit(1)).alias("loans"), F.count_if("late").alias("late_loans"), money("loan_amt").alias("lent"),
        money("remain_capital").alias("open_principal"), money("late_capital").alias("late_principal"),
        money("charges").alias("late_charges"), money("fees").alias("fees"),
    )
    risk = F.when(F.col("open_principal") != 0, F.col("late_principal").cast("double") / F.col("open_principal").cast("double"))
    return report.select("month", "product_type", "loans", "late_loans", "lent", "open_principal", "late_principal", risk.alias("risk"), "late_charges", "fees")


def loan_risk_report_query(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return loan_risk_report(*(read_table(spark, data_dir, t) for t in ("loans", "repay_plans", "repay_fees")))


LOAN_RISK_REPORT_SQL = """
WITH f AS (SELECT loan_id, sum(tot_money) AS fees FROM repay_fees f JOIN repay_plans p ON f.repay_id = p.id GROUP BY 1),
p AS (SELECT loan_id, coalesce(bool_or(accum_ovd_days > 30), false) AS late,
  sum(coalesce(ovd_tot_interest, 0) + coalesce(ovd_tot_fee, 0)) AS charges FROM repay_plans GROUP BY 1),
l AS (SELECT strftime(try_strptime(payment_time, '%Y-%m-%d %H:%M:%S'), '%Y-%m') AS month, l.*, coalesce(late, false) AS late, charges, fees
  FROM loans l LEFT JOIN p ON p.loan_id = TRY_CAST(l.id AS BIGINT) LEFT JOIN f ON f.loan_id = TRY_CAST(l.id AS BIGINT) WHERE payment_status = 3)
SELECT month, product_type, count(*) AS loans, count(*) FILTER (late) AS late_loans, coalesce(sum(loan_amt), 0) AS lent,
  coalesce(sum(remain_capital), 0) AS open_principal, coalesce(sum(remain_capital) FILTER (late), 0) AS late_principal,
  CAST(coalesce(sum(remain_capital) FILTER (late), 0) AS DOUBLE) / nullif(CAST(sum(remain_capital) AS DOUBLE), 0) AS risk,
  coalesce(sum(charges), 0) AS late_charges, coalesce(sum(fees), 0) AS fees
FROM l GROUP BY month, product_type
"""
