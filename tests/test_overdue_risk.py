"""The overdue model on the loans of the small tables and on made-up ones."""

import os

import pytest
from pyspark.sql import functions as F

from eventworks.plans.risk import overdue_risk, overdue_risk_model_query, payout_features

SCHEMA = "id string, cust_id long, product_type string, payment_time string, payment_status int, repay_status int, loan_amt decimal(18,2)"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_scores_are_as_good_as_the_overdue_share(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    scored = overdue_risk_model_query(spark, data_dir)
    loans = spark.read.parquet(f"{data_dir}/loans.parquet").where("payment_status = 3")
    assert scored.count() == loans.count() == scored.where("score between 0 and 1").select("id").distinct().count()
    error, spread = scored.where("label is not null").agg(F.avg(F.pow(F.col("score") - F.col("label"), 2)), F.var_pop("label")).first()
    assert error <= 1.01 * spread


def test_only_earlier_payouts_count(spark):
    times = ["2024-01-05 10:00:00", "2024-03-01 00:00:00", "2024-03-01 00:00:00", "2024-03-02 00:00:00", "soon", None]
    loans = spark.createDataFrame([(str(i), 1, "car_loan", t, 3, None, 10) for i, t in enumerate(times)], SCHEMA.replace("decimal(18,2)", "int"))
    got = {r["id"]: (r["earlier_times"], round(pow(2.718281828459045, r["earlier_amount"]) - 1), r["paid_unknown"]) for r in payout_features(loans).collect()}
    assert got == {"0": (0, 0, 0), "1": (1, 10, 0), "2": (1, 10, 0), "3": (2, 30, 0), "4": (0, 0, 1), "5": (0, 0, 1)}


@pytest.mark.parametrize("status,score", [(2, 1.0), (3, 0.0), (1, 0.5)])
def test_labels_all_alike(spark, tmp_path, status, score):
    loans = spark.createDataFrame([(str(i), i % 3, "car_loan", "2024-01-05 10:00:00", 3, status if i else None, None) for i in range(9)], SCHEMA)
    assert {r["score"] for r in overdue_risk(loans, str(tmp_path / "work")).collect()} == {score}
