"""Credit features per customer identity from loans, instalments and fees.

An identity is the pair (phone hash, id-code hash) of ``loan_contacts``; several customer
rows may share one, and NULL hashes form their own groups.  Loan ids are digit strings
compared as numbers.  Only fast loans are used.  All four feature groups are conditional
aggregates in one pass over their inputs; details (instalments, fees) are aggregated per
loan before any join, so joins carry one row per loan, not per instalment.

Decimal sums keep money exact and independent of the order of addition.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventworks.operators.positions import range_part, with_global_position
from eventworks.session import use_utc, work_dir
from eventworks.tables import read_table

FAST_LOAN = "fast_loan"
PAID_OUT = 3
OVERDUE = 2
SETTLED = 3
VISIT_FEE_ID = 39
VISIT_FEE_LABEL = "VISIT_FEE"
MONEY = "decimal(38,2)"

KEYS = ["cust_mobile", "cust_no"]


def loan_number(c: str = "id") -> Column:
    """Loan id text as a number, for comparing ids of different lengths."""
    return F.when(F.col(c).rlike("^[0-9]+$"), F.col(c).try_cast("decimal(38,0)"))


def _fast_loans(loans: DataFrame) -> DataFrame:
    return loans.where(F.col("product_type") == FAST_LOAN).withColumn("id_num", loan_number())


def _with_identity(loans: DataFrame, contacts: DataFrame) -> DataFrame:
    ids = contacts.select("row_id", F.col("pri_phone_md5").alias("cust_mobile"), F.col("id_code_md5").alias("cust_no"))
    return loans.join(ids, loans["cust_id"] == ids["row_id"], "inner").drop("row_id")


def loan_status_features(loans: DataFrame, contacts: DataFrame) -> DataFrame:
    """First and last payout time, overdue flag and unpaid principal per identity."""
    rows = _with_identity(_fast_loans(loans), contacts)
    unpaid = (F.col("payment_status") == PAID_OUT) & F.col("repay_status").isNotNull() & (F.col("repay_status") != SETTLED)
    return rows.groupBy(*KEYS).agg(
        F.min("payment_time").alias("first_payout"),
        F.max("payment_time").alias("last_payout"),
        (F.count_if(F.col("repay_status") == OVERDUE) > 0).alias("overdue"),
        F.when(
            F.count_if(unpaid) > 0, F.coalesce(F.sum(F.when(unpaid, F.col("remain_capital"))), F.lit(0))
        ).cast(MONEY).alias("unpaid_principal"),
    )


def overdue_window_features(
    plans: DataFrame, loans: DataFrame, contacts: DataFrame, as_of: str = "2024-04-01", days: tuple[int, ...] = (365, 90, 30)
) -> DataFrame:
    """Total and longest overdue days of instalments of loans paid out in each window."""
    fast = _fast_loans(loans).select("id_num", "cust_id", F.to_date(F.try_to_timestamp(F.col("payment_time"), F.lit("yyyy-MM-dd HH:mm:ss"))).alias("paid_on"))
    joined = plans.select(F.col("loan_id").cast("decimal(38,0)").alias("id_num"), "accum_ovd_days").join(fast, "id_num")
    rows = _with_identity(joined, contacts)
    aggs = []
    for n in days:
        inside = F.col("paid_on") >= F.date_sub(F.lit(as_of).cast("date"), n)
        inside = F.coalesce(inside, F.lit(False))
        has = F.count_if(inside) > 0
        aggs.append(F.when(has, F.coalesce(F.sum(F.when(inside, F.col("accum_ovd_days"))), F.lit(0))).cast("bigint").alias(f"days_sum_{n}"))
        aggs.append(F.when(has, F.coalesce(F.max(F.when(inside, F.col("accum_ovd_days"))), F.lit(0))).cast("int").alias(f"days_max_{n}"))
    out = rows.groupBy(*KEYS).agg(*aggs)
    return out.where(F.col(f"days_sum_{days[0]}").isNotNull())


def _plan_totals(plans: DataFrame) -> DataFrame:
    """Per loan: overdue days and late fees of its instalments."""
    return plans.groupBy(F.col("loan_id").cast("decimal(38,0)").alias("id_num")).agg(
        F.coalesce(F.sum("accum_ovd_days"), F.lit(0)).cast("bigint").alias("overdue_days"),
        (F.coalesce(F.sum("ovd_tot_interest"), F.lit(0)) + F.coalesce(F.sum("ovd_tot_fee"), F.lit(0))).cast(MONEY).alias("late_fee"),
    )


def _visit_fees(plans: DataFrame, fees: DataFrame, fee_config: DataFrame) -> DataFrame:
    """Per loan: collection visit fees charged on its instalments."""
    # The visit-fee configuration is at most one row (a unique id), so it is broadcast.
    visit = fee_config.where((F.col("id") == VISIT_FEE_ID) & (F.col("label") == VISIT_FEE_LABEL)).select(
        F.col("id").alias("config_id")
    )
    charged = fees.where(F.col("config_id") == VISIT_FEE_ID).join(F.broadcast(visit), "config_id", "left_semi")
    per_plan = charged.groupBy("repay_id").agg(F.sum("tot_money").alias("fee"))
    return (
        per_plan.join(plans.select(F.col("id").alias("repay_id"), F.col("loan_id").cast("decimal(38,0)").alias("id_num")), "repay_id")
        .groupBy("id_num")
        .agg(F.sum("fee").cast(MONEY).alias("collection_fee"))
    )


def last_loan_by_contact(
    loans: DataFrame, contacts: DataFrame, plans: DataFrame, fees: DataFrame, fee_config: DataFrame
) -> DataFrame:
    """For each identity's highest-id paid-out fast loan: overdue days, late and visit fees."""
    paid = _fast_loans(loans).where(F.col("payment_status") == PAID_OUT)
    last = _with_identity(paid, contacts).groupBy(*KEYS).agg(F.max("id_num").alias("id_num"))
    out = last.join(_plan_totals(plans), "id_num", "left").join(_visit_fees(plans, fees, fee_config), "id_num", "left")
    return out.select(
        *KEYS,
        F.col("id_num").cast("bigint").alias("last_loan_id"),
        F.coalesce(F.col("overdue_days"), F.lit(0)).cast("bigint").alias("overdue_days"),
        F.coalesce(F.col("late_fee"), F.lit(0)).cast(MONEY).alias("late_fee"),
        "collection_fee",
    )


def last_loan_by_customer(loans: DataFrame, contacts: DataFrame) -> DataFrame:
    """Principal of each customer's latest paid-out loan and settle date of the latest
    settled one, combined per identity."""
    fast = _fast_loans(loans)
    per_customer = fast.groupBy("cust_id").agg(
        F.max(F.when(F.col("payment_status") == PAID_OUT, F.struct("id_num", "loan_amt"))).alias("paid"),
        F.max(F.when(F.col("repay_status") == SETTLED, F.struct("id_num", "settle_date"))).alias("settled"),
    )
    rows = _with_identity(per_customer, contacts)
    out = rows.groupBy(*KEYS).agg(
        F.sum("paid.loan_amt").cast(MONEY).alias("principal"),
        F.max("settled.settle_date").alias("settle_date"),
        F.count_if(F.col("paid").isNotNull() | F.col("settled").isNotNull()).alias("__chosen"),
    )
    return out.where(F.col("__chosen") > 0).drop("__chosen")


# Feature names of the long feature table, in the order the four groups produce them.
FEATURE_NAMES = {
    "first_payout": "XinDS_HistoryFirstTime",
    "last_payout": "XinDS_LastCreditTime",
    "overdue": "XinDS_Overdue_Is",
    "unpaid_principal": "XinDS_NoDrawAmount",
    "days_sum_365": "XinDS_LastYearOverdueDay",
    "days_max_365": "XinDS_LoanLongOverDay_365",
    "days_sum_90": "XinDS_LoanOverDay_90",
    "days_max_90": "XinDS_LoanLongOverDay_90",
    "days_sum_30": "XinDS_LoanOverDay_30",
    "days_max_30": "XinDS_LoanLongOverDay_30",
    "overdue_days": "XinDS_PreLoanOverDay",
    "late_fee": "XinDS_PreLoan_LateFee",
    "collection_fee": "XinDS_PreLoan_ChargeFee",
    "principal": "XinDS_PreLoan_LoanPrin",
    "settle_date": "XinDS_PreLoanEndTime",
}
# Text of the overdue flag: yes / no.
OVERDUE_TEXT = {True: "是", False: "否"}
DATA_SOURCE = "finance_s"


def _long(df: DataFrame, columns: list[str]) -> DataFrame:
    """Wide feature rows to (keys, var_data, var_type); NULL features give no row."""
    texts = []
    for c in columns:
        if c == "overdue":
            text = F.when(F.col(c), F.lit(OVERDUE_TEXT[True])).when(~F.col(c), F.lit(OVERDUE_TEXT[False]))
        else:
            text = F.col(c).cast("string")
        texts.append(F.struct(text.alias("var_data"), F.lit(FEATURE_NAMES[c]).alias("var_type")))
    return df.select(*KEYS, F.explode(F.array(*texts)).alias("f")).select(*KEYS, "f.var_data", "f.var_type").where(
        F.col("var_data").isNotNull()
    )


def credit_features(
    loans: DataFrame, contacts: DataFrame, plans: DataFrame, fees: DataFrame, fee_config: DataFrame,
    as_of: str = "2024-04-01", update_time: str | None = None,
) -> DataFrame:
    """All fifteen features as long rows (cust_mobile, cust_no, var_data, var_type, update_time, data_src)."""
    update_time = update_time or datetime.datetime.now(datetime.timezone.utc).strftime("%Y-%m-%d %H:%M:%S")
    groups = [
        (loan_status_features(loans, contacts), ["first_payout", "last_payout", "overdue", "unpaid_principal"]),
        (overdue_window_features(plans, loans, contacts, as_of),
         ["days_sum_365", "days_max_365", "days_sum_90", "days_max_90", "days_sum_30", "days_max_30"]),
        (last_loan_by_contact(loans, contacts, plans, fees, fee_config), ["overdue_days", "late_fee", "collection_fee"]),
        (last_loan_by_customer(loans, contacts), ["principal", "settle_date"]),
    ]
    out = None
    for df, cols in groups:
        part = _long(df, cols)
        out = part if out is None else out.unionByName(part)
    return out.select(*KEYS, "var_data", "var_type", F.lit(update_time).alias("update_time"), F.lit(DATA_SOURCE).alias("data_src"))


def write_feature_partition(features: DataFrame, table_dir: str) -> DataFrame:
    """Overwrites only the ``data_src`` partitions present in ``features``; others stay."""
    spark = features.sparkSession
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        features.write.mode("overwrite").partitionBy("data_src").parquet(table_dir)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
    return spark.read.parquet(table_dir)


def refresh_feature_table(features: DataFrame, table_dir: str) -> DataFrame:
    """Replaces the credit features in a table that other sources share; returns them as stored."""
    table = write_feature_partition(features, table_dir)
    return table.where(F.col("data_src") == DATA_SOURCE).select(*KEYS, "var_data", "var_type", "update_time", "data_src")


def loan_folds(loans: DataFrame, k: int = 5) -> DataFrame:
    """k consecutive, disjoint folds in numeric id order: fold = floor(p * k / N)."""
    numbered = loans.select("id", loan_number().alias("id_num"))
    positioned = with_global_position(numbered, [F.col("id_num"), F.col("id")], range_part(numbered, F.col("id_num")))
    total = loans.agg(F.count(F.lit(1)).alias("__n"))
    # `total` is one row, broadcast to all tasks.
    return positioned.crossJoin(F.broadcast(total)).select(
        "id", F.floor((F.col("position") - 1) * k / F.col("__n")).cast("int").alias("fold")
    )


# ---------------------------------------------------------------------------- runners


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, name)


def loan_status_features_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return loan_status_features(_t(spark, data_dir, "loans"), _t(spark, data_dir, "loan_contacts"))


def overdue_window_features_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return overdue_window_features(
        _t(spark, data_dir, "repay_plans"), _t(spark, data_dir, "loans"), _t(spark, data_dir, "loan_contacts")
    )


def last_loan_by_contact_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return last_loan_by_contact(
        _t(spark, data_dir, "loans"), _t(spark, data_dir, "loan_contacts"), _t(spark, data_dir, "repay_plans"),
        _t(spark, data_dir, "repay_fees"), _t(spark, data_dir, "fee_config"),
    )


def last_loan_by_customer_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return last_loan_by_customer(_t(spark, data_dir, "loans"), _t(spark, data_dir, "loan_contacts"))


def credit_feature_table_query(spark: SparkSession, data_dir: str) -> DataFrame:
    features = credit_features(
        _t(spark, data_dir, "loans"), _t(spark, data_dir, "loan_contacts"), _t(spark, data_dir, "repay_plans"),
        _t(spark, data_dir, "repay_fees"), _t(spark, data_dir, "fee_config"),
    )
    return refresh_feature_table(features, work_dir(spark, "credit_features"))


def loan_folds_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return loan_folds(_t(spark, data_dir, "loans"))


# ---------------------------------------------------------------------------- reference SQL (DuckDB)

LOAN_STATUS_FEATURES_SQL = """
SELECT c.pri_phone_md5 AS cust_mobile, c.id_code_md5 AS cust_no, min(payment_time) AS first_payout, max(payment_time) AS last_payout,
  count(*) FILTER (WHERE repay_status = 2) > 0 AS overdue,
  CASE WHEN count(*) FILTER (WHERE payment_status = 3 AND repay_status IS NOT NULL AND repay_status <> 3) > 0
       THEN CAST(coalesce(sum(remain_capital) FILTER (WHERE payment_status = 3 AND repay_status IS NOT NULL AND repay_status <> 3), 0) AS DECIMAL(38,2)) END AS unpaid_principal
FROM loans l JOIN loan_contacts c ON l.cust_id = c.row_id WHERE product_type = 'fast_loan'
GROUP BY 1, 2
"""

OVERDUE_WINDOW_FEATURES_SQL = """
WITH r AS (
  SELECT c.pri_phone_md5 AS m, c.id_code_md5 AS n, p.accum_ovd_days AS d,
         CAST(try_strptime(l.payment_time, '%Y-%m-%d %H:%M:%S') AS DATE) AS paid_on
  FROM repay_plans p JOIN loans l ON CAST(p.loan_id AS DECIMAL(38,0)) = TRY_CAST(l.id AS DECIMAL(38,0))
  JOIN loan_contacts c ON l.cust_id = c.row_id WHERE l.product_type = 'fast_loan')
SELECT m AS cust_mobile, n AS cust_no,
  CASE WHEN count(*) FILTER (WHERE paid_on >= DATE '2024-04-01' - 365) > 0 THEN coalesce(sum(d) FILTER (WHERE paid_on >= DATE '2024-04-01' - 365), 0) END AS days_sum_365,
  CASE WHEN count(*) FILTER (WHERE paid_on >= DATE '2024-04-01' - 365) > 0 THEN coalesce(max(d) FILTER (WHERE paid_on >= DATE '2024-04-01' - 365), 0) END AS days_max_365,
  CASE WHEN count(*) FILTER (WHERE paid_on >= DATE '2024-04-01' - 90) > 0 THEN coalesce(sum(d) FILTER (WHERE paid_on >= DATE '2024-04-01' - 90), 0) END AS days_sum_90,
  CASE WHEN count(*) FILTER (WHERE paid_on >= DATE '2024-04-01' - 90) > 0 THEN coalesce(max(d) FILTER (WHERE paid_on >= DATE '2024-04-01' - 90), 0) END AS days_max_90,
  CASE WHEN count(*) FILTER (WHERE paid_on >= DATE '2024-04-01' - 30) > 0 THEN coalesce(sum(d) FILTER (WHERE paid_on >= DATE '2024-04-01' - 30), 0) END AS days_sum_30,
  CASE WHEN count(*) FILTER (WHERE paid_on >= DATE '2024-04-01' - 30) > 0 THEN coalesce(max(d) FILTER (WHERE paid_on >= DATE '2024-04-01' - 30), 0) END AS days_max_30
FROM r GROUP BY 1, 2 HAVING count(*) FILTER (WHERE paid_on >= DATE '2024-04-01' - 365) > 0
"""

LAST_LOAN_BY_CONTACT_SQL = """
WITH last AS (
  SELECT c.pri_phone_md5 AS m, c.id_code_md5 AS n, max(TRY_CAST(l.id AS DECIMAL(38,0))) AS id_num
  FROM loans l JOIN loan_contacts c ON l.cust_id = c.row_id
  WHERE l.product_type = 'fast_loan' AND l.payment_status = 3 GROUP BY 1, 2),
pl AS (SELECT CAST(loan_id AS DECIMAL(38,0)) AS id_num, coalesce(sum(accum_ovd_days), 0) AS od,
              coalesce(sum(ovd_tot_interest), 0) + coalesce(sum(ovd_tot_fee), 0) AS lf FROM repay_plans GROUP BY 1),
vf AS (SELECT CAST(p.loan_id AS DECIMAL(38,0)) AS id_num, sum(f.tot_money) AS cf FROM repay_fees f
       JOIN fee_config g ON f.config_id = g.id AND g.id = 39 AND g.label = 'VISIT_FEE'
       JOIN repay_plans p ON f.repay_id = p.id WHERE f.config_id = 39 GROUP BY 1)
SELECT m AS cust_mobile, n AS cust_no, CAST(last.id_num AS BIGINT) AS last_loan_id, coalesce(pl.od, 0) AS overdue_days,
       CAST(coalesce(pl.lf, 0) AS DECIMAL(38,2)) AS late_fee, CAST(vf.cf AS DECIMAL(38,2)) AS collection_fee
FROM last LEFT JOIN pl USING (id_num) LEFT JOIN vf USING (id_num)
"""

LAST_LOAN_BY_CUSTOMER_SQL = """
WITH f AS (SELECT *, TRY_CAST(id AS DECIMAL(38,0)) AS id_num FROM loans WHERE product_type = 'fast_loan'),
pc AS (SELECT cust_id, max(id_num) FILTER (WHERE payment_status = 3) AS paid_id, max(id_num) FILTER (WHERE repay_status = 3) AS set_id FROM f GROUP BY 1),
x AS (SELECT pc.cust_id, p.loan_amt, s.settle_date, pc.paid_id, pc.set_id FROM pc
      LEFT JOIN f p ON p.id_num = pc.paid_id LEFT JOIN f s ON s.id_num = pc.set_id)
SELECT c.pri_phone_md5 AS cust_mobile, c.id_code_md5 AS cust_no, CAST(sum(x.loan_amt) AS DECIMAL(38,2)) AS principal,
       max(x.settle_date) AS settle_date
FROM x JOIN loan_contacts c ON x.cust_id = c.row_id
WHERE x.paid_id IS NOT NULL OR x.set_id IS NOT NULL GROUP BY 1, 2
"""

LOAN_FOLDS_SQL = """
SELECT id, CAST(floor((row_number() OVER (ORDER BY TRY_CAST(id AS DECIMAL(38,0)), id) - 1) * 5 / count(*) OVER ()) AS INTEGER) AS fold FROM loans
"""


def _long_sql(table: str, columns: list[str]) -> str:
    one = "SELECT cust_mobile, cust_no, {value} AS var_data, '{name}' AS var_type FROM {table} WHERE {column} IS NOT NULL"
    flag = "CASE WHEN overdue THEN '是' ELSE '否' END"
    return "\nUNION ALL ".join(one.format(value=flag if c == "overdue" else f"CAST({c} AS VARCHAR)", name=FEATURE_NAMES[c], table=table, column=c) for c in columns)


#: The features as long rows, without the time of the run.
CREDIT_FEATURES_SQL = f"""
WITH a AS ({LOAN_STATUS_FEATURES_SQL}), b AS ({OVERDUE_WINDOW_FEATURES_SQL}),
c AS ({LAST_LOAN_BY_CONTACT_SQL}), d AS ({LAST_LOAN_BY_CUSTOMER_SQL})
{_long_sql("a", list(FEATURE_NAMES)[:4])}
UNION ALL {_long_sql("b", list(FEATURE_NAMES)[4:10])}
UNION ALL {_long_sql("c", list(FEATURE_NAMES)[10:13])}
UNION ALL {_long_sql("d", list(FEATURE_NAMES)[13:])}
"""
