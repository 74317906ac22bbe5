"""Which contact rows belong to one person."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventworks.operators.components import connected_components
from eventworks.session import use_utc
from eventworks.tables import read_table

IDENTITIES = ("pri_phone_md5", "id_code_md5")


def merge_contacts(contacts: DataFrame) -> DataFrame:
    """``person_id``, the smallest row of a person, and ``members``, the number of its rows.

    Rows with the same phone or the same identity code are linked, also through others.  A
    row is linked to the first one with its hash, so a hash on n rows gives n links.  Null
    and empty hashes link nothing.
    """

    def links(identity: str) -> DataFrame:
        known = contacts.where(F.col(identity) != "").select("row_id", identity)
        first = known.groupBy(identity).agg(F.min("row_id").alias("b"), F.count(F.lit(1)).alias("n")).where("n > 1")
        return known.join(first, identity).select(F.col("row_id").alias("a"), "b")

    found = connected_components(reduce(DataFrame.unionByName, map(links, IDENTITIES)))
    persons = contacts.select(F.col("row_id").alias("vertex")).join(found, "vertex", "left")
    persons = persons.select(F.col("vertex").alias("row_id"), F.coalesce("component", "vertex").alias("person_id"))
    return persons.join(persons.groupBy("person_id").agg(F.count(F.lit(1)).alias("members")), "person_id").select("row_id", "person_id", "members")


def merge_contacts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return merge_contacts(read_table(spark, data_dir, "loan_contacts"))


MERGE_CONTACTS_SQL = """
WITH RECURSIVE l AS (
  SELECT a.row_id AS a, b.row_id AS b FROM loan_contacts a JOIN loan_contacts b ON a.pri_phone_md5 = b.pri_phone_md5 AND a.pri_phone_md5 <> ''
  UNION SELECT a.row_id, b.row_id FROM loan_contacts a JOIN loan_contacts b ON a.id_code_md5 = b.id_code_md5 AND a.id_code_md5 <> ''),
r AS (SELECT row_id AS a, row_id AS b FROM loan_contacts UNION SELECT r.a, l.b FROM r JOIN l ON r.b = l.a)
SELECT a AS row_id, min(b) AS person_id, count(*) AS members FROM r GROUP BY a
"""
