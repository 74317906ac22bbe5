"""Text jobs over ``documents``: word counts and an inverted index.

Tokens are maximal runs of non-whitespace (space, tab, line feed, carriage return, form
feed, vertical tab) compared by exact bytes.  Counting explodes tokens and aggregates
with map-side partial counts, so the shuffle carries one row per (task, token).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventworks.functions.text import whitespace_tokens
from eventworks.session import use_utc
from eventworks.tables import read_table


def tokens(df: DataFrame, text: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    return df.select(*keep, F.explode(whitespace_tokens(text)).alias("word"))


def word_count(df: DataFrame, text: str = "text") -> DataFrame:
    """Token frequencies over a text column."""
    return tokens(df, text).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def inverted_index(df: DataFrame, doc: str = "doc_id", text: str = "text") -> DataFrame:
    """For each word, ``doc-->n`` postings in ascending document order, and their number.

    Counts per (document, word) are aggregated first, so each posting is one row; the
    postings of a word are then gathered and sorted by document id.
    """
    per_doc = tokens(df, text, keep=(doc,)).groupBy("word", doc).agg(F.count(F.lit(1)).alias("n"))
    grouped = per_doc.groupBy("word").agg(F.sort_array(F.collect_list(F.struct(F.col(doc).alias("d"), "n"))).alias("p"))
    postings = F.array_join(F.transform("p", lambda x: F.concat(x["d"].cast("string"), F.lit("-->"), x["n"].cast("string"))), " ")
    return grouped.select("word", postings.alias("postings"), F.size("p").cast("bigint").alias("documents"))


def _docs(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "documents", ["doc_id", "text"])


def word_count_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return word_count(_docs(spark, data_dir))


def inverted_index_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return inverted_index(_docs(spark, data_dir))


_TOKENS_SQL = """
SELECT doc_id, unnest(regexp_split_to_array(text, '[ \\t\\n\\r\\f\\x0B]+')) AS word FROM documents WHERE text IS NOT NULL
"""

WORD_COUNT_SQL = f"""
SELECT word, count(*) AS count FROM ({_TOKENS_SQL}) WHERE word <> '' GROUP BY word
"""

INVERTED_INDEX_SQL = f"""
WITH t AS (SELECT word, doc_id, count(*) AS n FROM ({_TOKENS_SQL}) WHERE word <> '' GROUP BY 1, 2)
SELECT word, string_agg(CAST(doc_id AS VARCHAR) || '-->' || CAST(n AS VARCHAR), ' ' ORDER BY doc_id) AS postings,
       count(*) AS documents FROM t GROUP BY word
"""


def document_keywords(df: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` words that set each document apart: frequent in it, rare in the others.

    A word scores its count in the document times ln(documents / documents with the word),
    rounded to six decimals; only documents with a word count, and ties go to the smaller word.

    The texts are shuffled by document once, and a document's words are counted and ranked
    there.  Words in over a thousandth of the documents are few but make up most of a text;
    their document counts are broadcast.  Only the other words are shuffled to theirs.
    """
    # A text takes many times its size as counted words, so each part of the input is dealt to eight tasks.
    apart = df.repartition(8 * max(1, df.rdd.getNumPartitions()), "doc_id")
    counts = tokens(apart, keep=("doc_id",)).groupBy("doc_id", "word").agg(F.count(F.lit(1)).alias("count"))
    holding = counts.groupBy("word").agg(F.count(F.lit(1)).alias("holding"))
    total = F.broadcast(df.where(F.size(whitespace_tokens("text")) > 0).agg(F.count_distinct("doc_id").alias("total")))
    common = F.broadcast(holding.crossJoin(total).where(F.col("holding") * 1000 > F.col("total")).select("word", "holding"))
    seldom = counts.join(common, "word", "left_anti").join(holding, "word")

    def best(rows: DataFrame) -> DataFrame:
        place = F.row_number().over(Window.partitionBy("doc_id").orderBy(F.desc("score"), "word"))
        return rows.withColumn("rank", place).where(F.col("rank") <= n).select("doc_id", "rank", "word", "count", "score")

    def scored(rows: DataFrame) -> DataFrame:
        score = F.round(F.col("count") * F.log(F.col("total") / F.col("holding")), 6)
        return rows.crossJoin(total).select("doc_id", "word", "count", score.alias("score"))

    return best(best(scored(counts.join(common, "word"))).drop("rank").unionByName(scored(seldom)))


def document_keywords_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return document_keywords(_docs(spark, data_dir))


DOCUMENT_KEYWORDS_SQL = f"""
WITH t AS (SELECT doc_id, word, count(*) AS count FROM ({_TOKENS_SQL}) WHERE word <> '' GROUP BY 1, 2),
h AS (SELECT word, count(*) AS holding FROM t GROUP BY 1),
s AS (SELECT doc_id, word, count, round(count * ln((SELECT count(DISTINCT doc_id) FROM t) / holding), 6) AS score FROM t JOIN h USING (word))
SELECT doc_id, CAST(rank AS INTEGER) AS rank, word, count, score
FROM (SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY score DESC, word) AS rank FROM s) WHERE rank <= 10
"""
