"""Delimited text whose fields hold arrays, maps and structs.

Fields are separated by ``\\x01``; inside a field, collection items (and struct members)
by ``\\x02``, and a map entry's key from its value by ``\\x03``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FIELD_SEP, ITEM_SEP, KEY_SEP = "\x01", "\x02", "\x03"


def nested_fields(line: Column) -> Column:
    return F.split(line, FIELD_SEP, -1)


def parse_array(field: Column, element_type: str = "int") -> Column:
    return F.transform(F.split(field, ITEM_SEP, -1), lambda x: x.try_cast(element_type))


def parse_map(field: Column, value_type: str = "int") -> Column:
    m = F.str_to_map(field, F.lit(ITEM_SEP), F.lit(KEY_SEP))
    return F.transform_values(m, lambda k, v: v.try_cast(value_type))


def parse_struct(field: Column, members: list[tuple[str, str]]) -> Column:
    parts = F.split(field, ITEM_SEP, -1)
    return F.struct(*[parts[i].try_cast(t).alias(n) for i, (n, t) in enumerate(members)])


def read_nested_text(spark: SparkSession, path: str) -> DataFrame:
    """Typed rows (numbers array<int>, counts map<string,int>, info struct<name,number,ratio>,
    pair struct<first,second>) from control-character delimited text."""
    f = nested_fields(F.col("value"))
    return spark.read.option("lineSep", "\n").text(path).select(
        parse_array(f[0]).alias("numbers"),
        parse_map(f[1]).alias("counts"),
        parse_struct(f[2], [("name", "string"), ("number", "int"), ("ratio", "double")]).alias("info"),
        parse_struct(f[3], [("first", "string"), ("second", "string")]).alias("pair"),
    )
