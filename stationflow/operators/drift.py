"""Which JSON keys and types documents hold, at any depth, by source and day."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationflow.functions import jsontypes as J

# Depths walked before documents that go deeper are stored and walked on.
DEPTHS = 5
NODES = "array<struct<path: string, value: variant>>"
MEMBERS = "map<string, variant>"
ELEMENTS = "array<variant>"


def json_type(value: Column, name: Column) -> Column:
    """null, boolean, integer (a number without a fraction), decimal, string, list or object.

    ``name`` is the value's own ``type_name``. It has the scale of a decimal without closing zeros.
    """
    return (F.when(name.startswith("DECIMAL"), F.when(name.endswith(",0)"), "integer").otherwise("decimal"))
            .when(name == "STRING", "string").when(name == "BIGINT", "integer")
            .when(name.startswith("OBJECT"), "object").when(name.startswith("ARRAY"), "list")
            .when(name == "BOOLEAN", "boolean").when(name == "VOID", "null")
            .when(F.pmod(F.try_variant_get(value, "$", "double"), F.lit(1.0)) == 0, "integer").otherwise("decimal"))


def _members(of: Column, prefix: Column | None = None) -> Column:
    """The values of an object with their paths; null for anything else."""
    return F.transform(F.map_entries(F.try_variant_get(of, "$", MEMBERS)), lambda e: F.struct(
        (e["key"] if prefix is None else F.concat(prefix, F.lit("."), e["key"])).alias("path"), e["value"].alias("value")))


def _inside(node: Column) -> Column:
    """The values directly inside an object or list; none inside anything else."""
    elements = F.transform(F.try_variant_get(node["value"], "$", ELEMENTS), lambda v: F.struct(
        F.concat(node["path"], F.lit("[]")).alias("path"), v.alias("value")))
    return F.coalesce(_members(node["value"], node["path"]), elements, F.array().cast(NODES))


def keys_by_day(documents: DataFrame, fix: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Per source, date, path and type, the number of ``documents`` (source, date, text) that hold it at least once.

    Texts that are not a JSON object are left out. A path joins keys by dots;
    ``[]`` stands for any element of a list. Each document is walked within its
    own row, one depth after another, so nothing is shuffled but the counts.
    ``fix`` stores rows and returns what was stored; it is needed once for every ``DEPTHS`` levels
    of the deepest document.
    """
    nothing = F.array().cast("array<struct<path: string, json_type: string>>")
    parsed = documents.select("source", "date", J.parse(F.col("text")).alias("doc"))
    # Read right from the parse, the members would have each text parsed several times.
    open_docs = parsed.select(J.keep_if(F.col("doc").isNotNull(), [F.col(c) for c in parsed.columns]))
    open_docs = open_docs.select("source", "date", _members(F.col("doc")).alias("nodes"))
    counts = []
    while True:
        walked = open_docs.withColumn("found", nothing)
        for _ in range(DEPTHS):
            names = F.transform("nodes.value", J.type_name)
            walked = walked.select("*", F.zip_with("nodes.value", names, json_type).alias("types"))
            kinds = F.arrays_zip(F.col("nodes.path").alias("path"), F.col("types").alias("json_type"))
            holders = F.filter("nodes", lambda _, i: F.get("types", i).isin("object", "list"))
            walked = walked.select("source", "date", F.concat("found", F.array_distinct(kinds)).alias("found"),
                                   F.flatten(F.transform(holders, _inside)).alias("nodes"))
        walked = fix(walked)
        counts.append(walked.select("source", "date", F.inline("found")).groupBy("source", "date", "path", "json_type").agg(
            F.count(F.lit(1)).alias("document_count")))
        open_docs = walked.filter(F.size("nodes") > 0).select("source", "date", "nodes")
        if open_docs.isEmpty():
            return reduce(DataFrame.unionByName, counts)
