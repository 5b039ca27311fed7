"""Restaurant names that differ only in spelling, brought together."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from platecheck.operators.ordering import first_per_group
from platecheck.sources.landing import new_location, replace_table

#: Shorter names differ by a letter too often by chance.
MIN_LENGTH = 8


@F.pandas_udf(T.StringType())
def name_core(names: pd.Series) -> pd.Series:
    """The letters and digits of a name, upper-cased and without accents."""
    return names.map(
        lambda name: "".join(c for c in unicodedata.normalize("NFD", name.upper()) if unicodedata.category(c)[0] == "L" or c.isdecimal())
    )


def similar_cores(cores: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Pairs ``a``, ``b`` of distinct ``core`` texts tied by one letter more,
    less or replaced.

    Two texts that differ in a replaced letter are equal without it, at the
    same place; one with a letter more is equal to the other without it.  So
    every text is joined by what is left of it without each of its letters,
    and only texts that belong together meet.  Of several that differ in the
    same place, each is tied to the first."""
    long = cores.where(F.length("core") >= min_length).select("core")
    places = long.select("core", F.explode(F.sequence(F.lit(1), F.length("core"))).alias("place"))
    rest = F.concat(
        F.substr("core", F.lit(1), F.col("place") - 1), F.substr("core", F.col("place") + 1)
    )
    letter = F.substr("core", F.col("place"), F.lit(1)).rlike(r"^\p{L}$")
    without = places.where(letter).select("core", "place", rest.alias("rest"))
    alike = without.groupBy("rest", "place").agg(F.array_sort(F.collect_set("core")).alias("cores"))
    replaced = alike.where(F.size("cores") > 1).select(
        F.col("cores")[0].alias("a"), F.explode(F.slice("cores", F.lit(2), F.size("cores"))).alias("b")
    )
    longer = without.join(long.select(F.col("core").alias("rest")), "rest").select(
        F.col("rest").alias("a"), F.col("core").alias("b")
    )
    return replaced.union(longer).distinct()


def reachable_first(links: DataFrame) -> DataFrame:
    """For every linked text its ``chain``: the first text that links lead
    to.  Each round takes the first of the neighbours' chains, then that
    one's own chain, so distances shrink fast; every round is stored."""
    spark = links.sparkSession
    both = replace_table(
        links.union(links.select("b", "a")).distinct(), new_location(spark, "name_links")
    )
    chains = both.groupBy(F.col("a").alias("core")).agg(F.min(F.least("a", "b")).alias("chain"))
    while True:
        chains = replace_table(chains, new_location(spark, "name_chains"))
        near = both.join(chains.withColumnRenamed("core", "b"), "b").groupBy(F.col("a").alias("core")).agg(
            F.min("chain").alias("near")
        )
        closer = chains.join(near, "core").select("core", F.least("chain", "near").alias("chain"), F.col("chain").alias("old"))
        onward = chains.select(F.col("core").alias("chain"), F.col("chain").alias("next"))
        closer = closer.join(onward, "chain").select("core", F.least("chain", "next").alias("chain"), "old")
        closer = replace_table(closer, new_location(spark, "name_chains"))
        chains = closer.drop("old")
        if closer.where("chain <> old").isEmpty():
            return chains


def chain_name_spellings(restaurants: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Every distinct name of ``restaurants`` (``camis``, ``dba``) with its
    chain's most used name and number of locations.

    Names belong together if they differ only in case, accents, spaces and
    punctuation, or by one letter if they are long enough, directly or
    through other names.  Names without letters and digits are left out."""
    spark = restaurants.sparkSession
    named = restaurants.select("camis", "dba").dropna().distinct()
    uses = named.groupBy("dba").agg(F.count(F.lit(1)).alias("uses")).withColumn("core", name_core("dba"))
    uses = replace_table(uses.where("core <> ''"), new_location(spark, "name_uses"))
    chains = reachable_first(similar_cores(uses.select("core").distinct(), min_length))
    names = uses.join(chains, "core", "left").select("dba", "uses", F.coalesce("chain", "core").alias("chain"))
    names = replace_table(names, new_location(spark, "chain_names"))
    best = first_per_group(names, ["chain"], [F.col("uses").desc(), F.col("dba")])
    sizes = named.join(names, "dba").groupBy("chain").agg(F.count_distinct("camis").alias("locations"))
    described = best.select("chain", F.col("dba").alias("chain_name")).join(sizes, "chain")
    return names.join(described, "chain").select(F.col("dba").alias("restaurant_name"), "chain_name", "locations")
