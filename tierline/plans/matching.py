"""Customers that may be one person registered twice."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.functions.rows import keep_rows
from tierline.model import CUSTOMERS
from tierline.plans.history import latest_per_key
from tierline.session import checkpoint_root
from tierline.sources.warehouse import Warehouse

#: Characters of a letter group, and least similarity of a pair in percent.
GROUP, LEAST = 3, 60
#: About as many names of one letter group are compared with the others of that group in one task.
SHARE = 5_000


def letter_groups(name: Column) -> Column:
    """The distinct runs of GROUP characters; a shorter name is its own only group."""
    starts = F.sequence(F.lit(1), F.greatest(F.length(name) - (GROUP - 1), F.lit(1)))
    return F.array_distinct(F.transform(starts, lambda i: F.substr(name, i, F.lit(GROUP))))


def group_bits(groups: Column) -> Column:
    """A 64-bit number with one bit set for each letter group, chosen by its hash."""
    bit = lambda g: F.call_function("shiftleft", F.lit(1).cast("bigint"), F.pmod(F.xxhash64(g), F.lit(64)).cast("int"))
    return F.aggregate(groups, F.lit(0).cast("bigint"), lambda bits, g: bits.bitwiseOR(bit(g)))


def similar_names(names: DataFrame, percent: int = LEAST) -> DataFrame:
    """Pairs (`a` < `b`) of different names whose letter groups are alike by `percent`, and their `similarity`.

    Two such names share one of the rarest groups of each: when groups are
    put in one order, a name may leave out all but the first few of its own.
    Names that meet there are told apart within the join by their sizes and
    `group_bits`, as two names differ in at least as many groups as bits. The
    few that may be alike are compared in full at once, so that only similar
    pairs are ever written out. A group of many names is dealt over several tasks.
    """
    spark = names.sparkSession
    checkpoint_root(spark)
    grouped = names.select("name", letter_groups(F.col("name")).alias("groups"))
    each = grouped.select("name", F.explode("groups").alias("group"))
    often = each.groupBy("group").agg(F.count(F.lit(1)).alias("n"))
    ordered = each.join(often, "group").groupBy("name").agg(F.sort_array(F.collect_list(F.struct("n", "group"))).alias("groups"))
    size = F.size("groups")
    rarest = F.slice("groups", F.lit(1), size - F.ceil(size * percent / 100).cast("int") + 1)
    known = ordered.select("name", size.alias("size"), group_bits(F.col("groups.group")).alias("bits"), rarest.alias("rarest")).checkpoint()
    first = known.select("name", "size", "bits", F.inline("rarest"))

    def side(n: str, share: Column) -> DataFrame:
        rows = first.select("group", share.alias("share"), *[F.col(c).alias(f"{c}_{n}") for c in ("name", "size", "bits")])
        return rows.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "group", "share")

    shares = F.floor(F.col("n") / SHARE)
    a, b = side("a", F.explode(F.sequence(F.lit(0).cast("bigint"), shares))), side("b", F.pmod(F.xxhash64("name"), shares + 1))
    sizes = F.col("size_a") + F.col("size_b")
    near = (
        (F.bit_count(F.col("bits_a").bitwiseXOR(F.col("bits_b"))) * (100 + percent) <= sizes * (100 - percent))
        & (F.least("size_a", "size_b") * 100 >= F.greatest("size_a", "size_b") * percent)
        & (F.col("name_a") < F.col("name_b"))
    )
    shared = F.size(F.array_intersect(letter_groups(F.col("name_a")), letter_groups(F.col("name_b"))))
    return keep_rows(
        a.join(b, ["group", "share"]).where(near), shared * 100 >= (sizes - shared) * percent,
        F.col("name_a").alias("a"), F.col("name_b").alias("b"), (shared / (sizes - shared)).alias("similarity"),
    ).distinct()


def similar_customers(customers: DataFrame) -> DataFrame:
    """Pairs of different customers with nearly equal names; names are compared once, however many customers share one."""
    full = F.concat("fname", F.lit(" "), "lname")
    name = F.btrim(F.regexp_replace(F.lower(full), " +", " "))
    named = customers.select("customer_id", name.alias("name")).where("name != ''").checkpoint()
    pairs = similar_names(named.select("name").distinct())
    of = lambda side: named.select(F.col("name").alias(side), F.col("customer_id").alias(f"id_{side}"))
    equal = of("a").join(named.select(F.col("name").alias("a"), F.col("customer_id").alias("id_b")), "a").where("id_a < id_b").select("id_a", "id_b", F.lit(1.0).alias("similarity"))
    alike = pairs.join(of("a"), "a").join(of("b"), "b").select("id_a", "id_b", "similarity")
    return equal.unionByName(alike).select(
        F.least("id_a", "id_b").alias("customer_id_a"), F.greatest("id_a", "id_b").alias("customer_id_b"), "similarity")


def customers_under_two_ids(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of customer ids whose current names are nearly equal."""
    checkpoint_root(spark)
    staged = Warehouse(spark, root).table(CUSTOMERS.table)
    return similar_customers(latest_per_key(staged, "customer_id", CUSTOMERS.columns, ["batch_id"]))
