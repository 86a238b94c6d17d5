"""Game accounts that share IP addresses, directly or through other accounts: players with several accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eltkit.functions.ip import ip_to_int
from eltkit.operators.components import connected_components
from eltkit.plans.game_logs import typed_view
from eltkit.session import job_dir, read_table
from eltkit.sinks.tables import overwrite


def addresses_used(typed: DataFrame) -> DataFrame:
    """Each gamer with each valid address they used, once."""
    used = typed.select(F.col("user_login").alias("gamer_name"), ip_to_int("ip_address").alias("ip"))
    return used.where("gamer_name is not null and ip is not null").distinct()


def linked_accounts(used: DataFrame) -> DataFrame:
    """For every gamer of ``used`` (``gamer_name``, ``ip``; rows differ): the group of all gamers linked to them through
    shared addresses, named after its least member, with its size, and how many addresses the gamer used.

    Each gamer is linked to the least gamer of each address, not to all others there, so an address that many share
    gives no more links than it has gamers.
    """
    least = used.groupBy("ip").agg(F.min("gamer_name").alias("b"))
    links = used.join(least, "ip").select(F.col("gamer_name").alias("a"), "b")
    roots = connected_components(links).select(F.col("node").alias("gamer_name"), "root")
    gamers = used.groupBy("gamer_name").agg(F.count("ip").alias("addresses")).join(roots, "gamer_name", "left")
    gamers = gamers.select("gamer_name", F.coalesce("root", "gamer_name").alias("group_name"), "addresses")
    sizes = gamers.groupBy("group_name").agg(F.count("gamer_name").alias("group_size"))
    return gamers.join(sizes, "group_name").select("gamer_name", "group_name", "group_size", "addresses")


def linked_accounts_query(spark: SparkSession, root: str) -> DataFrame:
    path = job_dir(spark, "gamer_addresses")
    overwrite(addresses_used(typed_view(read_table(spark, root, "game_logs"))), path)
    return linked_accounts(spark.read.parquet(path))
