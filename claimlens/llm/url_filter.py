"""Filtering captured web pages by dated lists of addresses.

Lists change: an address is added on one day and may be removed on another.
Each entry becomes intervals during which it holds, and every capture is judged
by the entries that held when it was fetched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlens.llm.common import look_up


def validity(changes: DataFrame) -> DataFrame:
    """``list, pattern, valid_from, valid_to`` from dated changes ``list, pattern, listed, changed_at``.

    ``listed`` is true where an entry is added and false where it is removed.
    The end is exclusive, and null while the entry holds. Changes that leave an
    entry as it was don't end its interval. Of several changes at one time
    removal wins. Changes with a null count as not made. Patterns are compared
    in lower case, without scheme, ``www.`` and closing slash.
    """
    pattern = F.regexp_replace(F.lower(F.trim("pattern")), r"^[a-z][a-z0-9+.-]*://|/+$", "")
    changes = (changes.select("list", F.regexp_replace(pattern, r"^www\.", "").alias("pattern"), "changed_at", "listed").dropna()
               .where("pattern <> ''").groupBy("list", "pattern", "changed_at").agg(F.min("listed").alias("listed")))
    order = Window.partitionBy("list", "pattern").orderBy("changed_at")
    turns = changes.withColumn("before", F.coalesce(F.lag("listed").over(order), F.lit(False))).where("listed <> before")
    return (turns.withColumn("valid_to", F.lead("changed_at").over(order)).where("listed")
            .select("list", "pattern", F.col("changed_at").alias("valid_from"), "valid_to"))


def patterns_of(url: Column) -> Column:
    """All patterns that cover ``url``: its host, each domain above, and the host with each part of the path."""
    bare = F.regexp_replace(F.coalesce(url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?|[?#].*$", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(bare, r"^[^/:]*", 0)), r"^www\.", "")
    names = F.split(host, r"\.")
    domains = F.transform(names, lambda _, i: F.array_join(F.slice(names, i + 1, F.size(names)), "."))
    path = F.filter(F.split(F.lower(F.regexp_extract(bare, r"/(.*)$", 1)), "/"), lambda part: part != "")
    below = F.transform(path, lambda _, i: F.concat_ws("/", host, F.array_join(F.slice(path, 1, i + 1), "/")))
    return F.array_distinct(F.filter(F.concat(domains, below), lambda p: p != ""))


def judge(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """``id, url, fetched_at, blocked, lists`` for each row of ``id, url, fetched_at``.

    ``lists`` names the lists with an entry that covered the address when it
    was fetched, in order. An entry covers its host, hosts below it, and with a
    path the addresses under that path. Captures without an address or time are
    not blocked. Repeated rows stay. Empty tables give an empty result or, for
    empty lists, no blocked capture.
    """
    captures = captures.select("id", "url", "fetched_at", F.xxhash64("url", "fetched_at", "id").alias("key"))
    # One row per pattern, with all times that it was listed.
    listed = validity(changes).groupBy("pattern").agg(F.collect_list(F.struct("list", "valid_from", "valid_to")).alias("entries"))
    asked = captures.where("fetched_at IS NOT NULL").select("key", "fetched_at", F.explode(patterns_of(F.col("url"))).alias("pattern"))
    held = F.filter("entries", lambda e: (e["valid_from"] <= F.col("fetched_at")) & (e["valid_to"].isNull() | (F.col("fetched_at") < e["valid_to"])))
    hits = (look_up(asked, listed, "pattern", "key").select("key", F.explode(held).alias("entry"))
            .groupBy("key").agg(F.sort_array(F.collect_set("entry.list")).alias("lists")))
    none = F.array().cast("array<string>")
    return captures.join(hits, "key", "left").select("id", "url", "fetched_at", F.col("lists").isNotNull().alias("blocked"),
                                                     F.coalesce("lists", none).alias("lists"))
