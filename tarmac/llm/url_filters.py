"""Checking captured URLs against dated lists: an entry counts while it stood on its list."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

URL_PARTS = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)(?::[0-9]*)?([^?#]*)"


def without_root_dot(name: Column) -> Column:
    """A host, or a host with a path, without the dot that may end a host's full name."""
    return F.regexp_replace(name, r"^([^/]*[^/.])\.(?=/|$)", "$1")


def listed_names(url: Column) -> Column:
    """Everything an entry may name to match a URL: its host, parent domains, and the host with leading path parts."""
    host = without_root_dot(F.lower(F.regexp_extract(url, URL_PARTS, 1)))
    labels, path = F.split(host, r"\."), F.array_remove(F.split(F.regexp_extract(url, URL_PARTS, 2), "/"), "")
    domains = F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))
    folders = F.transform(path, lambda _, i: F.concat_ws("/", host, F.array_join(F.slice(path, F.lit(1), i + 1), "/")))
    return F.when(host != "", F.array_distinct(F.concat(domains, folders))).otherwise(F.array().cast("array<string>"))


def validity_intervals(changes: DataFrame) -> DataFrame:
    """(list_name, name, valid_from, valid_to) from dated additions and removals of list entries.

    ``changes`` has list_name, name, action ("add" or "remove") and changed_at. An entry holds from
    its addition until the next change of the same entry; a removal wins over an addition at the same
    time. Changes with a NULL in any of these columns are left out.
    """
    order = Window.partitionBy("list_name", "name").orderBy("changed_at", "action")
    dated = changes.select("list_name", without_root_dot(F.lower("name")).alias("name"), "action", "changed_at").dropna()
    return (
        dated.withColumn("valid_to", F.lead("changed_at").over(order))
        .where((F.col("action") == "add") & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("changed_at"))))
        .select("list_name", "name", F.col("changed_at").alias("valid_from"), "valid_to")
    )


def filter_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """(page_id, url, fetched_at, lists, blocked): each capture with the lists it stood on when fetched.

    ``captures`` has page_id, url and fetched_at. Equal (url, fetched_at) pairs are looked up once,
    so a page captured over and over costs one lookup. A capture whose URL or time is NULL, or whose
    URL names no host, is on no list. One row per input row.
    """
    looked_up = captures.select("url", "fetched_at").dropna().distinct()
    names = looked_up.select("url", "fetched_at", F.explode(listed_names(F.col("url"))).alias("path_name"))
    names = names.withColumn("name", F.lower("path_name"))
    valid = (F.col("fetched_at") >= F.col("valid_from")) & (
        F.col("valid_to").isNull() | (F.col("fetched_at") < F.col("valid_to"))
    )
    hits = (
        names.join(validity_intervals(changes), "name")
        .where(valid)
        .groupBy("url", "fetched_at")
        .agg(F.array_sort(F.collect_set("list_name")).alias("lists"))
    )
    none = F.array().cast("array<string>")
    return (
        captures.select("page_id", "url", "fetched_at")
        .join(hits, ["url", "fetched_at"], "left")
        .select("page_id", "url", "fetched_at", F.coalesce("lists", none).alias("lists"), F.col("lists").isNotNull().alias("blocked"))
    )
