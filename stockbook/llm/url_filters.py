"""URL filters with a memory: each capture is judged by the lists of its own day.

List entries are dated notes that a host, a domain or an address prefix went
on or off a list.  They become intervals of validity, and a capture is
blocked by the entries that held when it was fetched, so old captures don't
fall to newer lists.  Everything is joins and aggregates on columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def plain_address(url: Column) -> Column:
    """``host/path`` of an address: no scheme, login, port, query, fragment or closing slash; host in lower case."""
    rest = F.regexp_replace(F.trim(url), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?", "")
    rest = F.regexp_replace(rest, r"[?#][\s\S]*$", "")
    host = F.lower(F.regexp_extract(rest, r"^([^/:]*)", 1))
    return F.rtrim(F.concat(F.rtrim(host, F.lit(".")), F.regexp_replace(rest, r"^[^/]*", "")), F.lit("/"))


def full_address(url: Column) -> Column:
    """The plain address with its query, if it has one."""
    address = plain_address(url)
    query = F.regexp_extract(F.regexp_replace(F.trim(url), r"#[\s\S]*$", ""), r"\?[\s\S]+$", 0)
    return F.when(address == "", address).otherwise(F.concat(address, query))


def match_keys(url: Column) -> Column:
    """What an entry may say to match an address: its host, the domains above it, each path prefix, and all of it with its query."""
    address = plain_address(url)
    labels = F.split(F.split(address, "/")[0], r"\.")
    steps = F.split(address, "/")
    domains = F.transform(labels, lambda x, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))
    paths = F.transform(steps, lambda x, i: F.array_join(F.slice(steps, 1, i + 1), "/"))
    return F.filter(F.array_distinct(F.concat(domains, paths, F.array(full_address(url)))), lambda x: x != "")


def validity(entries: DataFrame) -> DataFrame:
    """(key, list_name, since, until): when each listed value held; ``until`` is exclusive, null if it still holds.

    ``entries`` has list_name, value, noted_at and listed (true: added, false:
    removed).  Of notes at the same time, an addition wins.  Notes without a
    value, a time or a direction say nothing.  A value with a query is about
    that one address, not about the others of its path.
    """
    notes = entries.select(
        full_address(F.col("value")).alias("key"), F.coalesce("list_name", F.lit("")).alias("list_name"), "noted_at", "listed"
    ).filter("key != '' AND noted_at IS NOT NULL AND listed IS NOT NULL")
    states = notes.groupBy("key", "list_name", "noted_at").agg(F.max("listed").alias("listed"))
    times = Window.partitionBy("key", "list_name").orderBy("noted_at")
    return states.withColumn("until", F.lead("noted_at").over(times)).filter("listed").select(
        "key", "list_name", F.col("noted_at").alias("since"), "until"
    )


def filter_urls(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """(page_id, url, fetched_at, blocked, matches) for every capture.

    ``matches`` counts the entries that blocked it.  Captures without an
    address or a time match nothing; rows equal in all three columns are one
    capture.  Without entries nothing is blocked, and without captures there
    are no rows.
    """
    page = ("page_id", "url", "fetched_at")
    keyed = captures.select(*page, F.explode_outer(match_keys(F.col("url"))).alias("key"))
    held = (F.col("fetched_at") >= F.col("since")) & (F.col("until").isNull() | (F.col("fetched_at") < F.col("until")))
    hits = keyed.join(validity(entries).withColumnRenamed("key", "entry"), (F.col("key") == F.col("entry")) & held, "left")
    seen = hits.select(*page, F.col("entry"), "list_name").groupBy(*page).agg(F.count("entry").alias("matches"))
    return seen.select(*page, (F.col("matches") > 0).alias("blocked"), "matches")
