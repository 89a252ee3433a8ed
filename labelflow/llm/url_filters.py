"""Block and allow lists over time, applied to web captures.

List entries carry the day they were added or removed.  They become intervals
in which an entry holds, and a capture is judged by the entries that held when
it was fetched, not by today's list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labelflow.session import scratch_path


def plain_host(host: Column) -> Column:
    """A host in lower case without a leading ``www.`` and a final dot; null if nothing is left."""
    return F.nullif(F.regexp_replace(F.lower(F.trim(host)), r"^www\.|\.$", ""), F.lit(""))


def host_of(url: Column) -> Column:
    """Lower-case host of a URL without user, port, a leading ``www.`` and a final dot; null if there is none."""
    return plain_host(F.regexp_extract(F.lower(F.trim(url)), r"^(?:[a-z][a-z0-9+.\-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]*)", 1))


def parent_hosts(host: Column) -> Column:
    """The host and the domains above it, longest first: ``a.b.c`` gives ``a.b.c``, ``b.c`` and ``c``."""
    labels = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """``domain, category, since, until`` from dated list entries.

    ``entries`` has ``domain, category, listed_at`` and ``active``: true where
    the entry is added, false where it is removed.  An interval includes its
    start and not its end; an entry that was never removed has a null end.  Of
    several entries of one moment a removal wins.  Repeated additions continue
    an interval, and entries with a null in any column are ignored.  Domains are
    written like the hosts of captures (``plain_host``), so that differently
    written entries of one domain share its history.
    """
    changes = entries.withColumn("domain", plain_host(F.col("domain"))).where("domain is not null and category is not null and listed_at is not null and active is not null")
    changes = changes.groupBy("domain", "category", "listed_at").agg(F.min("active").alias("active"))
    order = Window.partitionBy("domain", "category").orderBy("listed_at")
    changed = changes.withColumn("before", F.lag("active", 1, False).over(order)).where("active <> before")
    spans = changed.withColumn("until", F.lead("listed_at").over(order)).where("active")
    return spans.select("domain", "category", F.col("listed_at").alias("since"), "until")


def filter_captures(captures: DataFrame, entries: DataFrame, url_column: str = "url", time_column: str = "fetched_at", allow: str = "allow", into: str = "verdict") -> DataFrame:
    """The rows of ``captures`` with a struct ``into``: ``host``, ``domain``, ``category``, ``since`` and ``blocked``.

    An as-of join: for each domain at or above a capture's host, the list as it
    stood at the fetch time counts.  The longest listed domain decides; for one
    domain an ``allow`` entry wins, then the first category by name.  Captures
    without a listed domain, URL or fetch time are not blocked.  Every row comes
    back once, repeated ones too.

    Hosts and times are judged once however many captures share them, so a
    host with a third of all captures costs one row per distinct time and task.
    The list's history of one domain travels as one array, so a domain's hosts
    meet it in a plain equality join.  Histories are stored before it: between
    plain tables Spark can split a domain such as ``com`` over many tasks.
    """
    moment = F.col(f"`{time_column}`")
    host = host_of(F.col(f"`{url_column}`"))
    path = scratch_path(captures.sparkSession, "list-histories")
    validity_intervals(entries).groupBy("domain").agg(F.collect_list(F.struct("category", "since", "until")).alias("history")).write.parquet(path)
    spans = captures.sparkSession.read.parquet(path)
    asked = captures.select(host.alias("host"), moment.alias("moment")).where("host is not null and moment is not null").distinct()
    asked = asked.select("host", "moment", F.explode(parent_hosts(F.col("host"))).alias("domain"))
    held = F.filter("history", lambda s: (s["since"] <= F.col("moment")) & (s["until"].isNull() | (s["until"] > F.col("moment"))))
    ranked = F.transform(held, lambda s: F.struct(-F.length("domain"), (s["category"] != allow).alias("blocked"), s["category"].alias("category"), s["since"].alias("since"), F.col("domain").alias("domain")))
    best = asked.join(spans, "domain").select("host", "moment", F.array_min(ranked).alias("best")).where("best is not null")
    best = best.groupBy("host", "moment").agg(F.min("best").alias("best"))
    rows = captures.select(F.struct("*").alias("row"), host.alias("own_host"), moment.alias("own_moment"))
    rows = rows.join(best, (rows["own_host"] == best["host"]) & (rows["own_moment"] == best["moment"]), "left")
    verdict = F.struct(F.col("own_host").alias("host"), F.col("best.domain").alias("domain"), F.col("best.category").alias("category"), F.col("best.since").alias("since"), F.coalesce("best.blocked", F.lit(False)).alias("blocked"))
    return rows.select(*[F.col("row").getField(c).alias(c) for c in captures.columns if c != into], verdict.alias(into))
