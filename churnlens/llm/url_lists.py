"""URL block and allow lists as they stood when each page was fetched.

A list is a log of dated edits: from a time on, an entry blocks, allows, or is gone.
Each edit holds until the entry's next one, which gives validity intervals. A capture
is joined with the intervals of its host and of the domains above it, and keeps those
that hold its fetch time and whose path its own path starts with. The most specific
entry decides: the longest domain, then the longest path.

An entry is a domain (``example.org``) with an optional path (``example.org/blog``),
which matches whole path segments. Case counts in paths only; user names, ports,
queries and fragments are ignored, and so are blanks around a URL and a host's last dot.

Defined results: a URL without a host, or a null fetch time, meets no entry and is not
blocked. Edits with a null entry, time or action are ignored. Of edits of one entry at
one time the last in the order of actions counts (allow, block, remove). Captures that
are equal in all given columns are one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

HOST = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]+)"
PATH = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//[^/?#]*([^?#\s]*)"


def host(url: Column) -> Column:
    return F.rtrim(F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), HOST, 1)), F.lit("."))


def validity(edits: DataFrame) -> DataFrame:
    """``domain``, ``path``, ``action``, ``since`` and ``until`` (null: still valid) from edits (``entry``, ``action``, ``at``)."""
    known = edits.dropna(subset=["entry", "action", "at"]).select(
        F.lower(F.substring_index("entry", "/", 1)).alias("domain"),
        F.rtrim(F.regexp_extract("entry", r"^[^/]*(/.*)?$", 1), F.lit("/")).alias("path"),
        "action",
        F.col("at").alias("since"),
    )
    own = Window.partitionBy("domain", "path").orderBy("since", "action")
    return known.distinct().withColumn("until", F.lead("since").over(own)).filter("(until is null or until > since) and action in ('allow', 'block')")


def listed(captures: DataFrame, url: str, fetched: str, edits: DataFrame) -> DataFrame:
    """The captures with ``blocked``, and the deciding ``entry`` with the time since when it stood (null: none)."""
    intervals = validity(edits)
    columns = captures.columns
    labels = F.split(F.col("_host"), r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    reached = (
        captures.withColumns({"_host": host(F.col(url)), "_path": F.regexp_extract(F.coalesce(F.col(url), F.lit("")), PATH, 1)})
        .withColumn("domain", F.explode(above))
        .drop("_host")
    )
    valid = (F.col(fetched) >= F.col("since")) & (F.col("until").isNull() | (F.col(fetched) < F.col("until")))
    under = F.startswith(F.concat(F.col("_path"), F.lit("/")), F.concat(F.col("path"), F.lit("/")))
    rule = F.struct(F.length("domain").alias("width"), F.length("path").alias("depth"), F.concat("domain", "path").alias("entry"), "action", "since")
    met = reached.join(intervals, "domain", "left").withColumn("_rule", F.when(valid & under, rule))
    best = met.groupBy(*columns).agg(F.max("_rule").alias("_rule"))
    return best.select(*columns, F.coalesce(F.col("_rule.action") == "block", F.lit(False)).alias("blocked"), F.col("_rule.entry").alias("entry"), F.col("_rule.since").alias("since"))
