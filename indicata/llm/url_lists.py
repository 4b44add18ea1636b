"""Judge web captures by the URL lists that were in force when they were fetched.

A list is a journal: on a date, a domain is put on it or taken off.  Each entry holds
from its date to the next one for the same domain, and a capture is judged by the entry
of its host, or else of the nearest parent domain, at its own fetch time.  A domain that
was taken off has no entry, so its parents decide.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Time is divided into spans, and those into blocks of 1, 16, 256, ... spans.  An entry
#: is put into the few blocks that its time consists of, however long that is, and a capture
#: looks into one block of each length.
SPAN_SECONDS = 30 * 86400
BLOCK, LENGTHS = 16, 5


def host_of(url: Column) -> Column:
    """The host of an absolute URL in lower case, without user, port and final dot."""
    authority = F.regexp_extract(F.trim(url), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#\\]*)", 1)
    host = F.lower(F.regexp_replace(F.regexp_replace(authority, r"^.*@", ""), r"\.?(:[0-9]*)?$", ""))
    return F.when(host != "", host)


def domains_of(host: Column) -> Column:
    """The host and all its parent domains, longest first."""
    labels = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(labels)),
                       lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))


def list_intervals(entries: DataFrame) -> DataFrame:
    """``entries`` (domain, listed_at, action, category) -> the same with ``until``, the
    time of the domain's next entry; null if there is none.  Entries with the action
    ``removed`` end the one before them and don't hold themselves.

    Of several entries for a domain at one time the last by action and category counts.
    Entries without domain or time never hold.
    """
    clean = (entries.select(F.lower(F.trim("domain")).alias("domain"), F.col("listed_at").cast("timestamp"),
                            "action", "category").where("domain <> '' and listed_at is not null"))
    latest = (clean.groupBy("domain", "listed_at")
              .agg(F.max(F.struct("action", "category")).alias("entry")).select("domain", "listed_at", "entry.*"))
    return (latest.withColumn("until", F.lead("listed_at").over(Window.partitionBy("domain").orderBy("listed_at")))
            .where(~F.col("action").eqNullSafe("removed")))


def time_blocks(first: Column, end: Column) -> Column:
    """(length, block) of the largest blocks that make up the spans from ``first`` up to
    ``end``; at most 2 x ``BLOCK`` of each length."""
    blocks = []
    for length in range(LENGTHS):
        if length < LENGTHS - 1:
            up, down = F.ceil(first / BLOCK), F.floor(end / BLOCK)
            before = F.least(up * BLOCK, end)
            parts = [(first, before), (F.greatest(down * BLOCK, before), end)]
        else:
            up, down, parts = first, end, [(first, end)]
        for low, high in parts:
            numbers = F.when(low < high, F.sequence(low, high - 1)).otherwise(F.array().cast("array<bigint>"))
            blocks.append(F.arrays_zip(F.transform(numbers, lambda n: F.lit(length)).alias("length"), numbers.alias("block")))
        first, end = up, down
    return F.flatten(F.array(*blocks))


def judge_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """``captures`` (page_id, url, fetched_at) -> one row per capture with its ``host``, the
    ``matched_domain``, ``action``, ``category`` and ``listed_at`` of the entry in force,
    and ``allowed``: whether that entry is anything but a block.

    Where no entry holds, its columns are null and the capture is allowed; so it is with
    a null or relative URL or a null time.  Repeated captures are judged each time; other
    columns are ignored.
    """
    captures = captures.select("page_id", "url", F.col("fetched_at").cast("timestamp").alias("fetched_at"),
                               host_of(F.col("url")).alias("host"))
    first, last = captures.agg(F.min("fetched_at"), F.max("fetched_at")).first()

    def span(time: Column) -> Column:
        return F.floor(F.unix_timestamp(time) / SPAN_SECONDS)

    in_force = (list_intervals(entries)
                .where((F.col("listed_at") <= F.lit(last)) & (F.col("until").isNull() | (F.col("until") > F.lit(first))))
                .withColumns({"first": span(F.greatest("listed_at", F.lit(first))),
                              "end": span(F.least(F.coalesce("until", F.lit(last)), F.lit(last))) + 1})
                .withColumn("part", F.explode(time_blocks(F.col("first"), F.col("end")))).drop("first", "end"))
    #: Captures of one host in one second share an answer, so the join sees them once.
    asked = captures.select("host", "fetched_at").where("host is not null and fetched_at is not null").distinct()
    parts = F.array(*(F.struct(F.lit(n).alias("length"), F.floor(span(F.col("fetched_at")) / BLOCK ** n).alias("block"))
                      for n in range(LENGTHS)))
    domains = (asked.select("host", "fetched_at", F.explode(domains_of(F.col("host"))).alias("domain"))
               .withColumn("part", F.explode(parts)))
    found = (domains.join(in_force, ["domain", "part"])
             .where("listed_at <= fetched_at and (until is null or fetched_at < until)")
             .groupBy("host", "fetched_at")
             .agg(F.max_by(F.struct(F.col("domain").alias("matched_domain"), "action", "category", "listed_at"),
                           F.length("domain")).alias("entry")))
    return (captures.join(found, ["host", "fetched_at"], "left")
            .select("page_id", "url", "host", "fetched_at", "entry.*")
            .withColumn("allowed", F.coalesce(F.col("action") != "block", F.lit(True))))
