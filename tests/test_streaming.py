"""Streams fed in several batches, with a stop and restart in between, end with
the same tables as the batch jobs on the whole input."""

import datetime as dt
import glob
import os
import random
import shutil

from pyspark.sql import Window
from pyspark.sql import functions as F

from indicata.streaming.upsert import read_merged
from indicata.plans import prices


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def split_table(spark, tables, name, order, dest, n):
    """Copy a table as ``n`` files in table order, and return the file folders."""
    df = spark.read.parquet(f"{tables}/{name}.parquet")
    # Small test tables: one ordered window is fine here.
    w = df.withColumn("_part", F.ntile(n).over(Window.orderBy(*order)))
    out = []
    for i in range(1, n + 1):
        p = f"{dest}/part{i}"
        w.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(p)
        out.append(p)
    return out


def feed(pieces, landing, k):
    for p in pieces[:k]:
        for f in glob.glob(f"{p}/part-*.parquet"):
            shutil.copy(f, f"{landing}/{p.rsplit('/', 1)[1]}.parquet")


def test_merging_no_rows_first_and_a_stop_before_the_switch(spark, tmp_path, monkeypatch):
    import datetime as dt

    import pytest

    from indicata.streaming import upsert

    path, order = str(tmp_path / "t"), [F.col("v").desc()]
    row = spark.createDataFrame([(1, 1, dt.date(2024, 1, 1))], "k int, v int, m date")
    upsert.merge_into(row.limit(0), path, ["k"], order, "m")
    assert read_merged(spark, path).count() == 0
    upsert.merge_into(row, path, ["k"], order, "m")
    with monkeypatch.context() as stop:
        stop.setattr(upsert, "commit_version", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            upsert.merge_into(row.withColumn("v", F.lit(2)), path, ["k"], order, "m")
    assert [r.v for r in read_merged(spark, path).collect()] == [1]
    upsert.merge_into(row.withColumn("v", F.lit(2)), path, ["k"], order, "m")
    assert [r.v for r in read_merged(spark, path).collect()] == [2]


def test_few_responses_tell_all_quiet_spells(spark):
    """Made-up fetch times, dense for weeks and then far apart, against a plain search."""
    rng, day = random.Random(3), dt.timedelta(days=1)
    heard = []
    for ticker in ("A", "B", "C", None):
        at = dt.datetime(2020, 1, 1)
        for _ in range(400):
            at += rng.choice([0, 0.1, 1, 3, rng.choice([1, 1, 1, 29, 89, 90, 91, 200])]) * day
            heard.append((ticker, at, rng.random() < 0.7))
    expected, latest = set(), max(at for _, at, _ in heard)
    for ticker in {t for t, _, _ in heard}:
        own = [(at, valid) for t, at, valid in heard if t == ticker]
        usable = {at for at, valid in own if valid}
        for start in usable | {min(own)[0]}:
            end = min((at for at in usable if at > start), default=None)
            if (end or latest) - start > 90 * day:
                expected.add((ticker, start, start + 90 * day, end))
    rng.shuffle(heard)
    schema = "ticker string, fetched_at timestamp_ntz, valid boolean"
    first, rest = (spark.createDataFrame(part, schema) for part in (heard[:700], heard[700:]))
    kept = prices.outer_responses(prices.outer_responses(first).unionByName(rest))
    assert kept.count() < len(heard)
    found = prices.quiet_spells(kept).collect()
    assert expected and sorted(map(str, expected)) == sorted(str(tuple(r)) for r in found)
