"""Tables that are kept current by replacing whole partitions.

Each write puts the partitions it touches into a new folder.  A small versioned index
then names the folder of every partition, and a new version of that index makes the
write current in one step.  A run that stops before that leaves the table as it was, and
readers never see half a write.  Folders that no version names any more are left for the
caller's retention policy.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from indicata.operators import keep_latest
from indicata.sinks.versioned import commit_version, path_exists, read_current

_INDEX = "partition_value string, folder string, table_schema string"


def _index(spark: SparkSession, path: str) -> tuple[dict[str, str], StructType | None]:
    """The folder of each partition (a few hundred days or months), and the schema."""
    current = read_current(spark, f"{path}/index")
    rows = [] if current is None else current.collect()
    folders = {r.partition_value: r.folder for r in rows if r.partition_value is not None}
    return folders, StructType.fromJson(json.loads(rows[0].table_schema)) if rows else None


def _read(spark: SparkSession, path: str, folders: dict[str, str], schema: StructType, partition: str) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], schema)
    paths = [f"{path}/data/write={folder}/{partition}={value}" for value, folder in sorted(folders.items())]
    return spark.read.schema(schema).option("basePath", f"{path}/data").parquet(*paths).select(schema.names)


def read_merged(spark: SparkSession, path: str) -> DataFrame:
    """The current rows of a table written by ``merge_into`` or ``replace_partitions``."""
    folders, schema = _index(spark, path)
    if schema is None:
        raise FileNotFoundError(f"no table has been written to {path}")
    return _read(spark, path, folders, schema, schema.names[-1])


def merge_into(rows: DataFrame, path: str, keys: Sequence[str], order: Sequence[Column],
               partition: str) -> None:
    """Upsert ``rows`` into the table at ``path``, partitioned by the date ``partition``.

    Only the partitions present in ``rows`` are read and written; within them the winning
    version per key (first under ``order``) is kept, so merging the same batch twice
    changes nothing.  Merging no rows leaves an empty or unchanged table.
    """
    spark = rows.sparkSession
    touched = rows.select(partition).distinct()
    folders, schema = _index(spark, path)
    if folders:
        days = {str(r[0]) for r in touched.collect()}
        known = _read(spark, path, {v: f for v, f in folders.items() if v in days}, schema, partition)
        rows = known.unionByName(rows.select(known.columns))
    # Shuffled first, so that no task sorts all it has read.  A key lies in one partition;
    # with that in front, rows sorted for their versions are in order for writing too.
    keys = [partition, *keys]
    replace_partitions(keep_latest(rows.repartition(*keys), keys, order), path, partition, touched)


def replace_partitions(rows: DataFrame, path: str, partition: str, touched: DataFrame) -> None:
    """Replace the partitions named in ``touched`` with ``rows``; those without rows are
    gone afterwards."""
    spark, folder = rows.sparkSession, uuid.uuid4().hex
    rows = rows.select(*[c for c in rows.columns if c != partition], partition)
    target = f"{path}/data/write={folder}"
    rows.write.partitionBy(partition).parquet(target)
    folders = _index(spark, path)[0]
    if folders:
        gone = {str(r[0]) for r in touched.distinct().collect()}
        folders = {value: old for value, old in folders.items() if value not in gone}
    folders |= {value: folder for value in _written(spark, target, partition)}
    entries = [(value, old, rows.schema.json()) for value, old in sorted(folders.items())]
    commit_version(spark.createDataFrame(entries or [(None, None, rows.schema.json())], _INDEX).coalesce(1), f"{path}/index")


def _written(spark: SparkSession, folder: str, partition: str) -> list[str]:
    """The partition values that a finished write has files for."""
    if not path_exists(spark, folder):
        return []
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    names = [s.getPath().getName() for s in root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(root)]
    return [name.partition("=")[2] for name in names if name.startswith(f"{partition}=")]


def month_of(col: str) -> Column:
    return F.trunc(F.col(col), "month")
