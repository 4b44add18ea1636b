"""A remote service as a Spark data source: read once, or polled as a stream."""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

from indicata.sources.fetch import FETCH_SCHEMA

PARTITIONS = 8
EVERY_SECONDS = 86400.0


def document_source(request: Callable[..., tuple], name: str = "documents_by_key") -> type[DataSource]:
    """A data source with one row of ``FETCH_SCHEMA`` for each key, fetched by ``request``
    (see ``fetch.requester``).  Register it with ``spark.dataSource.register`` and read it as
    ``spark.read.format(name)`` or ``spark.readStream.format(name)``.

    Options: ``keys``, one a line, blank ones and repeats left out; ``partitions``, the most
    requests at a time; and for streams ``every``, the seconds from one round of requests to
    the next.  Rounds follow the clock.  A stream begins with a round at once, and makes one
    for all those missed while it was stopped.  A round cut off by a failure is repeated, so
    sinks that replace a batch's rows get each round once.

    The keys pass through Spark's driver, which suits a watch list; ``fetch_by_key`` takes
    them from a DataFrame of any size.  Addresses and credentials stay within ``request``
    and don't show in plans.
    """
    def planned(options: dict) -> list[InputPartition]:
        keys = list(dict.fromkeys(key.strip() for key in options.get("keys", "").splitlines() if key.strip()))
        tasks = min(int(options.get("partitions", PARTITIONS)), len(keys))
        return [InputPartition(keys[task::tasks]) for task in range(tasks)] or [InputPartition([])]

    def fetched(partition: InputPartition) -> Iterator[tuple]:
        return map(request, partition.value)

    class Once(DataSourceReader):
        def __init__(self, options: dict):
            self.options = options

        def partitions(self) -> list[InputPartition]:
            return planned(self.options)

        def read(self, partition: InputPartition) -> Iterator[tuple]:
            return fetched(partition)

    class Rounds(DataSourceStreamReader):
        def __init__(self, options: dict):
            self.options = options

        def latestOffset(self) -> dict:
            import time

            return {"round": int(time.time() // float(self.options.get("every", EVERY_SECONDS)))}

        def initialOffset(self) -> dict:
            return {"round": self.latestOffset()["round"] - 1}

        def partitions(self, start: dict, end: dict) -> list[InputPartition]:
            return planned(self.options)

        def read(self, partition: InputPartition) -> Iterator[tuple]:
            return fetched(partition)

    class Documents(DataSource):
        @classmethod
        def name(cls) -> str:
            return name

        def schema(self) -> str:
            return FETCH_SCHEMA

        def reader(self, schema) -> DataSourceReader:
            return Once(self.options)

        def streamReader(self, schema) -> DataSourceStreamReader:
            return Rounds(self.options)

    return Documents
