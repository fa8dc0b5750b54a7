"""Run a streaming job, either once over the backlog or continuously."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

# State is never evicted, so store it off-heap in RocksDB unless the session overrides this.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_QUERY_START_LOCK = Lock()


class Flow(NamedTuple):
    """A streaming DataFrame and the ``foreachBatch`` handler for its new and updated rows.

    Spark may replay the last micro-batch after a restart, so ``store`` must be idempotent.
    """

    name: str
    updates: DataFrame
    store: Callable[[DataFrame, int], object]


@dataclass(frozen=True)
class StreamJob:
    """A set of flows that store their checkpoints and tables in ``folder`` and resume from it.

    ``prepare`` is a setup hook that runs on every start, even if no rows arrive.
    """

    folder: str
    flows: Sequence[Flow]
    result: Callable[[], DataFrame]
    prepare: Callable[[], None] | None = None

    def start(self, every: str | None = None) -> list[StreamingQuery]:
        """Start the flows with a trigger interval like ``"5 minutes"``, or else ``availableNow``."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        if self.prepare:
            self.prepare()
        with _QUERY_START_LOCK, _use_state_store_defaults(
            self.flows[0].updates.sparkSession
        ):
            return [
                flow.updates.writeStream.outputMode("update")
                .option("checkpointLocation", f"{self.folder}/checkpoints/{flow.name}")
                .foreachBatch(flow.store)
                .trigger(**trigger)
                .start()
                for flow in self.flows
            ]

    def catch_up(self) -> DataFrame:
        """Process all data that has arrived since the last run, and return the result."""
        queries = self.start()
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()
        return self.result()


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the state store defaults that the session has not set.

    A query copies the session config when it starts, so they can be unset right afterwards.
    """
    session_conf = spark.conf.getAll
    missing_conf = {
        key: value
        for key, value in _STATE_STORE_DEFAULTS.items()
        if key not in session_conf
    }
    for key, value in missing_conf.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in missing_conf:
            spark.conf.unset(key)
