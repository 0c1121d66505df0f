"""Run and monitor several streaming queries as one job."""

import logging
from ast import literal_eval
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import replace
from threading import Event

from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import SourceProgress

from playstats.streaming.job import StreamJob

logger = logging.getLogger(__name__)

QueryStarter = Callable[[StreamJob], StreamingQuery]

_POLL_SECONDS = 1


def run(
    job: StreamJob, starters: Sequence[QueryStarter], stop_event: Event | None = None
) -> None:
    """Start the queries and await termination. If one fails, stop the others and raise its error.

    A backlog job ends when every query has finished. A live job ends when any query does, or when
    `stop_event` is set, in which case it drains pending messages before returning. If none are pending,
    windows closed by its last batch stay in the checkpoint until the next message arrives.
    """
    is_live = job.settings.interval is not None
    stop_event = stop_event or Event()
    last_batch_ids = {}

    def check_query(query: StreamingQuery) -> None:
        last_batch_ids[query.name] = log_progress(
            query, last_batch_ids.get(query.name, -1)
        )
        if error := query.exception():
            raise error

    with running(job, starters) as queries:
        active = list(queries)
        while (
            active
            and not stop_event.is_set()
            and not (is_live and len(active) < len(queries))
        ):
            active[0].awaitTermination(_POLL_SECONDS)
            active = [query for query in queries if query.isActive]
            for query in queries:
                check_query(query)
        for query in active:
            _stop_after_batch(query)
            check_query(query)
    if is_live and stop_event.is_set():
        logger.info("Writing pending messages before stopping")
        run(replace(job, settings=replace(job.settings, interval=None)), starters)


def _stop_after_batch(query: StreamingQuery) -> None:
    """Stop the query after its current batch completes, so that the batch is not reprocessed."""

    def get_last_batch_id() -> int | None:
        return query.lastProgress.batchId if query.lastProgress else None

    initial_batch_id = get_last_batch_id()
    while (
        query.isActive
        and query.status["isTriggerActive"]
        and get_last_batch_id() == initial_batch_id
    ):
        query.awaitTermination(_POLL_SECONDS)
    query.stop()


@contextmanager
def running(
    job: StreamJob, starters: Iterable[QueryStarter]
) -> Iterator[list[StreamingQuery]]:
    """Start and yield the queries. Stop them all on exit, or if one fails to start."""
    with ExitStack() as stack:
        queries = []
        for start_query in starters:
            queries.append(start_query(job))
            stack.callback(queries[-1].stop)
        yield queries


def log_progress(query: StreamingQuery, last_batch_id: int = -1) -> int:
    """Log input and dropped late row counts for each batch after `last_batch_id`, and return the last batch id seen.

    Spark counts dropped rows at the state operator, so several late events for one listener and group may count as one.
    """
    for progress in query.recentProgress:
        if progress.batchId > last_batch_id and "addBatch" in progress.durationMs:
            last_batch_id = progress.batchId
            dropped = sum(
                operator.numRowsDroppedByWatermark
                for operator in progress.stateOperators
            )
            level = logging.WARNING if dropped else logging.INFO
            log_format = "%s: batch %d read %d rows and dropped %d late rows"
            logger.log(
                level,
                log_format,
                query.name,
                progress.batchId,
                progress.numInputRows,
                dropped,
            )
            if consumer_lag := sum(map(_get_consumer_lag, progress.sources)):
                logger.info(
                    "%s: %d messages are still waiting", query.name, consumer_lag
                )
    return last_batch_id


def _get_consumer_lag(source: SourceProgress) -> int:
    """Return the number of Kafka messages beyond the batch's end offsets, or 0 for other sources."""
    if not source.description.startswith("Kafka") or not source.latestOffset.startswith(
        "{"
    ):
        return 0
    # PySpark reports offsets as a stringified dict.
    end_offsets = literal_eval(source.endOffset)
    latest_offsets = literal_eval(source.latestOffset)
    return sum(
        sum(latest_offsets[topic].values()) - sum(offsets.values())
        for topic, offsets in end_offsets.items()
    )
