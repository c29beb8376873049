"""Parallel fetches from remote APIs with a caller-supplied fetch function.

The id range or the seeds are a DataFrame, partitioned across executors;
each task calls ``fetch`` for its slice inside ``mapInArrow``,
so fetch concurrency is the number of tasks.  Missing ids yield no row;
overload and server errors are retried with backoff; a request that keeps
failing fails the task, which Spark retries.
"""

from __future__ import annotations

import time
from typing import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tidemark.session import ensure_checkpoint_dir


class NotFound(Exception):
    """The id does not exist (HTTP 404): skipped, no row."""


class Retryable(Exception):
    """Overload (429), a server error (5xx) or a network error: try again."""


def _with_retries(call, attempts: int, backoff: float):
    for i in range(attempts):
        try:
            return call()
        except Retryable:
            if i == attempts - 1:
                raise
            time.sleep(backoff * (2**i))


def _flush(rows: list, schema: T.StructType) -> pa.RecordBatch:
    """The records as a batch; Arrow keeps every integer exact, also beside a NULL."""
    out = pa.RecordBatch.from_pylist(rows, to_arrow_schema(schema, timestamp_utc=True))
    rows.clear()
    return out


def fetch_requests(
    requests: DataFrame,
    fetch: Callable[[dict], dict],
    schema: T.StructType,
    attempts: int = 5,
    backoff: float = 0.05,
    batch_rows: int = 10_000,
    tasks: int | None = None,
) -> DataFrame:
    """Call ``fetch(request)`` for every request row, in parallel across tasks.

    Each row of ``requests`` is passed to ``fetch`` as a dict; ``fetch``
    returns one record dict, raises ``NotFound`` (no row) or ``Retryable``
    (retried with exponential backoff).  Records are yielded in batches of at
    most ``batch_rows``, so a task never holds more than that many records.
    Requests run in the partitions they come in, or dealt round-robin over
    ``tasks`` tasks when given: requests fresh from a shuffle of small rows
    may have been coalesced by adaptive execution into very few partitions.
    """
    names = [f.name for f in schema.fields]
    if tasks:
        requests = requests.repartition(tasks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list = []
        for batch in batches:
            for request in batch.to_pylist():
                try:
                    rec = _with_retries(lambda: fetch(request), attempts, backoff)
                except NotFound:
                    continue
                rows.append({n: rec.get(n) for n in names})
                if len(rows) >= batch_rows:
                    yield _flush(rows, schema)
        if rows:
            yield _flush(rows, schema)

    return requests.mapInArrow(run, schema)


def fetch_range(
    spark: SparkSession,
    lo: int,
    hi: int,
    fetch: Callable[[int], dict],
    schema: T.StructType,
    partitions: int | None = None,
    ids_per_task: int = 100_000,
    attempts: int = 5,
    backoff: float = 0.05,
) -> DataFrame:
    """Fetch every id in ``[lo, hi]``; ``fetch(id)`` returns one record dict.

    The range is split into tasks of about ``ids_per_task`` ids (at least one
    per core), so a lost executor costs only its slices.
    """
    if partitions is None:
        partitions = max(spark.sparkContext.defaultParallelism, -(-(hi - lo + 1) // ids_per_task))
    ids = spark.range(lo, hi + 1, numPartitions=partitions)
    return fetch_requests(ids, lambda request: fetch(int(request["id"])), schema, attempts, backoff)


def fetch_pages(
    seeds: DataFrame,
    fetch_page: Callable[[dict, object], tuple[Iterable[dict], object]],
    schema: T.StructType,
    seed_id: str = "client_id",
    partitions: int | None = None,
    attempts: int = 5,
    backoff: float = 0.05,
    batch_rows: int = 10_000,
    seeds_per_task: int = 16,
) -> DataFrame:
    """Follow pages per seed, in parallel across seeds.

    ``fetch_page(seed, token)`` returns ``(records, next_token)``; a None
    token ends the seed.  The token may be a page number, a cursor or a next
    link.  Every record is tagged with its seed's ``seed_id``.  Pages of one
    seed are followed in order by one task, as the token of a page is only
    known after the page before it; records leave the task in batches of at
    most ``batch_rows``, so a seed with very many pages streams through.
    Seeds are dealt round-robin over ``partitions`` tasks (by default one per
    core, or one per ``seeds_per_task`` seeds when there are more): seed rows
    are tiny, so adaptive execution would pack a whole seed list, even one
    split by a hash of the seed id, into a single task.
    """
    names = [f.name for f in schema.fields if f.name != seed_id]
    if partitions is None:
        partitions = max(seeds.sparkSession.sparkContext.defaultParallelism, -(-seeds.count() // seeds_per_task))
    src = seeds.repartition(partitions)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list = []
        for batch in batches:
            for seed in batch.to_pylist():
                token = None
                while True:
                    records, token = _with_retries(lambda: fetch_page(seed, token), attempts, backoff)
                    for rec in records:
                        rows.append({seed_id: seed[seed_id], **{n: rec.get(n) for n in names}})
                        if len(rows) >= batch_rows:
                            yield _flush(rows, schema)
                    if token is None:
                        break
        if rows:
            yield _flush(rows, schema)

    return src.mapInArrow(run, schema)


def fetch_numbered_pages(
    seeds: DataFrame,
    count_pages: Callable[[dict], int],
    fetch_page: Callable[[dict, int], Iterable[dict]],
    schema: T.StructType,
    seed_id: str = "client_id",
    pages_per_task: int = 100,
    attempts: int = 5,
    backoff: float = 0.05,
    batch_rows: int = 10_000,
) -> DataFrame:
    """Fetch page-numbered APIs page-parallel, so one client's pages spread over many tasks.

    ``count_pages(seed)`` asks once per seed for its number of pages; then
    every ``(seed, page)`` request, pages numbered from 0, is range-partitioned
    into tasks of about ``pages_per_task`` consecutive pages, and
    ``fetch_page(seed, page)`` returns that page's records (``NotFound``
    skips the page).  A client holding a large share of all rows is fetched
    by many tasks at once instead of one; each task walks a run of
    neighbouring pages, which suits APIs and stores that read ahead.  The
    page counts, one row per seed, are checkpointed so each seed is counted
    once.
    """
    spark = seeds.sparkSession
    ensure_checkpoint_dir(spark)
    seed_cols = seeds.columns
    names = [f.name for f in schema.fields if f.name != seed_id]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pages = [int(_with_retries(lambda: count_pages(seed), attempts, backoff) or 0) for seed in batch.to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(pages, pa.int64())], [*batch.schema.names, "__pages"])

    counted = seeds.mapInArrow(count, T.StructType(seeds.schema.fields + [T.StructField("__pages", T.LongType())])).checkpoint()
    total = counted.agg(F.sum("__pages")).first()[0] or 0
    pages = F.when(F.col("__pages") > 0, F.sequence(F.lit(0).cast("bigint"), F.col("__pages") - 1))
    requests = counted.select(*[F.col(c) for c in seed_cols], F.explode(pages).alias("__page"))
    requests = requests.repartitionByRange(max(1, -(-total // pages_per_task)), F.col(seed_id), F.col("__page"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list = []
        for batch in batches:
            for request in batch.to_pylist():
                page = int(request.pop("__page"))
                try:
                    records = _with_retries(lambda: fetch_page(request, page), attempts, backoff)
                except NotFound:
                    continue
                for rec in records:
                    rows.append({seed_id: request[seed_id], **{n: rec.get(n) for n in names}})
                    if len(rows) >= batch_rows:
                        yield _flush(rows, schema)
        if rows:
            yield _flush(rows, schema)

    return requests.mapInArrow(run, schema)
