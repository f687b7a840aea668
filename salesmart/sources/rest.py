"""A Spark data source that fetches store records from the store service, in parallel.

The service answers ``GET <url>/number_stores`` with ``{"number_stores": n}`` and
``GET <url>/store_details/<id>`` with one record, for ids ``0..n-1``. The driver asks for
the count once; the id range is split into ``numPartitions`` ranges that executors fetch
concurrently. The total request rate is capped at ``requestsPerSecond`` (each partition
gets an equal share), and throttled (HTTP 429) or failed (5xx, network) requests are
retried with exponential backoff up to ``maxRetries`` times.

Options: ``url``, ``headers`` (JSON object), ``numPartitions`` (default 8),
``requestsPerSecond`` (default 8), ``maxRetries`` (default 5), ``timeout`` seconds
(default 30), ``firstId`` (default 0: ask for records from this id on) and ``transport``: ``http`` (default) or ``file``, which reads each path
under ``url`` as a file holding the response body, for offline runs.

Because Spark may run a read again (on retry or for each action), land the records once
(write them as a table) before cleaning them.

This module imports nothing else from the package, so Spark can ship it to Python
workers by value.
"""

from __future__ import annotations

import json
import time
import urllib.error
import urllib.request

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

# Columns of a store record as the service returns them; all text but the record id.
STORE_RECORD_SCHEMA = (
    "index bigint, address string, longitude string, lat string, latitude string, locality string, "
    "store_code string, staff_numbers string, opening_date string, store_type string, "
    "country_code string, continent string"
)

#: 599 stands for a request that got no answer.
RETRY_STATUSES = {429, 500, 502, 503, 504, 599}


class ServiceError(RuntimeError):
    pass


def _get(url: str, headers: dict, transport: str, timeout: float) -> tuple[int, str]:
    if transport == "file":
        path = url[len("file://"):] if url.startswith("file://") else url
        try:
            with open(path, encoding="utf-8") as handle:
                return 200, handle.read()
        except FileNotFoundError:
            return 404, ""
    request = urllib.request.Request(url, headers=headers)
    try:
        with urllib.request.urlopen(request, timeout=timeout) as response:
            return response.status, response.read().decode("utf-8")
    except urllib.error.HTTPError as err:
        return err.code, ""
    except (urllib.error.URLError, TimeoutError, ConnectionError):
        return 599, ""


def fetch_json(url: str, headers: dict, transport: str = "http", retries: int = 5, timeout: float = 30.0,
               backoff: float = 0.5):
    """GET a JSON document, retrying throttled and failed requests with exponential backoff."""
    for attempt in range(retries + 1):
        status, body = _get(url, headers, transport, timeout)
        if status == 200:
            return json.loads(body)
        if status not in RETRY_STATUSES or attempt == retries:
            raise ServiceError(f"GET {url} answered {status}")
        time.sleep(backoff * (2 ** attempt))
    raise ServiceError(f"GET {url} failed")


class IdRange(InputPartition):
    def __init__(self, start: int, stop: int):
        super().__init__((start, stop))
        self.start, self.stop = start, stop


class StoreServiceReader(DataSourceReader):
    def __init__(self, options: dict, schema):
        self.url = options["url"].rstrip("/")
        self.headers = json.loads(options.get("headers", "{}"))
        self.partitions_wanted = max(int(options.get("numPartitions", 8)), 1)
        self.rate = float(options.get("requestsPerSecond", 8))
        self.retries = int(options.get("maxRetries", 5))
        self.timeout = float(options.get("timeout", 30))
        self.transport = options.get("transport", "http")
        self.first = int(options.get("firstId", 0))
        self.columns = [field.name for field in schema.fields]

    def count(self) -> int:
        return int(fetch_json(f"{self.url}/number_stores", self.headers, self.transport, self.retries,
                              self.timeout)["number_stores"])

    def partitions(self):
        n = self.count()
        asked = max(n - self.first, 0)
        step = -(-asked // self.partitions_wanted)
        return [IdRange(lo, min(lo + step, n)) for lo in range(self.first, n, step)] if asked else [IdRange(0, 0)]

    def read(self, partition: IdRange):
        interval = self.partitions_wanted / self.rate if self.rate > 0 else 0.0
        last = 0.0
        for record_id in range(partition.start, partition.stop):
            wait = last + interval - time.monotonic()
            if wait > 0:
                time.sleep(wait)
            last = time.monotonic()
            record = fetch_json(f"{self.url}/store_details/{record_id}", self.headers, self.transport,
                                self.retries, self.timeout)
            yield tuple(record.get(c) for c in self.columns)


class StoreServiceDataSource(DataSource):
    """``spark.read.format("store_service")``: every store record of the service."""

    @classmethod
    def name(cls) -> str:
        return "store_service"

    def schema(self) -> str:
        return STORE_RECORD_SCHEMA

    def reader(self, schema) -> StoreServiceReader:
        return StoreServiceReader(self.options, schema)


def register(spark) -> None:
    """Make ``format("store_service")`` available, shipping this module to workers by value."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(StoreServiceDataSource)


def read_store_records(spark, url: str, headers: dict | None = None, partitions: int = 8,
                       requests_per_second: float = 8.0, transport: str = "http", max_retries: int = 5, first_id: int = 0):
    """Every store record of the service from ``first_id`` on, fetched in parallel within the rate limit."""
    register(spark)
    return (spark.read.format("store_service")
            .option("url", url).option("headers", json.dumps(headers or {}))
            .option("numPartitions", str(partitions)).option("requestsPerSecond", str(requests_per_second))
            .option("transport", transport).option("maxRetries", str(max_retries)).option("firstId", str(first_id))
            .load())


def number_of_store_records(url: str, headers: dict | None = None, transport: str = "http") -> int:
    """The service's store count."""
    return int(fetch_json(f"{url.rstrip('/')}/number_stores", headers or {}, transport)["number_stores"])
