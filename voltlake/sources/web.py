"""Client for the paginated web API that serves documents by country.

A *transport* takes a DataFrame of requests (``source_key``, ``page_no``, ``max_results``) and returns
one response per request (``source_key``, ``page_no``, ``http_status``, ``body``, ``error``). Failures
are returned as response rows, so a failed request never aborts the others.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import quote_plus, urlencode
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import from_arrow_schema

from voltlake.operators.ranking import Precedence, keep_first
from voltlake.storage.filesystem import get_java_class

PAGE_KEY = ("source_key", "page_no")

Transport = Callable[[DataFrame], DataFrame]

# Query parameters that request complete documents as JSON.
_FORMAT_PARAMETERS = {"output": "json", "compact": "false", "verbose": "false"}
_RESPONSE_SCHEMA = pa.schema(
    {
        "source_key": pa.string(),
        "page_no": pa.int64(),
        "http_status": pa.int32(),
        "body": pa.string(),
        "error": pa.string(),
    }
)


def fetch_pages(
    pages: DataFrame, transport: Transport, max_results: int | None = None
) -> DataFrame:
    """Request each page once, limited to ``max_results`` documents; ``None`` or 0 omits the limit.

    Every action on the result repeats the requests, so materialize it before reusing it.
    """
    return transport(
        pages.select(
            *PAGE_KEY, lit(max_results or None).cast("int").alias("max_results")
        )
    )


def get_iso_country_codes(spark: SparkSession) -> DataFrame:
    """Return the JVM's ISO 3166-1 alpha-2 country codes in an ``iso_code`` column."""
    codes = get_java_class(spark, "java.util.Locale").getISOCountries()
    return spark.createDataFrame([(code,) for code in codes], "iso_code string")


@dataclass(frozen=True)
class RecordedTransport:
    """Replays the recorded responses for one ``attempt``. Pages with no recording get null response columns."""

    responses: DataFrame
    attempt: int = 1

    def __call__(self, requests: DataFrame) -> DataFrame:
        recorded = self.responses.where(col("attempt") == self.attempt).select(
            "response_id", *_RESPONSE_SCHEMA.names
        )
        deduplicated = keep_first(
            recorded, PAGE_KEY, Precedence(lowest=("response_id",))
        )
        return requests.join(deduplicated, list(PAGE_KEY), "left").select(
            *_RESPONSE_SCHEMA.names
        )


def http_get(url: str, timeout_s: float) -> tuple[int, bytes]:
    """Send a GET request and return the status code and body, including for HTTP error responses."""
    try:
        with urlopen(url, timeout=timeout_s) as response:
            return response.status, response.read()
    except HTTPError as exc:
        return exc.code, exc.read()


@dataclass(frozen=True)
class HttpTransport:
    """Calls the live API from ``n_callers`` tasks, each sleeping ``pause_s`` seconds after every request."""

    url: str
    api_key: str = field(repr=False)
    timeout_s: float = 30.0
    pause_s: float = 1.0
    n_callers: int = 8
    page_parameter: str = "page"
    get: Callable[[str, float], tuple[int, bytes]] = http_get

    def __call__(self, requests: DataFrame) -> DataFrame:
        return requests.repartition(self.n_callers, *PAGE_KEY).mapInArrow(
            self._answer_all, from_arrow_schema(_RESPONSE_SCHEMA)
        )

    def _answer_all(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for request in batch.to_pylist():
                yield pa.RecordBatch.from_pylist(
                    [request | self._answer(**request)], _RESPONSE_SCHEMA
                )
                time.sleep(self.pause_s)

    def _answer(
        self, source_key: str, page_no: int, max_results: int | None
    ) -> dict[str, object]:
        query = {
            "key": self.api_key,
            "countrycode": source_key,
            self.page_parameter: page_no,
            **_FORMAT_PARAMETERS,
        }
        if max_results:
            query["maxresults"] = max_results
        try:
            status, content = self.get(f"{self.url}?{urlencode(query)}", self.timeout_s)
        except (OSError, HTTPException) as exc:
            # Record only the exception type: the message may contain the URL, which includes the API key.
            return {"error": type(exc).__name__}
        return {"http_status": status, "body": self._text(content)}

    def _text(self, content: bytes) -> str | None:
        """Decode the response body and redact the API key. Return ``None`` if it is not valid UTF-8."""
        try:
            text = content.decode("utf-8-sig")
        except UnicodeDecodeError:
            return None
        for key_variant in {self.api_key, quote_plus(self.api_key)} - {""}:
            text = text.replace(key_variant, "REDACTED")
        return text
