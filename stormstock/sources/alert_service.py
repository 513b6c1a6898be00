"""HTTP client for polling the alert service for active alerts in each office's area."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from http.client import HTTPException
from urllib import request
from urllib.error import HTTPError
from urllib.parse import urlencode

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stormstock.scale.staging import broadcast_if_small
from stormstock.scale.tasks import ship_module_to_executors
from stormstock.schemas import ALERT_RESPONSES, column_names

ship_module_to_executors(__name__)

# HTTP status and body; both are None if no response was received.
HttpResponse = tuple[int | None, str | None]

_RESPONSE_SCHEMA = "area string, requested_at timestamp, http_status int, body string"


@dataclass(frozen=True)
class AlertService:
    """Client for the active alerts endpoint. ``user_agent`` gives the caller's name and contact."""

    url: str
    user_agent: str
    timeout_seconds: float = 30

    def ask(self, area: str) -> HttpResponse:
        """Send one request. Failures are returned rather than raised, for feed monitoring."""
        headers = {"User-Agent": self.user_agent, "Accept": "application/geo+json"}
        http_request = request.Request(
            f"{self.url}?{urlencode({'area': area})}", headers=headers
        )
        try:
            with request.urlopen(
                http_request, timeout=self.timeout_seconds
            ) as response:
                return response.status, response.read().decode(errors="replace")
        except HTTPError as error:
            return error.code, None
        except (OSError, HTTPException):
            return None, None


def poll(
    offices: DataFrame, fetch: Callable[[str], HttpResponse], max_connections: int = 4
) -> DataFrame:
    """Fetch a response for each ``office_id`` and its ``area``, ready for ingestion.

    Each area is requested once, even if several offices share it. Responses are checkpointed
    eagerly, so reusing the result or losing an executor later doesn't repeat a request.
    """
    schema = to_arrow_schema(StructType.fromDDL(_RESPONSE_SCHEMA))

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for area in batch["area"].to_pylist():
                values = area, datetime.now(UTC), *fetch(area)
                yield pa.record_batch([[value] for value in values], schema=schema)

    areas = offices.select("area").distinct().repartition(max_connections, "area")
    responses = broadcast_if_small(areas.mapInArrow(fetch_partition, _RESPONSE_SCHEMA))
    return (
        offices.join(responses, "area")
        .withColumn("response_id", xxhash64("office_id", "area", "requested_at"))
        .select(column_names(ALERT_RESPONSES))
    )
