"""Factories for synthetic documents, files and rows used as test input."""

from __future__ import annotations

import json

from stormstock import schemas
from stormstock.functions.scoring import SEVERITY_LABELS
from stormstock.operators.runs import RunCalendar
from tests.support.frames import create_df, hour

COUNTY = "01001"
HEADER = ",".join(schemas.FACILITY_COLUMNS)
SINGLE_DEPOT_CSV = f"{HEADER}\nD1,Depot,{COUNTY},water,20,10,4\n"
ABSENT = object()


def feature(alert_id="a1", codes=(f"0{COUNTY}",), **overrides) -> dict:
    """Build a valid, severe alert feature with no expiry. Pass ``ABSENT`` to omit a property."""
    defaults = {
        "event": "Flood",
        "severity": "Severe",
        "areaDesc": "Vale",
        "geocode": {"SAME": codes},
    }
    properties = {
        key: value
        for key, value in (defaults | overrides).items()
        if value is not ABSENT
    }
    return {"id": alert_id, "properties": properties}


def document(*features) -> str:
    return json.dumps({"type": "FeatureCollection", "features": features}, indent=2)


def file_name(hours: float) -> str:
    return f"alerts_{hour(hours):%Y%m%dT%H%M%S}Z.json"


def make_snapshot(file_id: int, office_id: int, hours: float, content: str) -> tuple:
    return file_id, office_id, file_name(hours), hour(hours), content


def make_response(
    response_id: int, hours: float, status=200, body="{}", office_id=1
) -> tuple:
    return response_id, office_id, "QA", hour(hours), status, body


def make_alert(
    alert_id,
    retrieved_hour,
    severity_rank=3,
    start=None,
    end=None,
    county=COUNTY,
    event="Flood",
) -> tuple:
    bounds = [None if bound is None else hour(bound) for bound in (start, end)]
    attributes = (
        event,
        SEVERITY_LABELS[severity_rank],
        severity_rank,
        "Likely",
        "Future",
        "Vale",
    )
    return alert_id, county, *attributes, *bounds, hour(retrieved_hour), alert_id


def facility(
    facility_id, stock=20, demand=10, target=4.0, county=COUNTY, name="Depot"
) -> tuple:
    return facility_id, name, county, "water", stock, demand, float(target)


def count(
    count_id, facility_id, counted_hour, stock, demand=10, received=None
) -> tuple:
    received_hour = counted_hour if received is None else received
    return count_id, facility_id, hour(counted_hour), hour(received_hour), stock, demand


def make_calendar(*hours: float) -> RunCalendar:
    return RunCalendar(tuple(round(hour(offset).timestamp() * 1e6) for offset in hours))


def create_snapshots_df(spark, *rows):
    return create_df(spark, schemas.SNAPSHOT_FILES, rows)


def create_responses_df(spark, *rows):
    return create_df(spark, schemas.ALERT_RESPONSES, rows)


def create_facility_files_df(spark, content_by_office: dict[int, str]):
    return create_df(spark, schemas.FACILITY_FILES, content_by_office.items())


def create_alerts_df(spark, *rows):
    return create_df(spark, schemas.COUNTY_ALERTS, rows)


def create_facilities_df(spark, *rows):
    return create_df(spark, schemas.FACILITIES, rows)


def create_stock_counts_df(spark, *rows):
    return create_df(spark, schemas.STOCK_COUNTS, rows)
