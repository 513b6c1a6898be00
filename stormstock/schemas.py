"""Explicit DDL schemas for the input and curated tables. Schemas are never inferred."""

from __future__ import annotations


def column_names(schema: str) -> list[str]:
    """Return the column names of a flat DDL schema, in order."""
    return [field.split()[0] for field in schema.split(",")]


ALERT_RESPONSES = (
    "response_id bigint, office_id bigint, area string, requested_at timestamp, "
    "http_status int, body string"
)
SNAPSHOT_FILES = "file_id bigint, office_id bigint, file_name string, landed_at timestamp, content string"
FACILITY_FILES = "office_id bigint, content string"
FACILITY_CELLS = (
    "facility_id string, name string, county_fips string, resource_type string, "
    "on_hand_units string, daily_demand_units string, safety_stock_days string"
)
FACILITY_ROWS = f"row_id bigint, {FACILITY_CELLS}"
COUNTY_ALERTS = (
    "alert_id string, county_fips string, event string, severity string, severity_rank int, "
    "certainty string, urgency string, area_description string, effective_at timestamp, "
    "expires_at timestamp, retrieved_at timestamp, source_url string"
)
FACILITIES = (
    "facility_id string, name string, county_fips string, resource_type string, "
    "on_hand_units int, daily_demand_units int, safety_stock_days double"
)
REPORT_RUNS = "as_of timestamp"
STOCK_COUNTS = (
    "count_id bigint, facility_id string, counted_at timestamp, received_at timestamp, "
    "on_hand_units int, daily_demand_units int"
)
COUNTIES = (
    "county_fips string, county_name string, area string, population bigint, "
    "longitude double, latitude double"
)
COUNTY_BORDERS = "county_fips string, neighbor_fips string"

RISK_MEASURES = (
    "days_of_supply double, active_alert_count bigint, highest_severity_rank int, "
    "highest_severity string, active_events string, supply_status string, risk_score double, "
    "risk_band string"
)
FACILITY_RISK = f"{FACILITIES}, {RISK_MEASURES}"

ALERT_COLUMNS = column_names(COUNTY_ALERTS)
FACILITY_COLUMNS = column_names(FACILITIES)
RISK_MEASURE_COLUMNS = column_names(RISK_MEASURES)
