"""Flatten the raw archive into a typed table of alert-county records and a quarantine table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stormstock import schemas
from stormstock.operators import alert_rules
from stormstock.operators.snapshots import FILE_KEY_COLUMNS
from stormstock.scale.staging import checkpoint
from stormstock.sources.store import Store, Table

ALERT_RECORDS = Table(
    "alert_records",
    f"file_id bigint, feature_index int, code_index int, {schemas.COUNTY_ALERTS}",
)
REJECTED_ALERTS = Table(
    "refused_alerts",
    "file_id bigint, office_id bigint, file_name string, feature_index int, error_code string",
)


def normalize(snapshots: DataFrame, folder: str) -> Store:
    """Overwrite both tables, quarantining invalid alerts in full and keeping each file's others."""
    validated = checkpoint(alert_rules.validate_snapshots(snapshots))
    store = Store(snapshots.sparkSession, folder)
    store.commit(
        ALERT_RECORDS.replace(alert_rules.extract_alert_records(validated)),
        REJECTED_ALERTS.replace(alert_rules.violations(validated, FILE_KEY_COLUMNS)),
    )
    return store
