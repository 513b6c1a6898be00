"""Analysis transformations. They take and return DataFrames and write no output themselves.

Raw input
    ``responses``, ``snapshots`` and ``alert_rules`` parse documents into alert-county records;
    ``facility_files`` and ``facility_rules`` do the same for facilities.
Risk scoring
    ``runs`` defines the run calendar, ``weather`` aggregates alerts by county and ``risk`` scores
    facilities. ``snapshot_risk``, ``risk_timeline``, ``risk_reports`` and ``what_if`` build on it.
Alerts
    ``alert_changes`` and ``alert_periods`` cover temporal analysis; ``exposure``, ``outlines``
    and ``geography`` cover spatial analysis.
Stock counts
    ``stock``, ``consumption``, ``shortages`` and ``backtest``.
Logistics
    ``transfers``, ``transport``, ``relief_routes`` and ``prepositioning``.
Audits
    ``alert_audit``, ``archive_insights`` and ``timeliness``.
"""
