"""Brute-force reference implementations of the queries that have no SQL equivalent.

Each public function is named after its query and yields the expected rows as tuples.
"""

from __future__ import annotations

import itertools
from collections import Counter
from datetime import timedelta
from functools import cache, partial
from operator import attrgetter, itemgetter

from stormstock.plans import sql
from stormstock.schemas import FACILITY_COLUMNS
from tests.support import plain_graphs, plain_rules
from tests.support.frames import run_sql, read_table_rows
from tests.support.plain_rules import (
    INVALID_JSON,
    FacilityFile,
    Snapshot,
    get_nested,
    group_rows,
)


def _run_named_sql(data_dir, name) -> list[dict]:
    return run_sql(data_dir, sql.statement(name)).to_pylist()


@cache
def _files(data_dir) -> list[Snapshot]:
    get_fields = itemgetter("file_id", "office_id", "file_name", "content")
    return [
        Snapshot(*get_fields(row))
        for row in read_table_rows(data_dir, "snapshot_files")
    ]


def _load_json_snapshots(data_dir):
    return [file for file in _files(data_dir) if file.file_name.endswith(".json")]


def _load_readable_entries(data_dir):
    return [
        (file, entry)
        for file in _files(data_dir)
        for entry in file.entries
        if entry.is_readable
    ]


@cache
def _load_facility_files(data_dir) -> dict[int, FacilityFile]:
    rows = read_table_rows(data_dir, "facility_files")
    return {row["office_id"]: FacilityFile(row["content"]) for row in rows}


def _get_latest_snapshots(files) -> dict[int, Snapshot]:
    alert_files = [
        f
        for f in files
        if f.file_name.startswith("alerts_") and f.file_name.endswith(".json")
    ]
    return {
        file.office_id: file
        for file in sorted(alert_files, key=attrgetter("file_name"))
    }


def _load_responses(data_dir) -> list[dict]:
    responses_by_id = {
        row["response_id"]: row for row in read_table_rows(data_dir, "alert_responses")
    }
    for row in responses_by_id.values():
        row["document"] = plain_rules.parse_json(row["body"])
        outcomes = {
            "unanswered": row["http_status"] is None,
            "error": row["http_status"] not in range(200, 300),
            "unreadable": row["document"] is INVALID_JSON,
            "accepted": True,
        }
        row["outcome"] = next(filter(outcomes.get, outcomes))
    return sorted(
        responses_by_id.values(), key=itemgetter("requested_at", "response_id")
    )


def _get_archived_responses(data_dir) -> dict[tuple, dict]:
    accepted = [
        row for row in _load_responses(data_dir) if row["outcome"] == "accepted"
    ]
    return {
        (r["office_id"], f"alerts_{r['requested_at']:%Y%m%dT%H%M%S}Z.json"): r
        for r in accepted
    }


def _build_report(data_dir, file: Snapshot) -> list[tuple]:
    facility_file = _load_facility_files(data_dir).get(file.office_id)
    if file.violations or not facility_file or facility_file.error:
        return []
    return plain_rules.score_facilities(facility_file.facilities, file.records)


def ingest_alert_archive(data_dir):
    for archive_key, row in _get_archived_responses(data_dir).items():
        yield *archive_key, row["response_id"], len(
            get_nested(row["document"], "features", kind=list) or []
        )


def archive_ingest_stream(data_dir):
    for office_id, rows in group_rows(
        ingest_alert_archive(data_dir), itemgetter(0)
    ).items():
        yield office_id, len(rows), sum(row[3] for row in rows), *max(rows)[1:3]


def feed_health(data_dir):
    for office_id, requests in group_rows(
        _load_responses(data_dir), itemgetter("office_id")
    ).items():
        accepted = [row for row in requests if row["outcome"] == "accepted"]
        intervals = [*itertools.pairwise(row["requested_at"] for row in accepted)]
        for day, rows in group_rows(
            requests, lambda row: row["requested_at"].date()
        ).items():
            outcome_counts = Counter(row["outcome"] for row in rows)
            empty_count = sum(
                r["outcome"] == "accepted"
                and get_nested(r["document"], "features") == []
                for r in rows
            )
            gaps = [
                (end - start).total_seconds()
                for start, end in intervals
                if end.date() == day
            ]
            counts = itemgetter("unanswered", "error", "unreadable", "accepted")(
                outcome_counts
            )
            yield office_id, day, len(rows), *counts, empty_count, max(
                gaps, default=None
            )


def snapshot_catalog(data_dir):
    latest = _get_latest_snapshots(_files(data_dir))
    for file in _files(data_dir):
        is_json = file.document is not INVALID_JSON
        feature_count = len(file.features or []) if is_json else None
        metadata = file.file_name, file.retrieved_at, is_json, feature_count
        yield file.file_id, file.office_id, *metadata, latest.get(
            file.office_id
        ) is file


def report_staleness(data_dir):
    alert_files = [
        file
        for file in _load_json_snapshots(data_dir)
        if file.file_name.startswith("alerts_")
    ]
    latest = _get_latest_snapshots(alert_files)
    latest_valid = _get_latest_snapshots(f for f in alert_files if not f.violations)
    last_valid_times = {
        office_id: file.retrieved_at for office_id, file in latest_valid.items()
    }
    for office_id, files in group_rows(alert_files, attrgetter("office_id")).items():
        last_valid_at = last_valid_times.get(office_id)
        invalid_files = [file for file in files if file.violations]
        lag_hours = (
            last_valid_at
            and (max(last_valid_times.values()) - last_valid_at).total_seconds() / 3600
        )
        yield office_id, len(files), len(invalid_files), latest[
            office_id
        ] in invalid_files, last_valid_at, lag_hours


def office_blind_spots(data_dir):
    latest = _get_latest_snapshots(_files(data_dir))
    facility_files = _load_facility_files(data_dir)
    valid_offices = {office for office, csv in facility_files.items() if not csv.error}
    built_snapshots = [
        file
        for file in latest.values()
        if not file.violations and file.office_id in valid_offices
    ]
    as_of = max(file.retrieved_at for file in built_snapshots)
    all_alerts = [
        record | {"retrieved_at": as_of}
        for file in latest.values()
        for record in file.records
    ]
    for file in built_snapshots:
        full_report = plain_rules.score_facilities(
            facility_files[file.office_id].facilities, all_alerts
        )
        for office_row, full_row in zip(_build_report(data_dir, file), full_report):
            ranks = (office_row[9], full_row[9])
            bands = (office_row[14], full_row[14])
            if ranks[0] < ranks[1]:
                yield file.office_id, office_row[0], office_row[
                    2
                ], file.retrieved_at, *ranks, *bands


def alert_features(data_dir):
    for file, entry in _load_readable_entries(data_dir):
        yield file.file_id, entry.index, *entry.texts.values(), len(entry.codes)


def alert_validity_times(data_dir):
    return [
        (file.file_id, entry.index, *entry.validity)
        for file, entry in _load_readable_entries(data_dir)
    ]


def alert_violations(data_dir):
    return [
        (file.file_id, *violation)
        for file in _load_json_snapshots(data_dir)
        for violation in file.violations
    ]


def normalize_alerts(data_dir):
    return [
        record.values()
        for file in _load_json_snapshots(data_dir)
        for record in file.records
    ]


def normalize_alerts_stream(data_dir):
    for file in _load_json_snapshots(data_dir):
        status = (
            ("refused" if file.violations[0][0] < 0 else "partial")
            if file.violations
            else "loaded"
        )
        counts = len(file.records), len(file.violations)
        yield file.file_id, file.office_id, file.retrieved_at, *counts, status


def archive_alert_lifecycle(data_dir):
    records = [
        row | {"office_id": file.office_id}
        for file in _files(data_dir)
        for row in file.records
    ]
    records.sort(key=itemgetter("retrieved_at", "file_id", "feature_index"))
    for alert_id, rows in group_rows(records, itemgetter("alert_id")).items():
        distinct_counts = [
            len({row[key] for row in rows})
            for key in ("file_id", "office_id", "county_fips")
        ]
        max_rank = max(row["severity_rank"] for row in rows)
        latest_values = itemgetter("event", "severity", "expires_at")(rows[-1])
        yield alert_id, rows[0]["retrieved_at"], rows[-1][
            "retrieved_at"
        ], *distinct_counts, max_rank, *latest_values


def payload_schema_drift(data_dir):
    json_types = {
        type(None): "null",
        bool: "boolean",
        str: "string",
        list: "array",
        dict: "object",
    }
    entries = [
        (f, e) for f in _files(data_dir) for e in f.entries if e.properties is not None
    ]
    occurrences = [
        (key, json_types.get(type(value), "number"), file.file_id, file.retrieved_at)
        for file, entry in entries
        for key, value in entry.properties.items()
    ]
    for key, rows in group_rows(occurrences, itemgetter(0, 1)).items():
        _, _, file_ids, timestamps = zip(*rows)
        yield *key, len(rows), len(set(file_ids)), len(rows) / len(entries), min(
            timestamps
        ), max(timestamps)


def _is_valid_ring(ring) -> bool:
    def is_point(point):
        return isinstance(point, list) and [type(n) in (int, float) for n in point] == [
            True,
            True,
        ]

    return (
        isinstance(ring, list)
        and len(ring) > 3
        and all(map(is_point, ring))
        and ring[0] == ring[-1]
    )


def _contains_point(ring, x, y) -> bool:
    """Test containment by ray casting: an odd number of edges above the point means inside."""
    spanning_edges = [
        (a, b) for a, b in itertools.pairwise(ring) if (a[0] > x) != (b[0] > x)
    ]
    return (
        sum(
            y < a[1] + (x - a[0]) / (b[0] - a[0]) * (b[1] - a[1])
            for a, b in spanning_edges
        )
        % 2
        == 1
    )


def polygon_county_match(data_dir):
    centroids = [
        *map(
            itemgetter("county_fips", "longitude", "latitude"),
            read_table_rows(data_dir, "counties"),
        )
    ]
    for file, entry in _load_readable_entries(data_dir):
        coordinates = (
            get_nested(entry.value, "geometry", "coordinates", kind=list) or []
        )
        geometry_type = get_nested(entry.value, "geometry", "type", kind=str)
        polygons = {"Polygon": [coordinates], "MultiPolygon": coordinates}.get(
            geometry_type, []
        )
        if polygons and all(
            isinstance(rings, list) and all(map(_is_valid_ring, rings))
            for rings in polygons
        ):
            for county_fips, x, y in centroids:
                containment = [
                    [_contains_point(ring, x, y) for ring in rings]
                    for rings in polygons
                    if rings
                ]
                if any(in_ring[0] and not any(in_ring[1:]) for in_ring in containment):
                    is_listed = (
                        county_fips in entry.codes or f"0{county_fips}" in entry.codes
                    )
                    yield file.file_id, entry.index, county_fips, entry.texts[
                        "id"
                    ], is_listed


def alert_update_threads(data_dir):
    entries_by_alert = group_rows(
        _load_readable_entries(data_dir), lambda pair: pair[1].texts["id"]
    )
    neighbors = plain_graphs.build_adjacency(
        (entry.texts["id"], referenced_id)
        for _, entry in _load_readable_entries(data_dir)
        for reference in get_nested(entry.properties, "references", kind=list) or []
        if (referenced_id := get_nested(reference, "@id", kind=str))
    )
    for component in plain_graphs.find_connected_components(
        neighbors, entries_by_alert
    ):
        alert_ids = component & entries_by_alert.keys()
        first_seen_at = min(
            file.retrieved_at
            for alert_id in alert_ids
            for file, _ in entries_by_alert[alert_id]
        )
        yield from (
            (alert_id, min(alert_ids), len(alert_ids), first_seen_at)
            for alert_id in alert_ids
        )


def facility_csv_scan(data_dir):
    for office_id, file in _load_facility_files(data_dir).items():
        yield from (
            (office_id, row_number, *cells)
            for row_number, cells in enumerate(file.records, 1)
        )


def facility_file_check(data_dir):
    for office_id, file in _load_facility_files(data_dir).items():
        counts = (
            [None] * 3
            if file.missing
            else [len(file.records), len(file.faults), file.repeated_ids]
        )
        yield office_id, ",".join(file.missing), *counts, not file.error


def build_outcomes(data_dir):
    latest = _get_latest_snapshots(_files(data_dir))
    facility_files = _load_facility_files(data_dir)
    for office_id in {file.office_id for file in _files(data_dir)} | set(
        facility_files
    ):
        file, facility_file = latest.get(office_id), facility_files.get(office_id)
        errors = [error for _, error in file.violations] if file else ["no_snapshot"]
        if error := plain_rules.first(
            [*errors, facility_file.error if facility_file else "no_facility_file"]
        ):
            yield office_id, file and file.file_name, error, None, None, None
        else:
            counts = len(file.records), len(facility_file.records)
            yield office_id, file.file_name, "built", file.retrieved_at, *counts


def build_risk_report(data_dir):
    for file in _get_latest_snapshots(_files(data_dir)).values():
        yield from (
            (file.office_id, file.retrieved_at, *row)
            for row in _build_report(data_dir, file)
        )


def replay_archived_reports(data_dir):
    for file in _load_json_snapshots(data_dir):
        for row in _build_report(data_dir, file):
            yield file.file_id, file.office_id, file.retrieved_at, row[0], row[2], *row[
                7:
            ]


def risk_refresh_stream(data_dir):
    for file in _get_latest_snapshots(
        file for file in _files(data_dir) if not file.violations
    ).values():
        for row in _build_report(data_dir, file):
            yield file.office_id, file.file_id, file.retrieved_at, *row


def ingest_and_build(data_dir):
    new_snapshots = [
        Snapshot(None, *archive_key, row["body"])
        for archive_key, row in _get_archived_responses(data_dir).items()
    ]
    for file in _get_latest_snapshots(_files(data_dir) + new_snapshots).values():
        for row in _build_report(data_dir, file):
            yield file.office_id, file.retrieved_at, file.file_id is None, *row


def build_with_quarantine(data_dir):
    facilities = {}
    for row in sorted(
        read_table_rows(data_dir, "facility_rows"), key=itemgetter("row_id")
    ):
        facility, error = plain_rules.facility_or_error(
            [row[name] or "" for name in FACILITY_COLUMNS]
        )
        if not error:
            facilities.setdefault(facility[0], facility)
    alerts = [
        record
        for file in _get_latest_snapshots(_files(data_dir)).values()
        for record in file.records
    ]
    return plain_rules.score_facilities(facilities.values(), alerts)


def _load_county_adjacency(data_dir) -> dict:
    return plain_graphs.build_adjacency(
        row.values() for row in read_table_rows(data_dir, "county_borders")
    )


def storm_regions(data_dir):
    neighbors = _load_county_adjacency(data_dir)
    supply = {
        row["county_fips"]: row for row in _run_named_sql(data_dir, "county_supply")
    }
    for as_of, rows in group_rows(
        _run_named_sql(data_dir, "county_weather"), itemgetter("as_of")
    ).items():
        alerted_counties = {row["county_fips"] for row in rows}
        for region in plain_graphs.find_connected_components(
            neighbors, alerted_counties, alerted_counties.__contains__
        ):
            supply_rows = [supply[county] for county in region & supply.keys()]
            totals = [
                sum(row[name] for row in supply_rows)
                for name in ("facility_count", "critical_count")
            ]
            yield from (
                (as_of, county, min(region), len(region), *totals) for county in region
            )


def relief_distance(data_dir):
    neighbors = _load_county_adjacency(data_dir)
    report = _run_named_sql(data_dir, "facility_risk")
    blocked_counties = {
        row["county_fips"]
        for row in _run_named_sql(data_dir, "active_alerts")
        if row["severity_rank"] == 4
    }
    eligible_sources = [
        row
        for row in report
        if row["supply_status"] == "STABLE" and not row["active_alert_count"]
    ]
    sources_by_resource = group_rows(eligible_sources, itemgetter("resource_type"))
    critical_facilities = [row for row in report if row["supply_status"] == "CRITICAL"]
    for county, rows in group_rows(
        critical_facilities, itemgetter("county_fips")
    ).items():
        hop_counts = plain_graphs.distances(
            neighbors, county, lambda neighbor: neighbor not in blocked_counties
        )
        for row in rows:
            source_counties = {
                source["county_fips"]
                for source in sources_by_resource[row["resource_type"]]
            } & hop_counts.keys()
            nearest = min(
                ((hop_counts[fips], fips) for fips in source_counties),
                default=(None, None),
            )
            yield row["facility_id"], county, row["resource_type"], *nearest


def optimal_transfer_plan(data_dir):
    neighbors = _load_county_adjacency(data_dir)
    area_by_county = {
        row["county_fips"]: row["area"] for row in read_table_rows(data_dir, "counties")
    }
    shortfall_by_facility = {
        row["facility_id"]: row for row in _run_named_sql(data_dir, "supply_shortfall")
    }
    matched_facilities = [
        row
        for row in _run_named_sql(data_dir, "facility_risk")
        if row["county_fips"] in area_by_county
    ]
    pools = group_rows(
        matched_facilities,
        lambda row: (area_by_county[row["county_fips"]], row["resource_type"]),
    )
    for (area, resource), rows in pools.items():
        demand, supply = Counter(), Counter()
        for row in rows:
            shortfall = shortfall_by_facility[row["facility_id"]]
            demand[row["county_fips"]] += shortfall["needed_units"]
            supply[row["county_fips"]] += (
                0 if row["active_alert_count"] else shortfall["spare_units"]
            )
        area_counties = {
            county for county in area_by_county if area_by_county[county] == area
        }
        distances_from = partial(
            plain_graphs.distances, neighbors, may_enter=area_counties.__contains__
        )
        costs = {
            (sender, receiver): hops
            for sender in +supply
            for receiver, hops in distances_from(sender).items()
            if demand[receiver]
        }
        if demand.total():
            solution = plain_graphs.solve_min_cost_flow(+supply, +demand, costs)
            yield area, resource, demand.total(), supply.total(), *solution


def score_calibration(data_dir):
    """Fit an isotonic regression of stockout rate on risk score.

    Each step pools the prefix of the remaining scores that has the lowest stockout rate.
    """
    cases_by_score = group_rows(
        _run_named_sql(data_dir, "backtest_cases"),
        lambda case: round(case["risk_score"] * 10),
    )
    remaining = sorted(
        (score, len(rows), sum(row["ran_out"] for row in rows))
        for score, rows in cases_by_score.items()
    )
    while remaining:
        _, counts, stockouts = zip(*remaining)
        prefix_sums = zip(itertools.accumulate(counts), itertools.accumulate(stockouts))
        rate, length = min(
            (stockout_count / count, length)
            for length, (count, stockout_count) in enumerate(prefix_sums, 1)
        )
        yield from ((*row, rate) for row in remaining[:length])
        remaining = remaining[length:]


def consolidate_facility_files(data_dir):
    for office_id, file in _load_facility_files(data_dir).items():
        parsed_rows = enumerate(map(plain_rules.facility_or_error, file.records), 1)
        valid_rows = [
            (row_number, *facility)
            for row_number, (facility, error) in parsed_rows
            if not error
        ]
        yield from (
            (office_id, *rows[0])
            for rows in group_rows(valid_rows, itemgetter(1)).values()
        )


def _deduplicate_snapshots_by_name(data_dir) -> list[Snapshot]:
    alert_files = [
        file
        for file in _load_json_snapshots(data_dir)
        if file.file_name.startswith("alerts_")
    ]
    files_by_name = group_rows(alert_files, attrgetter("office_id", "file_name"))
    return [max(files, key=attrgetter("file_id")) for files in files_by_name.values()]


def _get_build_outcome(data_dir, file: Snapshot) -> str:
    facility_file = _load_facility_files(data_dir).get(file.office_id)
    if file.violations:
        return file.violations[0][-1]
    if not facility_file:
        return "no_facility_file"
    return "invalid_facility_file" if facility_file.error else "built"


def raw_folder_watch_stream(data_dir):
    files = _deduplicate_snapshots_by_name(data_dir)
    latest_built = _get_latest_snapshots(
        file for file in files if _get_build_outcome(data_dir, file) == "built"
    )
    for file in files:
        outcome, report = _get_build_outcome(data_dir, file), _build_report(
            data_dir, file
        )
        alerted_count = sum(row[8] > 0 for row in report)
        high_risk_count = sum(row[14] == "HIGH" for row in report)
        metrics = file.retrieved_at, len(report), alerted_count, high_risk_count
        metrics = metrics if outcome == "built" else [None] * 4
        yield file.office_id, file.file_name, outcome, *metrics, latest_built.get(
            file.office_id
        ) is file


def office_report_audit(data_dir):
    landed_at_by_file = dict(
        map(
            itemgetter("file_id", "landed_at"),
            read_table_rows(data_dir, "snapshot_files"),
        )
    )
    files = _deduplicate_snapshots_by_name(data_dir)
    band_order = ["LOW", "MEDIUM", "HIGH"]
    bands_by_file = {
        file.file_id: {
            row[0]: band_order.index(row[14]) for row in _build_report(data_dir, file)
        }
        for file in files
        if _get_build_outcome(data_dir, file) == "built"
    }
    for as_of in map(itemgetter("as_of"), read_table_rows(data_dir, "report_runs")):
        latest_retrieved = _get_latest_snapshots(
            file for file in files if file.retrieved_at and file.retrieved_at <= as_of
        )
        for office_id, latest_landed in _get_latest_snapshots(
            f for f in files if landed_at_by_file[f.file_id] <= as_of
        ).items():
            snapshots = latest_landed, latest_retrieved.get(office_id)
            actual, expected = reports = [
                file and bands_by_file.get(file.file_id) for file in snapshots
            ]
            high_risk_counts = [
                None if report is None else [*report.values()].count(2)
                for report in reports
            ]
            understated_count = (
                None
                if None in reports
                else sum(expected[key] > actual[key] for key in actual)
            )
            yield as_of, office_id, *[
                file and file.file_name for file in snapshots
            ], *high_risk_counts, understated_count


def storm_after_action(data_dir):
    runs = sorted(row["as_of"] for row in read_table_rows(data_dir, "report_runs"))
    county_neighbors = _load_county_adjacency(data_dir)
    weather = _run_named_sql(data_dir, "county_weather")
    severe_rows = [row for row in weather if row["highest_severity_rank"] >= 3]
    nodes = {(runs.index(row["as_of"]), row["county_fips"]) for row in severe_rows}
    node_neighbors = {
        (run, county): nodes.intersection(
            itertools.product(
                (run - 1, run, run + 1), {county, *county_neighbors.get(county, ())}
            )
        )
        for run, county in nodes
    }
    population_by_county = dict(
        map(
            itemgetter("county_fips", "population"),
            read_table_rows(data_dir, "counties"),
        )
    )
    facilities_by_county = group_rows(
        read_table_rows(data_dir, "facilities"), itemgetter("county_fips")
    )
    stockouts = [
        row
        for row in _run_named_sql(data_dir, "usable_counts")
        if row["on_hand_units"] == 0
    ]
    stockouts = group_rows(stockouts, itemgetter("facility_id"))
    for storm in plain_graphs.find_connected_components(node_neighbors, nodes):
        nodes_by_county = group_rows(sorted(storm), itemgetter(1))
        stockout_flags = [
            any(
                runs[county_nodes[0][0]]
                <= row["counted_at"]
                <= runs[county_nodes[-1][0]] + timedelta(hours=72)
                for row in stockouts.get(facility["facility_id"], ())
            )
            for county, county_nodes in nodes_by_county.items()
            for facility in facilities_by_county.get(county, ())
        ]
        population = sum(
            population_by_county.get(county) or 0 for county in nodes_by_county
        )
        extent = (
            runs[min(storm)[0]],
            min(storm)[1],
            runs[max(storm)[0]],
            len(nodes_by_county),
        )
        yield *extent, population, len(stockout_flags), sum(stockout_flags)
