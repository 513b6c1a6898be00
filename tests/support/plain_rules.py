"""Row-by-row reference implementation of validation and scoring, using the standard library."""

from __future__ import annotations

import csv
import io
import json
import math
import re
from collections import Counter, defaultdict
from dataclasses import dataclass, field
from datetime import UTC, datetime, timedelta
from fractions import Fraction
from functools import cached_property

from stormstock.schemas import FACILITY_COLUMNS

INVALID_JSON = object()


def group_rows(rows, key) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def first(candidates):
    return next(filter(None, candidates), None)


def get_nested(value, *keys, kind=object):
    """Return the value at a nested key path, or None if it is missing or not of type ``kind``."""
    for key in keys:
        value = value.get(key) if isinstance(value, dict) else None
    return value if isinstance(value, kind) else None


def parse_json(text):
    try:
        return json.loads(text, parse_constant=int)
    except (TypeError, ValueError):
        return INVALID_JSON


def parse_timestamp(value) -> tuple[datetime | None, str | None]:
    match value:
        case None:
            return None, None
        case str() if re.fullmatch(
            r"[\d-]+([T ][\d:.]+(Z|[+-][\d:]{2,5})?)?", value, re.ASCII
        ):
            try:
                timestamp = datetime.fromisoformat(value)
            except ValueError:
                return None, "timestamp_invalid"
            if timestamp.utcoffset() is None:
                return None, "timestamp_naive"
            if abs(timestamp.utcoffset()) <= timedelta(hours=18):
                return timestamp.astimezone(UTC), None
    return None, (
        "timestamp_invalid" if isinstance(value, str) else "timestamp_not_string"
    )


@dataclass
class FeatureEntry:
    """A single element of a document's ``features`` array."""

    index: int
    value: object

    @cached_property
    def properties(self):
        return get_nested(self.value, "properties", kind=dict)

    @cached_property
    def texts(self) -> dict[str, str]:
        defaults = dict.fromkeys(["severity", "certainty", "urgency"], "Unknown")
        raw_fields = defaults | (self.properties or {})
        raw_fields["id"] = get_nested(self.value, "id") or raw_fields.get("id")
        keys = ["id", "event", "severity", "certainty", "urgency", "areaDesc"]
        return {
            key: (get_nested(raw_fields, key, kind=str) or "").strip() for key in keys
        }

    @property
    def is_readable(self) -> bool:
        return all(self.texts.values())

    @property
    def codes(self) -> list:
        return get_nested(self.properties, "geocode", "SAME", kind=list) or []

    @cached_property
    def validity(self) -> tuple:
        timestamps, errors = zip(
            *[
                parse_timestamp(get_nested(self.properties, key))
                for key in ("effective", "expires")
            ]
        )
        return *timestamps, first(errors)

    def faults(self):
        yield not isinstance(self.value, dict) and "feature_not_object"
        yield self.properties is None and "properties_not_object"
        yield from (
            f"invalid_text:{key}" for key, text in self.texts.items() if not text
        )
        yield get_nested(
            self.properties, "geocode", "SAME"
        ) and not self.codes and "same_not_list"
        for code in self.codes:
            yield not isinstance(code, str) and "same_not_string"
            yield not re.fullmatch("0?[0-9]{5}", code) and "unsupported_same_code"
            yield self.validity[2]


@dataclass
class Snapshot:
    file_id: int | None
    office_id: int
    file_name: str
    content: str = field(repr=False)

    @cached_property
    def retrieved_at(self):
        name_match = re.fullmatch(
            r"(?:alerts_)?([0-9]{8}T[0-9]{6}Z)\.json", self.file_name
        )
        return parse_timestamp(name_match and name_match[1])[0]

    @cached_property
    def document(self):
        return parse_json(self.content)

    @cached_property
    def features(self) -> list | None:
        return get_nested(self.document, "features", kind=list)

    @cached_property
    def entries(self) -> list[FeatureEntry]:
        return [
            FeatureEntry(*pair)
            for pair in enumerate(self.retrieved_at and self.features or [])
        ]

    @cached_property
    def violations(self) -> list[tuple[int, str]]:
        file_errors = [
            self.document is INVALID_JSON and "invalid_json",
            not self.retrieved_at and "invalid_snapshot_time",
            self.features is None and "features_not_list",
        ]
        indexed_errors = [
            (-1, first(file_errors)),
            *[(e.index, first(e.faults())) for e in self.entries],
        ]
        return [(index, error) for index, error in indexed_errors if error]

    @cached_property
    def records(self) -> list[dict]:
        severity_ranks = defaultdict(int, Minor=1, Moderate=2, Severe=3, Extreme=4)
        return [
            {
                "file_id": self.file_id,
                "feature_index": entry.index,
                "code_index": code_index,
                "alert_id": entry.texts["id"],
                "county_fips": code[-5:],
                **{key: entry.texts[key] for key in ("event", "severity")},
                "severity_rank": severity_ranks[entry.texts["severity"]],
                **{
                    key: entry.texts[key]
                    for key in ("certainty", "urgency", "areaDesc")
                },
                **dict(zip(("effective_at", "expires_at"), entry.validity)),
                "retrieved_at": self.retrieved_at,
                "source_url": entry.texts["id"],
            }
            for entry in self.entries
            if not first(entry.faults())
            for code_index, code in enumerate(entry.codes)
        ]


def _parse_number(cell: str, kind):
    if not re.fullmatch(r"\s*[0-9.eE+-]+\s*", cell):
        return None
    try:
        value = kind(cell)
    except ValueError:
        return None
    return (
        value
        if (math.isfinite(value) if kind is float else -(2**31) <= value < 2**31)
        else None
    )


def facility_or_error(cells) -> tuple[tuple, str | None]:
    numbers = stock, demand, target_days = [
        *map(_parse_number, cells[4:], (int, int, float))
    ]
    invalid_columns = [
        name for name, number in zip(FACILITY_COLUMNS[4:], numbers) if number is None
    ]
    if invalid_columns:
        return (), f"invalid_number:{invalid_columns[0]}"
    violations = {
        "invalid_county": not re.fullmatch("[0-9]{5}", cells[2]),
        "negative_on_hand": stock < 0,
        "non_positive_demand": demand < 1,
        "negative_safety_stock": target_days < 0,
    }
    return (*cells[:4], *numbers), first(filter(violations.get, violations))


class FacilityFile:
    def __init__(self, content: str):
        reader = csv.reader(io.StringIO(content.removeprefix("\ufeff"), newline=""))
        header = next(reader, [])
        self.missing = sorted(set(FACILITY_COLUMNS) - set(header))
        rows = [dict(zip(header, line + [""] * len(header))) for line in reader if line]
        self.records = (
            [] if self.missing else [[row[n] for n in FACILITY_COLUMNS] for row in rows]
        )
        self.facilities = [facility_or_error(record)[0] for record in self.records]
        self.faults = [
            error for _, error in map(facility_or_error, self.records) if error
        ]
        self.repeated_ids = sum(
            n > 1 for n in Counter(record[0] for record in self.records).values()
        )
        self.error = first(
            [
                self.missing and "missing_columns",
                *self.faults,
                self.repeated_ids and "duplicate_facility_id",
            ]
        )


def is_active(alert: dict) -> bool:
    as_of = alert["retrieved_at"]
    return (alert["effective_at"] or as_of) <= as_of <= (alert["expires_at"] or as_of)


def _round_half_up(value: float, scale: int) -> float:
    return math.floor(Fraction(value * scale) + Fraction(1, 2)) / scale


def score_facilities(facilities, alerts) -> list[tuple]:
    """Score each facility and return its 15-column risk report row."""
    alerts_by_county = group_rows(
        filter(is_active, alerts), lambda alert: alert["county_fips"]
    )
    report = []
    for facility in facilities:
        county_alerts, (stock, demand, target_days) = (
            alerts_by_county.get(facility[2], []),
            facility[4:],
        )
        rank, label = max(
            ((a["severity_rank"], a["severity"]) for a in county_alerts),
            default=(0, "None"),
        )
        events = (
            "; ".join(sorted({alert["event"] for alert in county_alerts})) or "None"
        )
        supply_days = _round_half_up(stock / demand, 100)
        score = (
            (target_days - supply_days) / target_days * 60
            if supply_days < target_days
            else 0.0
        ) + 10 * rank
        status = ("CRITICAL", "WATCH", "STABLE")[
            (supply_days >= target_days) + (supply_days >= target_days + 2)
        ]
        band = ("LOW", "MEDIUM", "HIGH")[(score >= 30) + (score >= 60)]
        alert_count = len({alert["alert_id"] for alert in county_alerts})
        report.append(
            (
                *facility,
                supply_days,
                alert_count,
                rank,
                label,
                events,
                status,
                _round_half_up(score, 10),
                band,
            )
        )
    return report
