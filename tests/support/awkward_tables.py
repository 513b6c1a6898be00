"""Generate small, seeded versions of all input tables for edge-case testing.

The tables contain hot keys, ties, boundary values and invalid records. All data is synthetic,
including the corrupted documents and files.
"""

from __future__ import annotations

import csv
import io
import json
import math
from datetime import timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from stormstock.schemas import FACILITY_COLUMNS
from stormstock.sources.tables import TABLE_SCHEMAS
from tests.support.frames import create_arrow_table, hour

ABSENT = object()
GRID_SIZE = 6
COUNTY_CODES = [
    f"0{row + 1}0{column}1" for row in range(GRID_SIZE) for column in range(GRID_SIZE)
]
UNLISTED_COUNTY_CODES = ["98001", "00000"]
RUN_HOURS = [6, 18, 30, 42, 48, 90, 102, 240]
RUN_WITHOUT_ALERTS = 42
SEVERITY_RANKS = {
    "Minor": 1,
    "Moderate": 2,
    "Severe": 3,
    "Extreme": 4,
    "Unknown": 0,
    "severe": 0,
}
EVENTS = [
    "Flood Warning",
    "flood warning",
    "Éboulement",
    "Heat; Dust",
    "\U0001f32a Watch",
    "Ｗind",
]
NAMES = [
    "",
    " padded ",
    'the "Shed", rear',
    "two\nlines",
    "cr\r\nlf",
    "back\\",
    "None",
    "Ørn \U0001f69a",
]
RESOURCES = ["water", "water", "water", "Water", "water ", ""]
EDGE_CASE_JSON_VALUES = [
    ABSENT,
    None,
    "",
    " ",
    0,
    0.0,
    7,
    False,
    True,
    [],
    {},
    ["x"],
    {"a": 1},
    "\x1f\u3000x\u00a0",
]
EDGE_CASE_TIMESTAMPS = [
    *EDGE_CASE_JSON_VALUES,
    "20250901T0600Z",
    "2025-09-01 06-0430",
    "2025-09-01T06:00:00.1234567+18:00",
    "2025-09-01T06:00:00+18:01",
    "2025-09-01T06:00:00",
    "20250901",
    "2025-02-29T06:00:00Z",
    "2025-09-01T06:00:00 UTC",
    "2025-09-01T06:00:00Z\n",
]
EDGE_CASE_CODES = [
    *EDGE_CASE_JSON_VALUES,
    "001001",
    ["01001", "001001"],
    [1001],
    ["101001"],
    ["001001", None],
    ["01001\n"],
]
EDGE_CASE_NUMBERS = [
    *[
        "",
        " +007 ",
        "\u00a05\t",
        "-3",
        "0",
        "-0",
        "12.0",
        "2e2",
        ".5",
        "3.",
        "5d",
        "NaN",
        "1e999",
    ],
    *["1_0", "４", "2147483647", "2147483648", "."],
]


class _TableGenerator(Random):
    def hot(self, values):
        """Pick a random value, skewed so the first gets more than a third of all draws."""
        return values[0] if self.random() < 0.35 else self.choice(values)

    def mostly(self, default, edge_cases, edge_case_rate=0.04):
        return self.choice(edge_cases) if self.random() < edge_case_rate else default

    def with_copies(self, rows):
        rows = rows + self.sample(rows, len(rows) // 10) + [rows[0]] * 40
        return self.sample(rows, len(rows))

    def counties(self):
        for index, code in enumerate(COUNTY_CODES):
            row, column = divmod(index, GRID_SIZE)
            population = self.mostly(self.randrange(5_000_000_000), [None], 0.2)
            x = column + self.random() / 2
            y = row + self.random() / 2
            yield code, "County", (
                "QA" if column < 4 else "QB"
            ), population, x - 150, y + 20

    def county_borders(self):
        for index, code in enumerate(COUNTY_CODES[:-1]):
            yield code, code
            right = [index + 1] if (index + 1) % GRID_SIZE else []
            for neighbor in [*right, index + GRID_SIZE]:
                if neighbor < len(COUNTY_CODES) - 1 and self.random() < 0.75:
                    edges = [
                        (code, COUNTY_CODES[neighbor]),
                        (COUNTY_CODES[neighbor], code),
                    ]
                    yield from self.sample(edges, self.choice([1, 2]))
        yield UNLISTED_COUNTY_CODES[0], COUNTY_CODES[3]

    def report_runs(self):
        return [(hour(hours),) for hours in self.sample(RUN_HOURS, len(RUN_HOURS))]

    def county_alerts(self):
        retrieval_hours = [
            hours for hours in [*RUN_HOURS, 244] if hours != RUN_WITHOUT_ALERTS
        ]
        rows = []
        for number in range(150):
            alert_id = self.hot(["alert-hot", *[f"alert-{number}"] * 9])
            county = self.hot(COUNTY_CODES + UNLISTED_COUNTY_CODES)
            first_index = self.randrange(len(retrieval_hours))
            start = retrieval_hours[first_index] + self.choice([-12, -6, 0, 0, 12])
            end = start + self.choice([-6, 0, 6, 12, 24, 48, 200])
            bounds = [self.mostly(hour(bound), [None], 0.1) for bound in (start, end)]
            event = self.hot(EVENTS)
            severity = self.choice(list(SEVERITY_RANKS))
            for retrieval_hour in retrieval_hours[
                first_index : first_index + self.randint(1, 4)
            ]:
                severity = self.mostly(severity, list(SEVERITY_RANKS), 0.2)
                labels = (
                    event,
                    severity,
                    SEVERITY_RANKS[severity],
                    "Likely",
                    "Future",
                    "Somewhere",
                )
                rows.append(
                    (alert_id, county, *labels, *bounds, hour(retrieval_hour), alert_id)
                )
        return self.with_copies(rows)

    def facility(self, facility_id):
        demand = self.choice([1, 10, 10, 200, 1000, 2**31 - 1])
        stock = self.choice(
            [0, 20, 40, 60, 201, 1001, 3999, self.randrange(999), 2**31 - 1]
        )
        county_and_resource = self.hot(
            COUNTY_CODES + UNLISTED_COUNTY_CODES
        ), self.choice(RESOURCES)
        target = self.choice([0.0, 0.1, 2.0, 4.0, 4.0, 20.0])
        return (
            facility_id,
            self.choice(NAMES),
            *county_and_resource,
            stock,
            demand,
            target,
        )

    def facilities(self):
        return [
            self.facility(facility_id)
            for facility_id in ["", *[f"F-{number}" for number in range(160)]]
        ]

    def cells(self, facility, edge_case_rate):
        *text_fields, stock, demand, target = facility
        text_fields[2] = self.mostly(
            text_fields[2], ["1001", "001001", " 01001", "01001\n", ""], edge_case_rate
        )
        return [
            *text_fields,
            *[
                self.mostly(str(n), EDGE_CASE_NUMBERS, edge_case_rate)
                for n in (stock, demand, target)
            ],
        ]

    def facility_rows(self, existing_facilities):
        ids = ["TBD", "", "f-1", "F-1 ", *[f"F-{number}" for number in range(60, 260)]]
        incoming = existing_facilities[:40] + [
            self.facility(self.hot(ids)) for _ in range(300)
        ]
        for row_id, facility in enumerate(self.sample(incoming, len(incoming))):
            yield row_id * 3, *[
                self.mostly(cell, [None], 0.02) for cell in self.cells(facility, 0.1)
            ]

    def stock_counts(self):
        ids = [f"F-{number}" for number in range(20, 175)]
        rows = []
        for count_id in self.sample(range(2000), 1500):
            facility_id = self.hot(ids)
            counted_hour = self.randrange(0, 330, 1 if facility_id == ids[0] else 6)
            stock = self.mostly(
                self.randrange(30, 50), [0, 0, 0, None, -1, 4000, 2**31 - 1], 0.3
            )
            demand = self.mostly(self.choice([8, 10, 200]), [None, 0], 0.1)
            received_hour = counted_hour + self.choice([0, 0, 0, 6, 100, -6])
            rows.append(
                (
                    count_id,
                    facility_id,
                    hour(counted_hour),
                    hour(received_hour),
                    stock,
                    demand,
                )
            )
        return self.with_copies(rows)

    def facility_files(self):
        for office_id in range(1, 36):
            header = self.sample([*FACILITY_COLUMNS, "notes"], 8)
            edge_case_rate = 0 if office_id == 1 else 0.015
            buffer = io.StringIO()
            writer = csv.writer(
                buffer, lineterminator=self.choice(["\n", "\r\n", "\n\n"])
            )
            writer.writerow(
                [
                    "name",
                    *self.mostly(header, [header[2:], [" name"]], 6 * edge_case_rate),
                ]
            )
            for number in range(30 if office_id == 1 else self.randrange(6)):
                facility = self.facility(
                    self.mostly(f"D{number}", ["D0", ""], 4 * edge_case_rate)
                )
                cells_by_column = dict(
                    zip(FACILITY_COLUMNS, self.cells(facility, edge_case_rate))
                )
                record = [
                    "overruled",
                    *[cells_by_column.get(name, "a,b") for name in header],
                    "surplus",
                ]
                writer.writerow(self.mostly(record, [record[:5]], edge_case_rate))
            content = self.choice(["", "\ufeff"]) + buffer.getvalue()
            yield office_id, self.mostly(
                content,
                ["", "\n" + content, content.rstrip("\r\n")],
                12 * edge_case_rate,
            )

    def ring(self, x, y, radius):
        angles = sorted(
            (self.uniform(0, math.tau) for _ in range(7)), reverse=self.random() < 0.5
        )
        points = [
            [x + radius * math.cos(angle), y + radius * math.sin(angle)]
            for angle in angles
        ]
        invalid_rings = [
            points,
            points[:2] + points[:1],
            [["1", 2], *points, ["1", 2]],
            [*points, None],
        ]
        return self.mostly([*points, points[0]], invalid_rings, 0.08)

    def geometry(self):
        def make_polygon():
            x = self.uniform(-151, -144)
            y = self.uniform(19, 26)
            return [
                self.ring(x, y, radius)
                for radius in self.choice([[1], [3, 1.5], [1e6], []])
            ]

        shapes = [
            ("Polygon", make_polygon()),
            ("MultiPolygon", [make_polygon(), make_polygon()]),
            ("Point", [1, 2]),
        ]
        return self.choice(
            [
                None,
                *[
                    {"type": geometry_type, "coordinates": coords}
                    for geometry_type, coords in shapes
                ],
            ]
        )

    def feature(self, hours, edge_case_rate):
        def drop_absent_fields(**values):
            return {key: value for key, value in values.items() if value is not ABSENT}

        def maybe_corrupt(default, edge_cases=EDGE_CASE_JSON_VALUES):
            return self.mostly(default, edge_cases, edge_case_rate)

        number = self.hot(range(120))
        codes = ["0" + self.hot(COUNTY_CODES) for _ in range(self.randrange(4))]
        references = [
            {"@id": self.choice([f"a{number + 1}", f"gone{number % 40}", "", 5])},
            "a1",
        ]
        properties = drop_absent_fields(
            id=maybe_corrupt(f"inner{number}"),
            event=maybe_corrupt(self.choice(EVENTS)),
            severity=maybe_corrupt(self.choice(list(SEVERITY_RANKS))),
            certainty=maybe_corrupt(" Likely\n"),
            urgency=maybe_corrupt(ABSENT),
            areaDesc=maybe_corrupt("Somewhere"),
            geocode=maybe_corrupt(
                drop_absent_fields(
                    SAME=self.mostly(codes, EDGE_CASE_CODES, 3 * edge_case_rate)
                )
            ),
            effective=self.mostly(
                hour(hours + self.choice([-5, 0, 5])).isoformat(),
                EDGE_CASE_TIMESTAMPS,
                4 * edge_case_rate,
            ),
            expires=self.mostly(
                hour(hours + self.choice([0, 9])).isoformat(),
                EDGE_CASE_TIMESTAMPS,
                4 * edge_case_rate,
            ),
            references=maybe_corrupt(self.choice([[], references])),
        )
        feature = drop_absent_fields(
            id=maybe_corrupt(f"a{number}"),
            geometry=self.geometry(),
            properties=maybe_corrupt(properties),
        )
        return maybe_corrupt(feature, [None, 3, [feature], "{}"])

    def document(self, hours):
        edge_case_rate = self.choice([0, 0, 0.06])
        features = [
            self.feature(hours, edge_case_rate)
            for _ in range(self.randrange(12 if edge_case_rate else 5))
        ]
        text = json.dumps({"features": features}, indent=self.choice([None, 1]))
        malformed_json = [
            text[:-1],
            text + " junk",
            text + text,
            text + "]",
            f"{text},1",
            "",
            "NaN",
        ]
        edge_case_json = [
            f"[{text}]",
            "null",
            "{}",
            '{"features": {}}',
            '{"features": 1,' + text[1:],
            f" {text}\n",
        ]
        return self.mostly(text, malformed_json + edge_case_json, 0.2)

    def snapshot_files(self):
        files = {}
        for _ in range(220):
            hours = self.randrange(0, 400, 2)
            timestamp = f"{hour(hours):%Y%m%dT%H%M%SZ}"
            invalid_names = [
                f"{timestamp}.json",
                f"alerts_{timestamp}.tmp",
                f"Alerts_{timestamp}.json",
            ]
            name = self.mostly(
                f"alerts_{timestamp}.json",
                [*invalid_names, "alerts_20250931T000000Z.json"],
                0.12,
            )
            files[self.hot(range(1, 40)), name] = (
                hour(hours + self.choice([0, 200])),
                self.document(hours),
            )
        return [
            (file_id, *key, *values)
            for file_id, (key, values) in enumerate(files.items())
        ]

    def alert_responses(self):
        rows = []
        for response_id in self.sample(range(400), 260):
            hours = self.randrange(300, 420, 6)
            timestamp = hour(hours) + timedelta(
                microseconds=self.choice([0, 0, 1, 999_999])
            )
            status = self.mostly(200, [None, 199, 299, 300, 503], 0.5)
            body = self.mostly(self.document(hours), [None])
            rows.append(
                (response_id, self.hot(range(1, 20)), "QA", timestamp, status, body)
            )
        return self.with_copies(rows)


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> str:
    generator, tables = _TableGenerator(seed), {}
    for name in sorted(TABLE_SCHEMAS):
        inputs = [tables["facilities"]] if name == "facility_rows" else []
        tables[name] = list(getattr(generator, name)(*inputs))
        pq.write_table(
            create_arrow_table(TABLE_SCHEMAS[name], tables[name]),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)
