"""Tests for polling the alert service. The URL, contact details and responses are all fake."""

from __future__ import annotations

import json
from datetime import UTC, datetime
from http.client import IncompleteRead
from unittest import mock
from urllib.error import HTTPError, URLError

import pytest

from stormstock import schemas
from stormstock.jobs import archive
from stormstock.sources.alert_service import AlertService, poll
from tests.support.frames import assert_same_rows, collect_dicts, create_df

SERVICE = AlertService(
    "https://alerts.example/active", "tests (someone@example.org)", 5
)


def test_request_includes_area_user_agent_and_accept_header():
    with mock.patch("urllib.request.urlopen") as urlopen:
        response = urlopen.return_value.__enter__.return_value
        response.status, response.read.return_value = 200, '{"title": "é"}'.encode()
        assert SERVICE.ask("Q&A") == (200, '{"title": "é"}')
    (request,), kwargs = urlopen.call_args
    assert (request.get_method(), request.full_url) == (
        "GET",
        f"{SERVICE.url}?area=Q%26A",
    )
    assert request.headers == {
        "User-agent": SERVICE.user_agent,
        "Accept": "application/geo+json",
    }
    assert kwargs == {"timeout": 5}


@pytest.mark.parametrize(
    ("failure", "status"),
    [
        (HTTPError(SERVICE.url, 503, "busy", {}, None), 503),
        (URLError("no route"), None),
        (TimeoutError(), None),
        (IncompleteRead(b"{"), None),
    ],
)
def test_failed_request_returns_status_without_raising(failure, status):
    with mock.patch("urllib.request.urlopen", side_effect=failure):
        assert SERVICE.ask("QA") == (status, None)


def test_each_area_is_polled_once_and_archived_for_all_its_offices(spark, tmp_path):
    request_log = tmp_path / "asked.txt"

    def fetch_alerts(area):
        with request_log.open("a") as log_file:
            log_file.write(f"{area}\n")
        return (None, None) if area == "QC" else (200, json.dumps({"features": [area]}))

    office_areas = [(1, "QA"), (2, "QA"), (3, "QB"), (4, "QC")]
    started_at = datetime.now(UTC)
    responses_df = poll(
        create_df(spark, "office_id bigint, area string", office_areas), fetch_alerts
    )
    store = archive.ingest(responses_df, tmp_path / "archive")

    assert ", ".join(map(" ".join, responses_df.dtypes)) == schemas.ALERT_RESPONSES
    assert all(
        started_at < row["requested_at"] < datetime.now(UTC)
        for row in collect_dicts(responses_df)
    )
    assert sorted(request_log.read_text().split()) == ["QA", "QB", "QC"]
    assert_same_rows(
        archive.documents(store).select("office_id", "content"),
        [
            (office_id, f'{{"features": ["{area}"]}}')
            for office_id, area in office_areas[:3]
        ],
    )
    rejected_df = store.read(archive.REJECTED_RESPONSES)
    assert_same_rows(rejected_df.select("office_id", "refusal"), [(4, "unanswered")])
