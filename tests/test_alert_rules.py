"""Tests for alert document validation, using synthetic invalid documents."""

from __future__ import annotations

from stormstock.operators import alert_rules
from tests.support.frames import collect_dicts, hour, collect_tuples
from tests.support.inputs import (
    ABSENT,
    document,
    feature,
    make_snapshot,
    create_snapshots_df,
)


def check_features(spark, *features):
    return alert_rules.validate_snapshots(
        create_snapshots_df(spark, make_snapshot(1, 1, 12, document(*features)))
    )


def test_valid_alert_yields_one_typed_record_per_code(spark):
    times = {"effective": "2025-09-01T02:00:00-04:00", "expires": None}
    valid_feature = feature(" a1 ", ["001001", "01001"], severity="\tSevere\n", **times)
    first, second = collect_dicts(
        alert_rules.extract_alert_records(check_features(spark, valid_feature))
    )
    assert second == first | {"code_index": 1}
    assert first == {
        "file_id": 1,
        "feature_index": 0,
        "code_index": 0,
        "alert_id": "a1",
        "county_fips": "01001",
        "event": "Flood",
        "severity": "Severe",
        "severity_rank": 3,
        "certainty": "Unknown",
        "urgency": "Unknown",
        "area_description": "Vale",
        "effective_at": hour(6),
        "expires_at": None,
        "retrieved_at": hour(12),
        "source_url": "a1",
    }


def test_only_empty_id_falls_back_to_properties_id(spark):
    ids = ["", None, 0, False, [], {}, " ", 7]
    records_df = alert_rules.extract_alert_records(
        check_features(spark, *[feature(feature_id, id="inner") for feature_id in ids])
    )
    assert collect_tuples(records_df.select("feature_index", "alert_id")) == [
        (i, "inner") for i in range(6)
    ]


def test_unrecognized_severities_keep_label_and_get_rank_zero(spark):
    features = [
        feature(severity=label) for label in (ABSENT, "severe", "Minor", "Extreme")
    ]
    records_df = alert_rules.extract_alert_records(check_features(spark, *features))
    expected = [("Unknown", 0), ("severe", 0), ("Minor", 1), ("Extreme", 4)]
    assert collect_tuples(records_df.select("severity", "severity_rank")) == expected


def test_invalid_alert_reports_first_violation_and_yields_no_records(spark):
    cases = [
        (None, "feature_not_object"),
        ({"id": "a1"}, "properties_not_object"),
        ({"id": "a1", "properties": []}, "properties_not_object"),
        (feature(" ", event=5), "invalid_text:id"),
        (feature(codes=[], event=" "), "invalid_text:event"),
        (feature(severity=None, urgency=""), "invalid_text:severity"),
        (feature(certainty=1), "invalid_text:certainty"),
        (feature(urgency="", areaDesc=ABSENT), "invalid_text:urgency"),
        (feature(areaDesc=ABSENT, AREADESC="Vale"), "invalid_text:areaDesc"),
        (feature(codes="001001"), "same_not_list"),
        (feature(codes=[1001], effective=5), "same_not_string"),
        (feature(codes=["101001", 5]), "unsupported_same_code"),
        (feature(codes=["001001", None]), "same_not_string"),
        (feature(codes=["001001", "bad"], effective=5), "timestamp_not_string"),
        (feature(effective="", expires=5), "timestamp_invalid"),
        (feature(expires="2025-09-01T12:00:00"), "timestamp_naive"),
    ]
    result = check_features(spark, *[invalid_feature for invalid_feature, _ in cases])
    assert collect_tuples(alert_rules.violations(result)) == [
        (1, i, error_code) for i, (_, error_code) in enumerate(cases)
    ]
    assert alert_rules.extract_alert_records(result).isEmpty()


def test_alert_without_codes_is_valid_and_skips_timestamp_validation(spark):
    features = [
        feature(codes=codes, effective="soon") for codes in ([], None, "", 0, {})
    ]
    result = check_features(
        spark, *features, feature(geocode="x"), feature(geocode=ABSENT)
    )
    assert alert_rules.violations(result).isEmpty()
    assert alert_rules.extract_alert_records(result).isEmpty()


def test_invalid_file_yields_one_violation_and_temp_files_are_ignored(spark):
    snapshots_df = create_snapshots_df(
        spark,
        (1, 1, "alerts_today.json", hour(0), ""),
        (2, 1, "alerts_yesterday.json", hour(0), document(None)),
        (3, 1, "alerts_20250901T000000Z.tmp", hour(0), "{"),
        make_snapshot(4, 1, 0, "{}"),
        make_snapshot(5, 1, 1, "[]"),
        make_snapshot(6, 1, 2, '{"features": 1, "features": []}'),
    )
    assert sorted(
        collect_tuples(
            alert_rules.violations(alert_rules.validate_snapshots(snapshots_df))
        )
    ) == [
        (1, -1, "invalid_json"),
        (2, -1, "invalid_snapshot_time"),
        (4, -1, "features_not_list"),
        (5, -1, "features_not_list"),
    ]
