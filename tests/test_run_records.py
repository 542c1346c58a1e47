"""Tests for item states and restart plans. All payloads, including the malformed ones, are synthetic."""

import json

from tests.builders import make_df, moment, collect_sorted_rows, write_tables
from tickerloom.functions.payloads import STANDARD_FIELDS
from tickerloom.operators import restarts, run_state
from tickerloom.plans.runs import run_dashboard


def records(spark, stage, step, payloads):
    rows = [
        (
            i,
            "indices",
            stage,
            step,
            key,
            moment(0),
            payload if isinstance(payload, str) else json.dumps(payload),
        )
        for i, (key, payload) in enumerate(payloads.items())
    ]
    return make_df(spark, "run_records", rows * 2)


def test_latest_record_is_selected_by_timestamp_then_id_even_if_malformed(spark):
    history = [
        (9, 0, '{"status": "successful"}'),
        (1, 1, '{"status": "failed"}'),
        (2, 1, '{"status": "succ'),
    ]
    records_df = make_df(
        spark,
        "run_records",
        [
            (record_id, "j", "s", "t", "k", moment(offset), payload)
            for record_id, offset, payload in history
        ],
    )
    states_df = run_state.item_states(run_state.latest_records(records_df))
    assert collect_sorted_rows(
        states_df, "record_id", "is_readable", "status", "is_done"
    ) == [(2, False, None, False)]


def test_each_invalid_record_is_reported_once_with_its_first_error(spark):
    valid_payload = {
        **dict.fromkeys(STANDARD_FIELDS),
        "status": "successful",
        "extra": 1,
    }
    payloads = {
        "unreadable": "[]",
        "missing_field": {"status": "odd"},
        "unknown_status": {**valid_payload, "status": None},
        "success_with_failure_point": {**valid_payload, "failure_point": "validation"},
        "sound": valid_payload,
    }
    assert (
        collect_sorted_rows(
            run_state.find_invalid_records(records(spark, "s", "t", payloads)),
            "record_id",
            "fault",
        )
        == list(enumerate(payloads))[:-1]
    )


def test_pending_downloads_covers_every_retry_and_skip_reason(spark):
    success_payload = {
        "indice": "abc",
        "downloaded_file": "ABC.csv",
        "status": "successful",
    }
    payloads = {
        "unreadable": {**success_payload, "indice": None},
        "file_missing": {**success_payload, "downloaded_file": "ABC (1).csv"},
        "done": success_payload,
        "earlier_failure": {**success_payload, "failure_point": "exception"},
        "validation_failed": {**success_payload, "failure_point": "validation"},
        "unknown_status": {**success_payload, "status": "running"},
    }
    index_list_df = make_df(
        spark, "index_list", [(code, 0) for code in [*payloads, "no_record"]]
    )
    plan_df = restarts.pending_downloads(
        index_list_df,
        records(spark, "extract", "download", payloads),
        make_df(spark, "index_files", [("ABC.csv",)]),
    )
    assert collect_sorted_rows(plan_df) == [
        (code, code, code != "done") for code in sorted([*payloads, "no_record"])
    ]


def test_pending_reports_covers_every_reload_and_skip_reason(spark):
    success_payload = {
        "output_file": "ABC.csv",
        "status": "successful",
        "input_mtime": moment(0).timestamp() + 0.9,
    }
    payloads = {
        "unreadable": "",
        "output_missing": {**success_payload, "output_file": "abc.csv"},
        "not_successful": {**success_payload, "status": "failed"},
        "input_changed": {**success_payload, "input_mtime": moment(0).timestamp() - 1},
        "done": success_payload,
    }
    names = sorted([*payloads, "no_record"])
    files_df = make_df(
        spark,
        "file_name string, index_code string, modified_at timestamp",
        [(name, "ABC", moment(0)) for name in names],
    )
    plan_df = restarts.pending_reports(
        files_df,
        records(spark, "processed", "transform_1", payloads),
        make_df(spark, "index_list", [("ABC",)]),
    )
    assert collect_sorted_rows(plan_df, "file_name", "reason", "is_pending") == [
        (name, name, name != "done") for name in names
    ]


def test_dashboard_aggregates_per_run_and_deduplicates_records(spark, tmp_path):
    events = [
        ("a", 0, {"run_id": "night", "status": "no_file_detected"}),
        ("a", 1, {"run_id": "night", "status": "successful", "processed_rows": 7}),
        (
            "b",
            2,
            {
                "run_id": "night",
                "status": "successful",
                "failure_point": "exception",
                "processed_rows": 1.5,
            },
        ),
        ("a", 5, {"run_id": "noon", "status": "failed"}),
        ("c", 9, {"status": "successful"}),
    ]
    rows = [
        (offset, "j", "s", "t", key, moment(offset), json.dumps(payload))
        for key, offset, payload in events
    ]
    dashboard_df = run_dashboard(spark, write_tables(tmp_path, run_records=rows * 2))
    assert collect_sorted_rows(dashboard_df.drop("job", "started_at", "ended_at")) == [
        ("night", 2 * 86_400, 3, 2, 1, 1, 7),
        ("noon", 0, 1, 1, 0, 1, 0),
    ]
