from datetime import UTC, datetime, timedelta

import pytest

from tests.builders import (
    NOON,
    at,
    make_early_events,
    make_df,
    make_call_record,
    to_sorted_tuples,
)
from trunkline.functions import phone, times
from trunkline.operators import calls as steps
from trunkline.operators.lookups import Lookups, date_lookup, with_date_id


def calls(spark, *records):
    return steps.calls_from_records(make_df(spark, "call_records", records))


def test_area_and_exchange_with_current_and_legacy_rules(spark):
    expected = [
        (None, "0", "0"),
        ("", "0", "0"),
        ("1125551234", "0", "112555"),
        ("12125551234", "212555", "0"),
        ("2125551234", "212555", "212555"),
        ("32125551234", "0", "0"),
        ("5551234", "0", "0"),
    ]
    numbers_df = make_df(spark, "number string", expected)
    result_df = numbers_df.select(
        "number",
        phone.area_and_exchange("number"),
        phone.legacy_area_and_exchange("number"),
    )
    assert to_sorted_tuples(result_df) == expected


def test_route_numbers_are_consecutive_and_only_final_attempt_has_measures(spark):
    events = 'TG="9" Cause="9"' + make_early_events(
        (600, 34), ("x", 34), (0, 0), (" 12", 34), ("+5", -3), (2**31, 34)
    )
    record = make_call_record(
        early_events=events, i_acm_t=at(seconds=2), call_duration_cust=30.5
    )
    columns = (
        "route",
        "e_tg_id",
        "e_rel_cause",
        "connected",
        "early_event",
        "call_duration_cust",
        "i_pdd",
    )
    assert to_sorted_tuples(
        steps.attempts_from_calls(calls(spark, record)), *columns
    ) == [
        (1, 600, 34, False, True, 0.0, 0),
        (2, 0, 0, False, True, 0.0, 0),
        (3, 5, -3, False, True, 0.0, 0),
        (4, 500, 16, True, False, 30.5, 2000),
    ]


def test_post_dial_delay_falls_back_to_later_events_and_truncates_to_milliseconds(
    spark,
):
    records = [
        make_call_record(
            cdr_seq=1,
            i_acm_t=at(seconds=3),
            e_setup_t=at(seconds=1),
            e_acm_t=at(seconds=2.5),
        ),
        make_call_record(
            cdr_seq=2,
            e_setup_t=at(seconds=1),
            i_rel_t=at(seconds=9),
            e_rel_t=at(seconds=8),
        ),
        make_call_record(cdr_seq=3, i_rel_t=at(seconds=-4), e_rel_t=at(seconds=8)),
        make_call_record(cdr_seq=4, i_iam_t=None, i_acm_t=NOON),
        make_call_record(
            cdr_seq=5, i_iam_t=at(seconds=0.000999), i_acm_t=at(seconds=0.001)
        ),
    ]
    delays = to_sorted_tuples(
        steps.with_post_dial_delay(calls(spark, *records)), "cdr_seq", "i_pdd", "e_pdd"
    )
    assert delays == [
        (1, 3000, 1500),
        (2, 1000, 7000),
        (3, -4000, 0),
        (4, 0, 0),
        (5, 1, 0),
    ]


def test_time_buckets_use_local_time_across_dst_transition(spark):
    expected = [
        (datetime(2024, 11, 3, 4, 59, 59), 96, "2024-307"),
        (datetime(2024, 11, 3, 5, 0), 1, "2024-308"),
        (datetime(2024, 11, 3, 5, 14, 59), 1, "2024-308"),
        (datetime(2024, 11, 3, 5, 15), 2, "2024-308"),
        (datetime(2024, 11, 3, 6, 30), 7, "2024-308"),
        (datetime(2024, 11, 3, 7, 30), 7, "2024-308"),
    ]
    records = [
        make_call_record(i_iam_t=end - timedelta(seconds=9), call_duration_cust=9.9)
        for end, *_ in expected
    ]
    assert (
        to_sorted_tuples(
            steps.with_time_buckets(calls(spark, *records)),
            "call_end",
            "time_id",
            "date_key",
        )
        == expected
    )


def test_time_buckets_can_be_zero_based(spark):
    assert (
        calls(spark, make_call_record())
        .select(times.quarter_of_day("i_iam_t", first=0))
        .first()[0]
        == 48
    )


def test_date_lookup_distinguishes_unmatched_dates_from_malformed_keys(spark):
    dates = date_lookup(
        make_df(spark, "date_dim", [(9, 2011, 1), (8, 2011, 1), (7, None, None)])
    )
    expected = [
        (None, -1),
        ("2011", -1),
        ("2011-001", 8),
        ("2011-1", 8),
        ("2011-1-5", 8),
        ("2011-2", 0),
        ("2011-x", 0),
    ]
    assert (
        to_sorted_tuples(
            with_date_id(make_df(spark, "key string", expected), dates, "key")
        )
        == expected
    )


def test_call_timestamp_can_use_current_time(spark):
    call_ts = (
        steps.with_call_timestamp(calls(spark, make_call_record()), None)
        .first()
        .call_ts
    )
    assert call_ts.microsecond % 1000 == 0
    assert call_ts.replace(tzinfo=UTC).timestamp() == pytest.approx(
        datetime.now(UTC).timestamp(), abs=60
    )
