"""Test API request validation against Python's JSON parser, using synthetic and often malformed payloads."""

import json
import re
from collections import Counter
from datetime import date, datetime

import pyarrow.parquet as pq
from hypothesis import settings
from hypothesis import strategies as st
from shelfcast.plans.ingest import api_request_validation
from shelfcast.plans.live import stream_request_monitor
from tests.support import as_tuples, assert_same_rows

VALID_PAYLOAD = '{"item_id": "a1", "store_id": "1", "date": "27.09.2024"}'

PAYLOADS = [
    *(
        None,
        "",
        " ",
        "null",
        "true",
        "17",
        "-",
        '"item_id store_id date"',
        '"open',
        "[]",
        "{}",
        "[1,]",
        "a=1&b=2",
    ),
    *(
        VALID_PAYLOAD,
        f" \r\n\t{VALID_PAYLOAD}\n",
        f"[{VALID_PAYLOAD}]",
        f'{{"request": {VALID_PAYLOAD}}}',
        '["item_id", "store_id", "date"]',
    ),
    *(
        VALID_PAYLOAD + suffix
        for suffix in (" x", "}", "]", ",", ", 1", VALID_PAYLOAD, "\x00", " // note")
    ),
    *(prefix + VALID_PAYLOAD for prefix in ("\ufeff", "\x0b", "1,", "[")),
    *(VALID_PAYLOAD[:length] for length in range(1, len(VALID_PAYLOAD), 5)),
    VALID_PAYLOAD.replace('"', "'"),
    VALID_PAYLOAD.replace("store_id", "Store_ID"),
    VALID_PAYLOAD.replace("item_id", "item\\u005fid"),
    VALID_PAYLOAD.replace("27.09", "27\\u002e09"),
    *(
        VALID_PAYLOAD.replace('"27.09.2024"', day)
        for day in ("null", "20240927", '["1.1.2024"]')
    ),
    *(
        VALID_PAYLOAD.replace("27.09.2024", day)
        for day in ("", "31.11.2024", "1.9.2024")
    ),
    *(
        VALID_PAYLOAD.replace('"1"', store)
        for store in (
            "1",
            "-0",
            "1.0",
            "1e2",
            "01",
            "true",
            "null",
            '"null"',
            '""',
            "[1]",
            "9" * 45,
            '{"k":1,"k":2}',
        )
    ),
    *(
        VALID_PAYLOAD.replace('"a1"', item)
        for item in (
            '"a\\n\\"\\ud83c\\udf4e"',
            '"tab\there"',
            '"\\q"',
            '"{}"',
            '" a1 "',
        )
    ),
    *(
        VALID_PAYLOAD.replace("}", f', "price": {price}}}')
        for price in (
            "5",
            "0",
            "-2.5",
            "1E2",
            "0.1234567890123456789",
            '"5"',
            "null",
            "true",
            "[5]",
            "NaN",
            "+5",
            ".5",
        )
    ),
    *(
        VALID_PAYLOAD.replace("}", f", {duplicate_field}}}")
        for duplicate_field in ('"date": null', '"item_id": 7', '"store_id": null')
    ),
    VALID_PAYLOAD.replace("}", ', "note": {"k":1,"k":2}}'),
    '{"date": 5, "item_id": null, "store_id": null, "date": "1.1.2025"}',
    '{"store_id": 1}',
    '{"item_id": "a", "date": null}',
]

# Edits to the valid payload: (offset, number of characters to delete, text to insert).
PAYLOAD_MUTATIONS = st.tuples(
    st.integers(0, len(VALID_PAYLOAD)),
    st.integers(0, 3),
    st.text('{}[]",:\\ 01.en', max_size=3),
)


def reference_validate_payload(payload: str | None) -> tuple:
    def reject_constant(text):
        raise ValueError(text)

    def normalize_id(value):
        return str(value) if type(value) in (str, int) else None

    null_fields = (None,) * 4
    try:
        request = json.loads(payload, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return 500, None, *null_fields
    if not isinstance(request, dict | list | str):
        return 500, None, *null_fields
    for key in ("item_id", "store_id", "date"):
        if not isinstance(request, dict) or key not in request:
            return 400, f"Missing required field: {key}", *null_fields
    if not isinstance(request["date"], str):
        return 500, None, *null_fields
    try:
        date_parts = re.fullmatch(
            r"([0-9]{1,2})\.([0-9]{1,2})\.([0-9]{4})", request["date"]
        ).groups()
        request_date = date(*map(int, reversed(date_parts)))
    except (AttributeError, ValueError):
        return 400, "Invalid date format. Use DD.MM.YYYY", *null_fields
    price = (
        float(request["price"]) if type(request.get("price")) in (int, float) else None
    )
    return (
        200,
        None,
        normalize_id(request["item_id"]),
        normalize_id(request["store_id"]),
        request_date,
        price,
    )


def test_api_requests_are_deduplicated_and_validated(spark, medium_dir):
    payloads = {
        request_id: payload
        for request_id, _, payload in as_tuples(
            pq.read_table(f"{medium_dir}/api_requests.parquet")
        )
    }
    expected = [
        (request_id, *reference_validate_payload(payload))
        for request_id, payload in payloads.items()
    ]
    assert_same_rows(api_request_validation(spark, medium_dir), expected)


def test_hourly_counts_use_utc_hours(spark, small_dir, configure):
    configure({"spark.sql.session.timeZone": "Asia/Kolkata"})
    requests = set(as_tuples(pq.read_table(f"{small_dir}/api_requests.parquet")))
    counts = Counter(
        (time.timestamp() // 3600, reference_validate_payload(payload)[0])
        for _, time, payload in requests
        if time
    )
    counts_by_hour = {
        hour: [counts[hour, status] for status in (200, 400, 500)] for hour, _ in counts
    }
    actual = as_tuples(stream_request_monitor(spark, small_dir).toArrow())
    assert {
        datetime.timestamp(window_start) / 3600: window_counts
        for window_start, *window_counts in actual
    } == {
        hour: [sum(status_counts), *status_counts]
        for hour, status_counts in counts_by_hour.items()
    }
