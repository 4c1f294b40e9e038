"""Generate warehouse tables from small pools of edge-case values, so that edge cases co-occur and repeat.

All data is synthetic, and much of it is intentionally malformed.
"""

import math
from datetime import datetime, timedelta
from random import Random

from tests.builders import make_early_events, make_raw_line

_BASE_TIMESTAMPS = [
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 3, 10, 8),
    datetime(2024, 10, 27, 6),
    datetime(2024, 11, 1, 5),
    datetime(2024, 11, 3, 1, 30),
    datetime(2024, 11, 3, 6),
    datetime(2024, 11, 3, 7),
    datetime(2024, 11, 4),
    datetime(1970, 1, 1),
]
_OFFSET_SECONDS = [
    0,
    0,
    -1e-6,
    1e-6,
    0.0005,
    1,
    11.5,
    60,
    -299,
    300,
    300.000001,
    600,
    900,
    -900,
    3600,
    86_400,
]
_NATIONAL_NUMBERS = [
    "2125550100",
    "12125550100",
    "2125560100",
    "3105550111",
    "0005550100",
]
_PHONE_NUMBERS = [
    *(_NATIONAL_NUMBERS * 6),
    *(
        "1125550100",
        "32125550100",
        "2125550100\n",
        "21255501😀0",
        "٢١٢٥٥٥٠١٠٠",
        "4477123",
        "447",
        "44",
        "4",
        "79",
    ),
    *(
        " 44",
        "+4477",
        "01144",
        "12429990000",
        "anonymous",
        "é55",
        "😀",
        "￿",
        "0",
        " ",
        "",
        None,
    ),
]
_TRUNKS = [500, 500, 500, 600, 600, 700, 0, -3, 2**31 - 1, None]
_CAUSES = [16, 16, 17, 1, 28, 34, 34, 0, 999, None]
_DURATIONS = [
    0.0,
    -0.0,
    6.0,
    6.1,
    10.5,
    12.5,
    -1.5,
    899.9,
    1e9,
    2e9,
    math.nan,
    math.inf,
    None,
]
_SEGMENTS = [
    *(
        make_early_events((trunk, 34))
        for trunk in (500, 500, 600, 600, 700, 0, "+600", "-3", "000000000000500")
    ),
    *(
        make_early_events((trunk, 17))
        for trunk in ("", " 500", "500\n", "x", "5.0", "٥", 2**31, -(2**31))
    ),
    make_early_events((500, "")),
    make_early_events((500, "1e1")),
    make_early_events(*[(500, 34), (600, 34)] * 70),
    '<G N="HC" Cause="1" TG="600"/>',
    '<G N="HC" XTG="700" TG="500" SubCause="2" Cause="34"/>',
    '<G N="HC" TG="no" TG="500" Cause="34"/>',
    '<G N="HC" TG="500"/><G N="TM"\nCause="28"/>',
    '<G N="HC" TG="500 Cause="34"/>',
    '<G N="HC" TG="500" Cause="34',
    '<G N="HC" Cause="34"/>',
    '<G N="HC" TG="7',
    '<G N="HC"',
    '<g n="hc" tg="500" cause="34"/>',
    'TG="9" Cause="9"',
]
_MALFORMED_VALUES = {
    "i_tg_id": [
        " 100",
        "100 ",
        "1e2",
        "2147483648",
        "+",
        "100\r",
        "100 ",
        "１００",
        '"100"',
    ],
    "call_duration_cust": ["1.", ".5", "1e3", "NaN", "1,5", "5f", "+007.250", "-0"],
    "cdr_seq": ["9223372036854775808", "-9223372036854775808"],
    "i_rel_t": [
        "2024-11-04+12:00:00.1234567",
        "2024-11-04+12:00:00.",
        "2024-11-04+12:00:00\n",
        "2024-11-04",
    ],
    "i_acm_t": [
        "2023-02-29+00:00:00",
        "2024-11-04+24:00:00",
        "2024-11-04+23:59:60",
        "0000-01-01+00:00:00",
    ],
    "e_setup_t": [
        "2024-1-4+1:2:3",
        "2024-11-04 12:00:00",
        "2024-11-04+12:00:00Z",
        "1582-10-10+00:00:00.5",
    ],
}


def _random_timestamp(rng: Random, base_ts: datetime | None = None) -> datetime:
    return (base_ts or rng.choice(_BASE_TIMESTAMPS)) + timedelta(
        seconds=rng.choice(_OFFSET_SECONDS)
    )


def _random_record(rng: Random) -> dict:
    choice = rng.choice
    start_ts = _random_timestamp(rng)
    timestamp_cols = (
        "i_acm_t",
        "i_anm_t",
        "i_rel_t",
        "e_setup_t",
        "e_acm_t",
        "e_rel_t",
    )
    quality_cols = ("e_packet_received", "e_packet_lost", "e_jitter", "e_latency")
    return {
        "cdr_seq": choice([0, 2**20, 2**62]) + rng.randrange(-140, 140),
        "gc_id": choice(
            [f"call-{rng.randrange(150)}"] * 8 + ["hot", "hot", "Hot", "hot ", "", None]
        ),
        "update_t": choice([*_BASE_TIMESTAMPS[:3], None]),
        "call_status": choice(["S"] * 8 + ["U"] * 8 + ["s", "S ", "F", "", None]),
        "cpn": choice(_PHONE_NUMBERS),
        "cn": choice([None, None, "", choice(_PHONE_NUMBERS)]),
        "dn": choice(_PHONE_NUMBERS),
        "r_lrn": choice([None, "", "3105550111", "3105550111", choice(_PHONE_NUMBERS)]),
        "addr_nature": choice(["3"] * 6 + ["4", "4", "03", "", None]),
        "i_cce_id": choice([1, 1, 1, 2, None]),
        "i_tg_id": choice([100, 100, 100, 200, 300, 0, None]),
        "e_tg_id": choice(_TRUNKS),
        "i_rel_cause": choice(_CAUSES),
        "e_rel_cause": choice(_CAUSES),
        "i_iam_t": choice([start_ts] * 9 + [None]),
        **{
            name: choice([_random_timestamp(rng, start_ts)] * 3 + [None])
            for name in timestamp_cols
        },
        **{
            name: choice([0, 0, 5, 40, 2**31 - 1, 2**31 - 1, -1, None])
            for name in quality_cols
        },
        "early_events": choice(
            [None, "".join(rng.choices(_SEGMENTS, k=rng.randrange(5)))]
        ),
        "call_duration_cust": choice(_DURATIONS),
    }


def _random_raw_line(rng: Random, record: dict) -> str | None:
    overrides = {
        name: rng.choice(values)
        for name, values in _MALFORMED_VALUES.items()
        if rng.random() < 0.1
    }
    line = make_raw_line(**(record | overrides))
    corrupt_lines = [
        None,
        "",
        "link down",
        line[:150],
        line + line,
        line + ";",
        line + "\r",
        line.replace(";", ","),
    ]
    return rng.choice([line] * 40 + corrupt_lines)


def _random_fact(rng: Random, row_id: int) -> dict:
    choice = rng.choice
    vend_id = rng.choice([5, 5, 5, 6, 0, 32_768, -40_000])
    call_ts = _random_timestamp(rng)
    in_outage = vend_id == 5 and call_ts.hour == 7
    return {
        "id": row_id,
        "call_ts": call_ts,
        "geo_id": choice([0, 1, 2, 3, 4, 5, 2**31, 2**40] + [10] * 8),
        "cust_id": choice([1, 1, 1, 1, 2, 3, 0, 70_001]),
        "vend_id": vend_id,
        "cust_rel_id": choice([1, 2, 3, 5, 0]),
        "vend_rel_id": choice([1, 2, 3, 5, 0, 65_536]),
        "route": choice([1, 1, 2, 3, 127, 128, 300]),
        "connected": 0 if in_outage else choice([0, 0, 0, 1, 1, 2]),
        "early_event": choice([0, 0, 0, 1, 2]),
        "call_duration_cust": choice(
            [0.0, -0.0, 12.5, -3.0, 86_400.0] * 60 + [math.nan]
        ),
        "i_pdd": choice([0, -5, 1, 900, 65_535, 65_536, 2**40]),
        "e_pdd": choice([0, -5, 1, 800, 65_535, 65_536, 2**40, rng.randrange(300_000)]),
    }


def generate_tables(seed: int = 7) -> dict[str, list]:
    rng = Random(seed)
    records = [_random_record(rng) for _ in range(900)]
    records += rng.choices(records, k=100)
    raw_events = [
        (_random_raw_line(rng, record), record["i_iam_t"]) for record in records[:600]
    ]
    raw_events += rng.choices(raw_events, k=60)
    messages = [
        (
            7 * i - 1000,
            i % 2,
            _random_timestamp(rng, start_ts)
            + timedelta(minutes=rng.choice([0, 15, 75])),
            line,
        )
        for i, (line, start_ts) in enumerate(raw_events)
    ]
    ids = [
        base + offset for base in (0, 2**24, 2**63 - 400) for offset in range(-400, 400)
    ]
    facts = [_random_fact(rng, row_id) for row_id in rng.sample(ids, 1800)]
    writes = [
        _random_fact(rng, rng.choice(ids[::12])) for _ in range(300)
    ] + rng.sample(facts, 30)
    writes = [{**row, "write_seq": i - 100} for i, row in enumerate(writes)]
    writes += rng.choices(writes, k=40)
    rng.shuffle(writes)
    return {
        "call_records": records,
        "cdr_messages": messages,
        "cdr_fact": facts,
        "fact_writes": writes,
        **_DIMENSIONS,
    }


_DIMENSIONS = {
    "customer_dim": [
        (2, 100, "Acme"),
        (1, 100, "acme "),
        (3, 0, None),
        (4, None, "unknown"),
        (70_001, 200, "Acme"),
    ],
    "vendor_dim": [
        (9, 500, "Relay"),
        (5, 500, "Relay"),
        (0, 600, "Zero"),
        (6, None, None),
        (32_768, -3, "Ünïcode"),
    ],
    "release_code_dim": [
        (2, 16, "hung up"),
        (1, 16, None),
        (3, 34, "no circuit"),
        (4, 0, "none"),
        (5, None, "?"),
    ],
    "date_dim": [
        (3, 2024, 308),
        (2, 2024, 308),
        (4, 2024, 70),
        (5, 1969, 365),
        (6, None, 309),
        (7, 2024, None),
    ],
    "geography_dim": [
        (0, "79", None, "Nullland", "West", None, 34.0, -118.0),
        (1, "1", "212", "Homeland", "East", None, -0.5, -0.5),
        (3, "1", "212555", "Homeland", "Shadowed", None, 90.0, 180.0),
        (2, "1", "212555", "Homeland", None, None, 40.7, -74.0),
        (4, "1", "2125550", None, "Overlong", None, 90.5, 0.0),
        (5, "1", "112", "Homeland", "", None, math.nan, 0.0),
        (6, "1", "0", "Homeland", "Zero", None, 10.0, math.inf),
        (7, "1", " \t"),
        (8, "1", None),
        (9, "1", "310555", "Homeland", "West", None, 34.0, -118.0),
        (10, "44", None, "Farland", None, None, 51.5, -0.1),
        (11, "447", "212556", "Farland"),
        (12, "4477", None, None),
        (13, "7", None, "Oneland"),
        (14, "1242", None, "Isles"),
        (15, "é5", None, "Accent"),
        (16, " 44", None, "Padded"),
        (17, "+44", None, "Plus"),
        (18, "011", None, "Exit"),
        (19, "44 ", None, "Trailing"),
        (20, "", "212"),
        (21, None, "212"),
    ],
}
