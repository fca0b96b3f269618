"""Small test tables of edge-case values. All rows and malformed lines are synthetic."""

import math
import random
from datetime import timedelta

from fareloom.functions.trips import AMOUNTS, TRIP_KEY
from fareloom.sources.schemas import TRIP_COLUMNS
from tests.support import at, trip, update, zone

# Day, month and reporting-period boundaries, both DST transitions, and the Unix epoch.
TIMESTAMPS = [
    "1969-12-31 23:50",
    "2024-03-10 01:55",
    "2024-03-31 23:50",
    "2024-04-17 08:00",
    "2024-04-30 23:50",
    "2024-05-31 23:50",
    "2024-06-23 23:50",
    "2024-06-30 23:50",
    "2024-11-03 01:30",
    "2031-08-17 12:00",
]
OFFSETS = [
    0,
    0,
    300,
    300.000001,
    599.5,
    600,
    600,
    900,
    1200,
    1200.000001,
    3600,
    4200,
    7800.25,
]
DURATIONS = [
    -119,
    0,
    59.999999,
    60,
    119,
    300,
    600,
    600,
    600,
    754.5,
    10800,
    10800.000001,
    90000,
]
LOCATIONS = [1, 1, 1, 1, 1, 2, 2, 3, 4, 5, 6, 7, 8, 0, -1, 999]
EDGE_CASE_NUMBERS = [math.nan, math.inf, -math.inf, 0.0, -0.0, -3.5]

ZONES = [
    zone("1", "North", "Airfield", "Airfield"),
    zone(" 2 ", "North", "Docks"),
    zone("03", "North", "Docks"),
    zone("3", "South", "Docks"),
    zone("+4", "north", "Café"),
    zone("5", "North ", "Café"),
    zone("5", "North ", "Café"),
    zone("6", None, None, None),
    zone("7", "N/A", "N/A", "N/A"),
    zone("8.0", "East", "Not an integer"),
    zone("8x", "East", "Malformed"),
    zone("4294967297", "East", "Too large"),
    zone(None, "East", "No id"),
    zone("-1", "West", "Negative"),
    zone("77", "Idle", "No trips"),
]

ZONE_LINES = [
    "",
    '"LocationID","Borough","Zone","service_zone"',
    '1,"North, Upper","Airfield","Airfield"',
    " 2 ,South, Docks ,Inner",
    "   ",
    '"03","","",',
    '4,"north"',
    '4,"north"',
    '5,"Żurnek 市場","N/A","Outer","surplus",9',
    '"LocationID","Borough","Zone","service_zone"',
    "#6,East,Not a comment,Outer",
    "2147483648,East,Too large,Outer",
    ",,,",
]

ARCHIVE = {
    "plain.csv": [
        "vendorid,tpep_pickup_datetime,passenger_count,fare_amount,store_and_fwd_flag",
        "1,2024-03-10 02:30:00,2,10.50,N",
        "1,2024-03-10 02:30:00,2,10.50,N",
        " +2 , 2024-02-29 23:59:59 ,007, -3 , Y ",
        ",,,,",
        "",
        " ",
        "1,2024-01-01 00:00:00,2",
        "1,2024-01-01 00:00:00,2,1,N,surplus",
        "vendorid,tpep_pickup_datetime,passenger_count,fare_amount,store_and_fwd_flag",
        "2147483648,,,,",
        "-2147483648,,9223372036854775807,,",
        ",,9223372036854775808,,",
        *(f",,{number},," for number in ("1.0", "two", "\t1", "1\n", "+", "٣")),
        *(
            f",,,{number},"
            for number in ("1e3", "NaN", "1.", ".5", "$1", "1d", "9" * 400)
        ),
        *(
            f",{timestamp},,,"
            for timestamp in (
                "2024-02-30 10:00:00",
                "2023-02-29 10:00:00",
                "2024-01-01 24:00:00",
                "2024-01-01 23:59:60",
                "2024-1-1 10:00:00",
                "2024-01-01T10:00:00",
                "2024-01-01",
                "0000-01-01 00:00:00",
            )
        ),
    ],
    "drifted.csv": [
        " FARE_Amount ,remark,VendorID,vendorid",
        '1.5,"not quoted,3,x',
        "2,y,z,4",
    ],
    "header_only.csv": ["vendorid"],
    "blank_header.csv": ["", "anything", "two,fields"],
}


def build_edge_case_tables():
    """Return a mapping from table name to a list of edge-case records."""
    rng = random.Random(7)
    trips = [_random_edge_case_trip(rng) for _ in range(900)]
    reversals = [
        record | {name: record[name] and -record[name] for name in AMOUNTS}
        for record in rng.choices(trips, k=60)
    ]
    trips += reversals + rng.choices(trips, k=60) + [dict.fromkeys(TRIP_COLUMNS)] * 2
    trips += [
        trip("2024-05-05 05:00", tip_amount=None),
        trip("2024-05-06 05:00", tip_amount=-1.0),
    ]
    rng.shuffle(trips)
    lines = [(name, text) for name, texts in ARCHIVE.items() for text in texts]
    trip_lines = [
        {"line_id": 3 * i - 10, "file_name": name, "line_text": text}
        for i, (name, text) in enumerate(lines)
    ]
    zone_lines = [
        {"line_no": 5 * i, "line_text": text} for i, text in enumerate(ZONE_LINES)
    ]
    return {
        "trips": trips,
        "zones": ZONES,
        "trip_updates": _random_edge_case_updates(rng, trips),
        "zone_lines": zone_lines[::-1],
        "trip_lines": trip_lines[::-1],
    }


def _random_edge_case_trip(rng):
    fare = rng.choice([4.5, 9.0, 9.0, 18.0, 18.01, 70.3])
    tip = rng.choice([0.0, 1.5, 4.5, 9.99])
    record = trip(
        at(rng.choice(TIMESTAMPS)) + timedelta(seconds=rng.choice(OFFSETS)),
        rng.choice(DURATIONS),
        vendorid=rng.choice([1, 2]),
        passenger_count=rng.choice([0, 1, 1, 2, 3, 9]),
        trip_distance=rng.choice([0.4, 1.0, 2.7, 5.0, 5.01, 30.0, 200.0, 200.5]),
        store_and_fwd_flag=rng.choice(["N", "n", "Y ", ""]),
        pulocationid=rng.choice(LOCATIONS),
        dolocationid=rng.choice(LOCATIONS),
        payment_type=rng.choice([0, 1, 1, 1, 2, 3, 4, 9]),
        fare_amount=fare,
        tip_amount=tip,
        total_amount=round(fare + tip + rng.choice([0, 0, 0, 0.01, 2.5]), 2),
    )
    # NaN propagates through sums, so limit it to a few locations to keep the other sums testable.
    if {record["pulocationid"], record["dolocationid"]} <= {4, 5, 6, 7}:
        for name in ("trip_distance", *AMOUNTS):
            if rng.random() < 0.15:
                record[name] = rng.choice(EDGE_CASE_NUMBERS)
    return {
        name: None if rng.random() < 0.04 else value for name, value in record.items()
    }


def _random_edge_case_updates(rng, trips):
    target_trips = rng.sample(trips, 60) + [
        _random_edge_case_trip(rng) for _ in range(15)
    ]
    target_trips.append(dict.fromkeys(TRIP_COLUMNS))
    received_times = [
        "2024-04-18 08:10:00",
        "2024-04-18 08:10:01",
        "2024-05-31 23:59:59",
        "2024-06-01",
    ]
    updates = [update(-5, "2024-07-01", trip("2024-05-06 05:00"), withdrawn=True)]
    for update_id in rng.sample(range(1000), 160):
        target_trip = rng.choice(target_trips)
        record = _random_edge_case_trip(rng) | {
            name: target_trip[name] for name in TRIP_KEY
        }
        updates.append(
            update(update_id, rng.choice(received_times), record, rng.random() < 0.25)
        )
    updates += rng.choices(updates, k=30)
    rng.shuffle(updates)
    return updates
