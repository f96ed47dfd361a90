"""Small synthetic test tables with a high rate of edge cases that are rare in real data.

They cover time series that cross hour and day boundaries, values at thresholds and rounding ties,
full-range 64-bit ids, skew on one segment, and many deliberately corrupted messages.
"""

import json
import math
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

TIMESTAMP = pa.timestamp("us", "UTC")
MEASURE = pa.decimal128(10, 2)
LONG = pa.int64()
INT = pa.int32()
DOUBLE = pa.float64()
TEXT = pa.string()
MESSAGE_SCHEMA = {"seq": LONG, "received_at": TIMESTAMP, "payload": TEXT}
SCHEMAS = {
    "reading_messages": MESSAGE_SCHEMA,
    "warning_messages": MESSAGE_SCHEMA,
    "segment_readings": {"seq": LONG, "segment_id": LONG, "grade": TEXT, "v_free": INT}
    | {"q": DOUBLE, "v": DOUBLE, "k": DOUBLE}
    | {"event_ms": LONG, "k_jam": INT, "received_at": TIMESTAMP},
    "intersection_readings": {"intersection_id": LONG, "avg_speed": DOUBLE}
    | {"vehicle_count": INT, "event_ms": LONG},
    "density_samples": {"segment_id": LONG, "k": DOUBLE, "event_ms": LONG},
    "warning_history": {"warning_id": LONG, "segment_id": LONG, "grade": TEXT}
    | {
        "avg_speed": MEASURE,
        "total_vehicles": MEASURE,
        "window_start": LONG,
        "window_end": LONG,
    }
    | {"warning_level": TEXT, "warning_time": TIMESTAMP},
    "road_segments": {"segment_id": LONG, "grade": TEXT, "v_free": INT, "k_jam": INT},
    "road_links": {"segment_id": LONG, "from_intersection_id": LONG}
    | {"to_intersection_id": LONG, "length_m": INT},
    "cause_reports": {"report_id": LONG, "segment_id": LONG, "window_start": LONG}
    | {"cause": TEXT, "reported_at": TIMESTAMP},
}

HOUR, DAY = 3_600_000, 86_400_000
MIDNIGHT_MS = 19_730 * DAY
SEGMENT_IDS = [-(2**63), -5, 0, *range(1, 20), 2**53, 2**53 + 1, 2**63 - 1]
INTERSECTION_IDS = [-3, 0, *range(1, 9), 2**62, 2**62 + 1]
GRADES = ["gradeOne", "gradeTwo", "gradeThree"] * 4
GRADES += ["", " gradeTwo", '匝道\n"}\\', "𝄞" * 20, "x" * 21]
LEVELS = ["severe", "risky"] * 8 + [None, "", "SEVERE", "info", "risky ", "y" * 21]
CAUSES = ["recurring", "incident", "detector_fault", " Incident", "unknown", "", None]
SPEEDS = [0, 10.125, 19.999999, 20, 25, 29.995, 30, 35, 50, 50, 80, -2.345]
STORED_MEASURES = [Decimal("5.01"), Decimal("19.99"), Decimal("99999999.99"), None]
V_FREES = [80, 60, 45, 40, 0, None]
K_JAMS = [150] * 4 + [7, 0, None]
LENGTHS = [90, 400, 1234] * 3 + [0, -1, None]
BAD_MEASURES = [None, math.nan, math.inf, -math.inf, 1e12, -1.0, 255.0, 999.0]
BAD_TIMES = [None, -1, 10**13, 2**63 - 1]
BAD_JSON_VALUES = [
    "null",
    '"7"',
    "true",
    "7.0",
    "1e2",
    "1e999",
    "NaN",
    "[1]",
    "{}",
    str(2**63),
]


def write_tables(output_dir: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    """Write every table as Parquet. Tables missing from ``rows_by_table`` are written empty."""
    for name in SCHEMAS:
        write_table(output_dir / f"{name}.parquet", name, rows_by_table.get(name, []))
    return str(output_dir)


def write_table(path: Path, name: str, rows: list[tuple]) -> None:
    records = [dict(zip(SCHEMAS[name], row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, pa.schema(SCHEMAS[name])), path)


def generate_tables(seed: int) -> dict[str, list[tuple]]:
    rng = Random(seed)
    segment_rows = _generate_segment_readings(rng)
    intersection_rows = _generate_intersection_readings(rng)
    history = _generate_warning_history(rng)
    return {
        "segment_readings": segment_rows,
        "intersection_readings": intersection_rows,
        "reading_messages": _generate_reading_messages(
            rng, segment_rows, intersection_rows
        ),
        "warning_history": history,
        "warning_messages": _generate_warning_messages(rng),
        "density_samples": _generate_density_samples(rng),
        "road_segments": [
            (segment_id, *map(rng.choice, (GRADES, V_FREES, K_JAMS)))
            for segment_id in [*SEGMENT_IDS[:3], *SEGMENT_IDS[5:], 777]
        ],
        "road_links": [
            (
                segment_id,
                *rng.choices([*INTERSECTION_IDS, None], k=2),
                rng.choice(LENGTHS),
            )
            for segment_id in [*SEGMENT_IDS[:7], *SEGMENT_IDS[8:], 777, 778]
        ],
        "cause_reports": [
            (
                report_id,
                row[1],
                row[7] and row[7] // 10_000 * 10_000,
                rng.choice(CAUSES),
                0,
            )
            for report_id, row in enumerate(segment_rows[::7])
        ],
    }


def _maybe_corrupt(rng: Random, value, bad_values: list, probability: float = 0.01):
    return rng.choice(bad_values) if rng.random() < probability else value


def _generate_increasing_seqs(rng: Random, count: int) -> list[int]:
    """Return increasing sequence numbers from a large negative start, with gaps of 1 to trillions."""
    seqs = [-(2**50)]
    for _ in range(count):
        seqs.append(seqs[-1] + rng.choice([1] * 20 + [2**20, 2**24, 2**43]))
    return seqs


def _generate_segment_readings(rng: Random) -> list[tuple]:
    series = [
        (segment_id, MIDNIGHT_MS - 150_000, 30, rng.choice([2, 3, 10]), 0.25)
        for segment_id in SEGMENT_IDS
    ]
    series += [(1, MIDNIGHT_MS - 3 * HOUR - 50_000, 1_070, 1, 0), (2, 0, 4, 10, 0)]
    series += [(3, MIDNIGHT_MS - 20_000, 4, 10, 0)] * 20
    rows = []
    for segment_id, start_ms, num_windows, rows_per_window, gap_probability in series:
        base_values = None
        for window_index in range(num_windows):
            if rng.random() < gap_probability:
                continue
            if base_values is None or rng.random() < 0.7:
                flow = (
                    rng.choice([3, 5, 5.005, 6, 6, 8, 10, 11]) * 3600 / rows_per_window
                )
                speed = rng.choice(SPEEDS)
                base_values = (flow, float(speed), round(rng.uniform(0, 160), 2))
            noise = rng.choice([0, 0, 3])
            for step in range(rows_per_window):
                q, v, k = (
                    base_values[0],
                    base_values[1] + round(noise * rng.random(), 4),
                    base_values[2],
                )
                q, v, k = (
                    _maybe_corrupt(rng, value, BAD_MEASURES) for value in (q, v, k)
                )
                event_ms = start_ms + window_index * 10_000 + step * 1_000
                arrival_ms = event_ms + _maybe_corrupt(
                    rng, 0, [5_000, 5_001, 14_000, 25_000, 80_000, DAY], 0.08
                )
                attributes = (rng.choice([*GRADES, None]), rng.choice([60, None]))
                row = (_maybe_corrupt(rng, segment_id, [None]), *attributes, q, v, k)
                row += (
                    _maybe_corrupt(rng, event_ms, BAD_TIMES),
                    150,
                    arrival_ms * 1000,
                )
                rows += [row] * _maybe_corrupt(rng, 1, [2, 12])
    rows.sort(key=lambda row: row[-1])
    rows_with_seq = [
        (seq, *row) for seq, row in zip(_generate_increasing_seqs(rng, len(rows)), rows)
    ]
    rng.shuffle(rows_with_seq)
    return rows_with_seq


def _generate_intersection_readings(rng: Random) -> list[tuple]:
    rows = [
        (
            rng.choice([*INTERSECTION_IDS, None]),
            _maybe_corrupt(
                rng,
                rng.choice([0.0, 10.005, 19.99, 20.0, 20.0, 30.0]),
                BAD_MEASURES,
                0.05,
            ),
            _maybe_corrupt(
                rng, rng.choice([0, 1, 5, 5, 10, 11]), [None, -1, 2**31 - 1], 0.1
            ),
            _maybe_corrupt(
                rng, MIDNIGHT_MS + 500 * rng.randrange(-300, 300), [*BAD_TIMES, 0], 0.03
            ),
        )
        for _ in range(900)
    ]
    return rows + rows[:50]


def _generate_density_samples(rng: Random) -> list[tuple]:
    rows = [
        (
            _maybe_corrupt(rng, segment_id, [None]),
            _maybe_corrupt(
                rng,
                rng.choice([0, 5.005, 7, 7, 30.125, 31, 33.3, 150, 400]),
                BAD_MEASURES,
            ),
            _maybe_corrupt(rng, MIDNIGHT_MS - day * DAY + hour * HOUR, BAD_TIMES),
        )
        for segment_id in SEGMENT_IDS[::4]
        for hour in range(24)
        for day in rng.choices(range(9), k=rng.randrange(3, 11))
    ]
    return rows + rows[::9]


def _generate_warning_history(rng: Random) -> list[tuple]:
    rows = []
    for warning_id in rng.sample(range(-50, 5_000), 700):
        day = rng.choice([0] * 12 + list(range(1, 14)))
        start_ms = MIDNIGHT_MS - day * DAY + 10_000 * rng.randrange(-15, 15)
        warning_time_s = start_ms // 1000 + rng.choice([5, 15, 16, 25, 26, 7_200])
        start_ms = _maybe_corrupt(
            rng, start_ms, [start_ms + 1, start_ms + 3_000, 0, 20_000, *BAD_TIMES], 0.15
        )
        end_ms = _maybe_corrupt(
            rng, start_ms and min(start_ms + 10_000, 2**63 - 1), BAD_TIMES, 0.05
        )
        measures = rng.choices(STORED_MEASURES, k=2)
        segment_fields = (
            rng.choice(SEGMENT_IDS[:2] * 6 + SEGMENT_IDS),
            rng.choice(GRADES)[:20],
        )
        warning_fields = (rng.choice(LEVELS), warning_time_s * 10**6)
        rows.append(
            (warning_id, *segment_fields, *measures, start_ms, end_ms, *warning_fields)
        )
    return rows


def _generate_reading_messages(
    rng: Random, segment_rows: list[tuple], intersection_rows: list[tuple]
) -> list[tuple]:
    segment_keys = ("segmentId", "grade", "vFree", "q", "v", "k", "timestamp", "kJam")
    intersection_keys = ("intersectionId", "avgSpeed", "vehicleCount", "timestamp")
    segments = [dict(zip(segment_keys, row[1:])) for row in segment_rows]
    intersections = [dict(zip(intersection_keys, row)) for row in intersection_rows]
    merged = [
        segment | intersection
        for segment, intersection in zip(segments[:30], intersections)
    ]
    return _wrap_in_envelopes(rng, segments + intersections + merged)


def _generate_warning_messages(rng: Random) -> list[tuple]:
    records = []
    for _ in range(1_200):
        start_ms = MIDNIGHT_MS + 10_000 * rng.randrange(-40, 40)
        start_ms = _maybe_corrupt(
            rng, start_ms, [start_ms + 1, 0, 30_000, *BAD_TIMES], 0.08
        )
        avg_speed = rng.choice(
            [17, 2.675, -0.125, 20.965, 99999999.994, 99999999.995, None, 1e-7]
        )
        window_fields = {
            "avgSpeed": avg_speed,
            "windowStart": start_ms,
            "windowEnd": MIDNIGHT_MS,
        }
        if rng.random() < 0.25:
            records.append(
                {"intersectionId": rng.choice(INTERSECTION_IDS), **window_fields}
            )
        else:
            segment_fields = {
                "segmentId": rng.choice([3] * 12 + SEGMENT_IDS),
                "grade": rng.choice(GRADES),
            }
            records.append(
                {
                    **segment_fields,
                    **window_fields,
                    "totalVehicles": 6.005,
                    "level": rng.choice(LEVELS),
                }
            )
    return _wrap_in_envelopes(rng, records)


def _wrap_in_envelopes(rng: Random, records: list[dict]) -> list[tuple]:
    """Build message rows. ``received_at`` mostly increases with ``seq`` but can repeat or decrease."""
    rng.shuffle(records)
    rows = []
    received_us = (MIDNIGHT_MS - 600_000) * 1000
    for seq, record in zip(_generate_increasing_seqs(rng, len(records)), records):
        received_us += rng.choice(
            [0, 0, 1, 10**6, 10**6, 5 * 10**6, 20 * 10**6, -15 * 10**6]
        )
        rows.append((seq, received_us, _generate_payload(rng, record)))
    return rows


def _generate_payload(rng: Random, record: dict) -> str | None:
    text = json.dumps(record, ensure_ascii=rng.random() < 0.5)
    key = rng.choice(list(record))
    bad_value = rng.choice(BAD_JSON_VALUES)
    first_key = next(iter(record))
    valid_variants = [
        f" \t{text}\r\n",
        f'{{"{key}": {bad_value}, {text[1:]}',
        f'{{"relay": {{"{key}": "}}", "hops": [{{}}]}}, {text[1:]}',
        text.replace(first_key, f"\\u{ord(first_key[0]):04x}{first_key[1:]}"),
    ]
    corrupt_variants = [
        *(f'{text[:-1]}, "{key}": {bad_value}}}' for _ in range(6)),
        *(text + suffix for suffix in (" #again", text, "]", ",", ", 1", "] {}")),
        *(None, "", " \t\r\n", "null", "17", '"ping"', "[]", "{}", " "),
        text[: rng.randrange(len(text))],
        text.replace('"', "'"),
        text.replace(f'"{key}"', f'"{key.upper()}"'),
        f"[{text}]",
        f"{text[:-1]},}}",
    ]
    return _maybe_corrupt(
        rng, _maybe_corrupt(rng, text, valid_variants, 0.1), corrupt_variants, 0.12
    )
