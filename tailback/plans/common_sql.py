"""Shared fragments for the queries' reference SQL.

The reference SQL defines each query's expected result in tests and favors simplicity over
scalability. It uses the DuckDB dialect and reads from views named after the tables. The longer
constants here are lists of common table expressions (CTEs).
"""

VALID_TIME = "BETWEEN 0 AND 9999999999999"
IS_VALID_READING = f"""segment_id IS NOT NULL AND grade IS NOT NULL AND event_ms {VALID_TIME}
        AND abs(q) < 1e12 AND abs(v) < 1e12 AND abs(k) < 1e12"""
IS_VALID_INTERSECTION_READING = f"""intersection_id IS NOT NULL AND vehicle_count IS NOT NULL
        AND event_ms {VALID_TIME} AND abs(avg_speed) < 1e12"""
HISTORY_COLUMNS = """warning_id, segment_id, grade, avg_speed, total_vehicles, window_start,
    window_end, warning_level, make_timestamp(epoch_us(warning_time)) AS warning_time"""
WARNING_DATE = "make_timestamp(epoch_us(warning_time))::DATE"
SPEED_DROPPED = "10 * sv * prev_n < 7 * prev_sv * n"


def to_micros(value: str) -> str:
    """Return SQL that converts a double to integer millionths."""
    return f"({value}::DECIMAL(30, 6) * 1000000)::HUGEINT"


def rounded(numerator: str, denominator: str) -> str:
    """Return SQL that rounds an integer ratio to two decimals, with ties toward +infinity."""
    dividend = f"(200 * ({numerator}) + ({denominator}))"
    divisor = f"(2 * ({denominator}))"
    return f"(({dividend} - ({dividend} % {divisor} + {divisor}) % {divisor}) // {divisor})::DOUBLE / 100"


def json_objects_cte(table: str) -> str:
    """Build the ``objects`` CTE: all messages, with a field map ``j`` for valid JSON objects."""
    return rf"""
standard AS (
    SELECT *, CASE WHEN json_valid(payload) AND regexp_matches(payload, '^[ \t\r\n]*\{{')
            AND NOT regexp_matches(regexp_replace(payload, '"([^"\\]|\\.)*"', '""', 'g'),
                                   '(?i)nan|inf|,\s*[\]}}]')
        THEN payload END AS object
    FROM {table}),
members AS (
    SELECT seq, e.key, arg_max({{kind: e.type, text: e.value ->> '$'}}, e.id) AS member
    FROM standard, json_each(object) e GROUP BY ALL),
objects AS (
    SELECT seq, received_at, payload, j,
        CASE WHEN object IS NOT NULL THEN NULL
             WHEN regexp_matches(payload, '[^ \t\r\n]') THEN 'not_object' ELSE 'blank' END AS defect
    FROM standard LEFT JOIN (
        SELECT seq, map_from_entries(list((key, member))) AS j FROM members GROUP BY seq
    ) USING (seq))"""


def json_value(key: str, sql_type: str) -> str:
    """Return SQL that casts a JSON field of ``objects`` to ``sql_type``, or null on type mismatch."""
    json_types = {
        "VARCHAR": "'VARCHAR'",
        "BIGINT": "'BIGINT', 'UBIGINT'",
        "INT": "'BIGINT', 'UBIGINT'",
    }
    allowed_types = json_types.get(sql_type, "'BIGINT', 'UBIGINT', 'DOUBLE'")
    member = f"j['{key}']"
    return f"if({member}.kind IN ({allowed_types}), try_cast({member}.text AS {sql_type}), NULL)"


def has_keys(*keys: str) -> str:
    return f"coalesce(list_has_all(map_keys(j), {list(keys)}), false)"


def level(speed_below: str, vehicles_above: str, speed_dropped: str) -> str:
    """Build the CASE expression for the warning level under the standard thresholds.

    ``speed_below`` and ``vehicles_above`` are predicate templates with ``{}`` for the threshold.
    """
    return f"""CASE WHEN NOT {vehicles_above.format(5)} THEN 'normal'
        WHEN {speed_below.format(20)} OR ({speed_below.format(30)} AND {vehicles_above.format(10)}) THEN 'severe'
        WHEN {speed_below.format(30)} OR {speed_dropped} THEN 'risky' ELSE 'normal' END"""


def graded_windows_cte(name: str, readings_table: str) -> str:
    """Build the CTE ``name`` of graded windows from valid readings. Sums are in millionths."""
    standard_level = level(
        "sv < {} * 1000000 * n", "sq > {} * 3600000000", SPEED_DROPPED
    )
    return f"""
{name}_sums AS (
    SELECT segment_id, event_ms // 10000 * 10000 AS window_start, count(*) AS n,
        arg_min(grade, seq) AS grade, sum({to_micros("v")}) AS sv, sum({to_micros("q")}) AS sq
    FROM {readings_table} GROUP BY ALL),
{name}_pairs AS (
    SELECT w.*, coalesce(one.sv, two.sv) AS prev_sv, coalesce(one.n, two.n) AS prev_n
    FROM {name}_sums w
    LEFT JOIN {name}_sums one
        ON one.segment_id = w.segment_id AND one.window_start = w.window_start - 10000
    LEFT JOIN {name}_sums two
        ON two.segment_id = w.segment_id AND two.window_start = w.window_start - 20000),
{name} AS (
    SELECT *, window_start + 10000 AS window_end, sv / (n * 1e6) AS avg_speed,
        sq / 3.6e9 AS total_vehicles, prev_sv / (prev_n * 1e6) AS prev_speed,
        {standard_level} AS level
    FROM {name}_pairs)"""


# ``readings`` and ``crossings`` hold the valid segment and intersection readings, either loaded
# from the archives or parsed from the raw messages.
ARCHIVED_CTES = f"""
readings AS (SELECT * FROM segment_readings WHERE {IS_VALID_READING}),
crossings AS (SELECT * FROM intersection_readings WHERE {IS_VALID_INTERSECTION_READING})"""

PARSED_CTES = f"""{json_objects_cte("reading_messages")},
typed AS (
    SELECT seq, received_at, {json_value("timestamp", "BIGINT")} AS event_ms,
        {json_value("segmentId", "BIGINT")} AS segment_id,
        {json_value("grade", "VARCHAR")} AS grade,
        {json_value("q", "DOUBLE")} AS q,
        {json_value("v", "DOUBLE")} AS v,
        {json_value("k", "DOUBLE")} AS k,
        {json_value("intersectionId", "BIGINT")} AS intersection_id,
        {json_value("avgSpeed", "DOUBLE")} AS avg_speed,
        {json_value("vehicleCount", "INT")} AS vehicle_count
    FROM objects),
readings AS (SELECT * FROM typed WHERE {IS_VALID_READING}),
crossings AS (SELECT * FROM typed WHERE {IS_VALID_INTERSECTION_READING}),
rejects AS (
    SELECT * FROM objects
    WHERE seq NOT IN (SELECT seq FROM readings UNION ALL SELECT seq FROM crossings))"""

# Window aggregates and warnings, built on either definition of ``readings`` and ``crossings``.
WINDOW_CTES = f"""{graded_windows_cte("windows", "readings")},
warned AS (SELECT * FROM windows WHERE level <> 'normal'),
segment_alarms AS (
    SELECT segment_id, grade, {rounded("sv", "n * 1000000")} AS avg_speed,
        {rounded("sq", "3600000000")} AS total_vehicles, window_start, window_end, level
    FROM warned),
crossing_windows AS (
    SELECT intersection_id, event_ms // 10000 * 10000 AS window_start, count(*) AS n,
        sum({to_micros("avg_speed")}) AS sv, sum(vehicle_count)::BIGINT AS vehicle_count
    FROM crossings GROUP BY ALL),
crossing_alarms AS (
    SELECT intersection_id, {rounded("sv", "n * 1000000")} AS avg_speed, vehicle_count,
        window_start, window_start + 10000 AS window_end, '拥堵预警' AS warning
    FROM crossing_windows WHERE sv < 20000000 * n AND vehicle_count > 10)"""

ARCHIVED_WINDOW_CTES = f"{ARCHIVED_CTES},{WINDOW_CTES}"
PARSED_WINDOW_CTES = f"{PARSED_CTES},{WINDOW_CTES}"
WATERMARK = "(SELECT max(event_ms) - 5000 FROM readings)"

WARNING_FIELD_TYPES = {
    "segmentId": "BIGINT",
    "grade": "VARCHAR",
    "avgSpeed": "DOUBLE",
    "totalVehicles": "DOUBLE",
    "windowStart": "BIGINT",
    "windowEnd": "BIGINT",
    "level": "VARCHAR",
}

# ``accepted`` holds warning messages with all required keys; ``events`` is the valid subset.
ACCEPTED_CTES = f"""{json_objects_cte("warning_messages")},
accepted (seq, received_at, j, segment_id, grade, avg_speed, total_vehicles, window_start,
          window_end, level) AS (
    SELECT seq, received_at, j, {", ".join(json_value(*field) for field in WARNING_FIELD_TYPES.items())}
    FROM objects WHERE {has_keys(*WARNING_FIELD_TYPES)}),
events AS (
    SELECT seq, received_at, segment_id, window_start, level FROM accepted
    WHERE segment_id IS NOT NULL AND window_start {VALID_TIME} AND level IN ('severe', 'risky'))"""
