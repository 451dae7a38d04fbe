"""DuckDB SQL versions of the traffic queries, run against views with the same names as the tables."""

from gaugeloom.operators.traffic.readings import (
    HEADER_ALIASES,
    EXTRA_HEADERS,
    EXTRA_COLUMNS,
)
from gaugeloom.plans.sql_terms import LINE_CONTENT_SQL, split_csv_sql, number, trim_sql


def _cell_sql(header_expr: str) -> str:
    position = f"len(names) + 1 - list_position(list_reverse(names), {header_expr})"
    return f"CASE WHEN list_contains(names, {header_expr}) THEN coalesce(cells[{position}], '') END"


def _lane_column_sql(name: str) -> str:
    return f"coalesce(nullif(upper({trim_sql(name)}), ''), 'UNKNOWN') AS {name}"


_ROLES = ", ".join(
    f"list_filter({list(aliases)}, lambda name: list_contains(names, name))[1] AS {role}_column"
    for role, aliases in HEADER_ALIASES.items()
)
_EXTRA_CELLS = ", ".join(
    f"{_cell_sql(repr(header))} AS {column}"
    for header, column in zip(EXTRA_HEADERS, EXTRA_COLUMNS)
)

READINGS = rf"""
headers AS (
    SELECT *, {_ROLES}, time_column IS NOT NULL AND volume_column IS NOT NULL AS usable
    FROM (SELECT file_name, list_transform({split_csv_sql(LINE_CONTENT_SQL)}, lambda name: lower({trim_sql("name")})) AS names
          FROM traffic_lines WHERE line_no = 1)),
data_rows AS (
    SELECT *, {trim_sql(_cell_sql("time_column"))} AS time_text, {_cell_sql("volume_column")} AS volume_text
    FROM (SELECT *, {split_csv_sql("line_text")} AS cells FROM traffic_lines WHERE line_no > 1 AND line_text <> '')
    JOIN headers USING (file_name)),
parsed AS (
    SELECT *, try_cast(trunc({number("volume_text")}) AS INTEGER) AS volume,
           CASE WHEN regexp_full_match(time_text, '\d\d?/\d\d?/\d{{4}} \d\d?:\d\d?(:\d\d? [AaPp][Mm])?')
                THEN try_strptime(upper(time_text), ['%m/%d/%Y %I:%M:%S %p', '%m/%d/%Y %H:%M'])
                WHEN regexp_full_match(time_text, '\d{{4}}-\d\d?-\d\d?[T ]\d\d?:\d\d?:\d\d?(\.\d{{1,6}})?')
                THEN try_strptime(time_text, ['%Y-%m-%dT%H:%M:%S', '%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S.%f'])
           END AS moment
    FROM data_rows),
readings AS (
    SELECT file_name, line_no, coalesce(nullif({trim_sql(_cell_sql("sensor_column"))}, ''), 'unknown') AS sensor_id,
           moment, floor(epoch_us(moment) / 1000)::BIGINT AS event_ts_ms, volume, {_EXTRA_CELLS}
    FROM parsed WHERE moment IS NOT NULL AND volume IS NOT NULL)"""

EVENTS = f"""
bodies AS (
    SELECT *, CASE WHEN json_type(try_cast(msg_value AS JSON)) = 'OBJECT' THEN msg_value END AS body
    FROM traffic_messages),
members AS (
    SELECT *, body ->> 'event_ts_ms' AS time_text, coalesce(body ->> 'volume', '0') AS volume_text FROM bodies),
decoded AS (
    SELECT *, {number("time_text")} AS time_ms, try_cast(trunc({number("volume_text")}) AS INTEGER) AS volume,
           CASE WHEN body IS NULL THEN 'bad_json'
                WHEN time_ms IS NULL OR time_ms < 0 OR time_ms >= 4102444800000 THEN 'bad_time'
                WHEN volume IS NULL THEN 'bad_volume' END AS reject_reason
    FROM members),
events AS (
    SELECT *, coalesce(body ->> 'sensor_id', 'unknown') AS sensor_id, try_cast(trunc(time_ms) AS BIGINT) AS event_ts_ms,
           event_ts_ms // 600000 * 600000 AS window_start_ms, window_start_ms + 600000 AS window_end_ms
    FROM decoded WHERE reject_reason IS NULL),
arrivals AS (
    SELECT *, max(event_ts_ms) OVER (ORDER BY arrival_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS front
    FROM events),
totals AS (
    SELECT sensor_id, window_start_ms, window_end_ms, count(*) AS n_events, sum(volume)::BIGINT AS vehicle_total
    FROM events GROUP BY ALL)"""

CSV_PUBLISH = f"""WITH {READINGS}
SELECT file_name, line_no, sensor_id AS msg_key, sensor_id,
       replace(strftime(moment, '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '') AS event_time,
       event_ts_ms, volume, {", ".join(EXTRA_COLUMNS)}
FROM readings"""

CSV_TO_WINDOW_TOTALS = f"""WITH {READINGS},
totals AS (
    SELECT sensor_id, floor(event_ts_ms / 600000)::BIGINT * 600000 AS window_start_ms, sum(volume)::BIGINT AS total
    FROM readings GROUP BY ALL)
SELECT sensor_id, window_start_ms, window_start_ms + 600000 AS window_end_ms, total AS vehicle_total,
       printf('sensor=%s  window=[%d .. %d]  vehicle_total=%d', sensor_id, window_start_ms, window_end_ms, total)
           AS report_line
FROM totals WHERE window_end_ms + 10000 <= (SELECT max(event_ts_ms) FROM readings)"""

HEADER_RESOLUTION = f"""WITH {READINGS}
SELECT file_name, sensor_column, time_column, volume_column,
       list_sort(list_intersect(names, {list(EXTRA_HEADERS)})) AS extras, usable,
       (SELECT count(*) FROM data_rows WHERE data_rows.file_name = headers.file_name) AS n_rows
FROM headers"""

CSV_REJECTS = f"""WITH {READINGS}
SELECT file_name, line_no,
       CASE WHEN NOT usable THEN 'unusable_file' WHEN moment IS NULL THEN 'bad_time' ELSE 'bad_volume' END AS reason,
       line_text
FROM parsed WHERE moment IS NULL OR volume IS NULL"""

MESSAGE_DECODE = f"""WITH {EVENTS}
SELECT arrival_seq, sensor_id, volume, event_ts_ms, reject_reason FROM events
UNION ALL SELECT arrival_seq, NULL, NULL, NULL, reject_reason FROM decoded WHERE reject_reason IS NOT NULL"""

WINDOW_TOTALS_BATCH = f"""WITH {EVENTS}
SELECT sensor_id, window_start_ms, window_end_ms, count(*) AS n_events, sum(volume)::BIGINT AS vehicle_total,
       sum(if(front >= window_end_ms + 10000, volume, 0))::BIGINT AS late_total
FROM arrivals GROUP BY ALL"""

LATE_EVENTS = f"""WITH {EVENTS}
SELECT arrival_seq, sensor_id, event_ts_ms, volume, window_end_ms, front - event_ts_ms AS behind_ms
FROM arrivals WHERE front >= window_end_ms + 10000"""

LATENESS_TRADEOFF = f"""WITH {EVENTS}
SELECT allowance_s, count(arrival_seq) AS n_late, coalesce(sum(volume), 0)::BIGINT AS late_volume,
       count(DISTINCT (sensor_id, window_end_ms)) FILTER (arrival_seq IS NOT NULL) AS n_windows,
       100.0::DOUBLE * count(arrival_seq) / (SELECT nullif(count(*), 0) FROM events) AS late_pct
FROM (SELECT unnest([0, 10, 30, 60, 300, 3600, 86400]) AS allowance_s)
LEFT JOIN arrivals ON front - window_end_ms >= allowance_s * 1000
GROUP BY allowance_s"""

PARTITION_HEALTH = """
WITH messages AS (
    SELECT topic_partition, make_timestamp(epoch_us(arrived_at))::DATE AS arrival_day, msg_key,
           epoch_us(arrived_at) - lag(epoch_us(arrived_at)) OVER in_order AS silence_us,
           count(msg_key) OVER (PARTITION BY topic_partition, arrival_day, msg_key) AS n_with_key
    FROM traffic_messages WINDOW in_order AS (PARTITION BY topic_partition ORDER BY arrived_at, arrival_seq))
SELECT topic_partition, arrival_day, count(*) AS n_messages, count(DISTINCT msg_key) AS n_keys,
       first(msg_key ORDER BY n_with_key DESC, msg_key) AS top_key,
       100.0::DOUBLE * nullif(max(n_with_key), 0) / count(*) AS top_key_pct,
       count(*) FILTER (silence_us > 30000000) AS n_idle, max(silence_us) // 1000 AS longest_silence_ms
FROM messages GROUP BY topic_partition, arrival_day"""

SENSOR_OUTAGES = f"""WITH {EVENTS}
SELECT sensor_id, lag(event_ts_ms) OVER (PARTITION BY sensor_id ORDER BY event_ts_ms) AS from_ms,
       event_ts_ms AS to_ms, to_ms - from_ms AS silence_ms
FROM events QUALIFY silence_ms > 1800000"""

REPORTING_DELAYS = f"""WITH {EVENTS}
SELECT sensor_id, make_timestamp(epoch_us(arrived_at))::DATE AS arrival_day,
       count(*) FILTER (delay < -10000) AS n_ahead, count(*) FILTER (delay BETWEEN -10000 AND 10000) AS n_prompt,
       count(*) FILTER (delay BETWEEN 10001 AND 86400000) AS n_delayed, count(*) FILTER (delay > 86400000) AS n_stale,
       min(delay) AS least_delay_ms, max(delay) AS longest_delay_ms
FROM (SELECT *, floor(epoch_us(arrived_at) / 1000)::BIGINT - event_ts_ms AS delay FROM events) GROUP BY ALL"""

DAILY_PEAK_HOUR = f"""WITH {EVENTS},
days AS (
    SELECT *, window_start_ms // 86400000 AS day, sum(vehicle_total) OVER (PARTITION BY sensor_id, day) AS day_total
    FROM totals),
spans AS (
    SELECT sensor_id, day, day_total, window_start_ms - back * 600000 AS start_ms, sum(vehicle_total) AS total
    FROM (SELECT *, unnest(range(6)) AS back FROM days)
    WHERE start_ms - day * 86400000 BETWEEN 0 AND 23 * 3600000 GROUP BY ALL)
SELECT sensor_id, epoch_ms(start_ms)::DATE AS traffic_day, day_total::BIGINT AS day_total,
       epoch_ms(start_ms) AS peak_start, total::BIGINT AS peak_total, 100 * total / nullif(day_total, 0) AS peak_pct
FROM spans QUALIFY row_number() OVER (PARTITION BY sensor_id, day ORDER BY total DESC, start_ms) = 1"""

TURNING_MOVEMENTS = f"""WITH {READINGS}, {EVENTS},
counts AS (
    SELECT intersection_name, direction, movement, volume FROM readings
    UNION ALL SELECT body ->> 'intersection_name', body ->> 'direction', body ->> 'movement', volume FROM events),
lanes AS (
    SELECT {_lane_column_sql("intersection_name")}, {_lane_column_sql("direction")}, {_lane_column_sql("movement")},
           count(*) AS n_counts, sum(volume)::BIGINT AS vehicle_total
    FROM counts GROUP BY ALL)
SELECT *, 100 * vehicle_total / nullif(sum(vehicle_total) OVER (PARTITION BY intersection_name), 0) AS share_pct
FROM lanes"""

WEEK_OVER_WEEK = f"""WITH {READINGS}, {EVENTS},
hours AS (
    SELECT sensor_id, date_trunc('hour', epoch_ms(event_ts_ms)) AS hour_start, sum(volume)::BIGINT AS vehicle_total
    FROM (SELECT sensor_id, event_ts_ms, volume FROM readings
          UNION ALL SELECT sensor_id, event_ts_ms, volume FROM events)
    GROUP BY ALL)
SELECT hours.*, earlier.vehicle_total AS previous_total,
       CASE WHEN previous_total > 0 THEN 100 * (hours.vehicle_total - previous_total) / previous_total END AS change_pct
FROM hours LEFT JOIN hours earlier
  ON earlier.sensor_id = hours.sensor_id AND earlier.hour_start = hours.hour_start - INTERVAL 168 HOUR"""

AVERAGE_DAILY_REPORT = f"""WITH {READINGS}, {EVENTS},
quarters AS (
    SELECT sensor_id, time_bucket(INTERVAL 15 MINUTE, epoch_ms(event_ts_ms)) AS start, sum(volume) AS total,
           if(isodow(start) <= 5, 'weekday', 'weekend') AS day_type
    FROM (SELECT sensor_id, event_ts_ms, volume FROM readings
          UNION ALL SELECT sensor_id, event_ts_ms, volume FROM events)
    GROUP BY sensor_id, start)
SELECT sensor_id, day_type, count(DISTINCT start::DATE) AS n_days, count(DISTINCT start::TIME)::INTEGER AS n_slots,
       96 * sum(share) / n_slots AS daily_volume
FROM (SELECT *, total / count(*) OVER (PARTITION BY sensor_id, day_type, start::TIME) AS share FROM quarters)
GROUP BY sensor_id, day_type"""

VOLUME_ANOMALIES = f"""WITH {EVENTS},
compared AS (
    SELECT *, count(*) OVER peers AS n, sum(vehicle_total) OVER peers AS total,
           sum(vehicle_total::HUGEINT * vehicle_total) OVER peers AS squares,
           avg(vehicle_total) OVER peers AS usual_mean, stddev_samp(vehicle_total) OVER peers AS usual_sd
    FROM totals WINDOW peers AS (PARTITION BY sensor_id, window_start_ms // 3600000 % 24))
SELECT sensor_id, window_start_ms, vehicle_total, usual_mean, usual_sd FROM compared
WHERE (n * vehicle_total - total) * (n * vehicle_total - total) * (n - 1) > 4 * n * (n * squares - total * total)"""

PARTITION_AWARE_TOTALS_STREAM = f"""WITH {EVENTS},
progress AS (
    SELECT topic_partition AS watched, arrival_seq, arrived_at AS last_heard,
           max(event_ts_ms) OVER (PARTITION BY topic_partition ORDER BY arrival_seq) AS reached
    FROM events),
looks AS (SELECT arrival_seq, arrived_at, unnest((SELECT list(DISTINCT watched) FROM progress)) AS watched FROM events),
proposals AS (
    SELECT looks.arrival_seq, min(reached) - 10000 AS proposal
    FROM looks ASOF JOIN progress USING (watched, arrival_seq)
    WHERE epoch_us(arrived_at) - epoch_us(last_heard) <= 30000000 GROUP BY ALL),
marks AS (
    SELECT *, max(proposal) OVER (ORDER BY arrival_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
    FROM proposals)
SELECT sensor_id, window_start_ms, window_end_ms, count(*) AS n_events, sum(volume)::BIGINT AS vehicle_total
FROM events JOIN marks USING (arrival_seq)
WHERE (mark IS NULL OR window_end_ms > mark) AND window_end_ms <= (SELECT max(proposal) FROM proposals)
GROUP BY ALL"""

CORRECTED_TOTALS_STREAM = f"WITH {EVENTS} SELECT * FROM totals"

SLIDING_TOTALS_STREAM = f"""WITH {EVENTS}
SELECT sensor_id, start_ms AS window_start_ms, start_ms + 3600000 AS window_end_ms,
       count(*) AS n_events, sum(volume)::BIGINT AS vehicle_total
FROM (SELECT sensor_id, volume, window_start_ms - 600000 * unnest(range(6)) AS start_ms FROM events) GROUP BY ALL"""

DEDUP_STREAM = f"""WITH {EVENTS}
SELECT arrival_seq, sensor_id, event_ts_ms, volume FROM events
QUALIFY arrival_seq = min(arrival_seq) OVER (PARTITION BY msg_value)"""

SENSOR_SESSIONS_STREAM = f"""WITH {EVENTS},
gaps AS (
    SELECT sensor_id, event_ts_ms, volume,
           event_ts_ms - lag(event_ts_ms) OVER (PARTITION BY sensor_id ORDER BY event_ts_ms) AS gap
    FROM events),
numbered AS (
    SELECT *, count(*) FILTER (gap > 1800000) OVER (PARTITION BY sensor_id ORDER BY event_ts_ms) AS session FROM gaps)
SELECT sensor_id, min(event_ts_ms) AS first_ms, max(event_ts_ms) AS last_ms,
       count(*) AS n_events, sum(volume)::BIGINT AS vehicle_total
FROM numbered GROUP BY sensor_id, session"""
