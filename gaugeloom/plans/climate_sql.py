"""DuckDB SQL versions of the climate queries, run against views named after the source tables."""

from gaugeloom.operators.climate.series import MONTH_COLUMNS, MONTHS
from gaugeloom.plans.sql_terms import LINE_CONTENT_SQL, split_csv_sql, number, trim_sql

_SERIES = "community, scenario, resolution, daterange, field"
_HOUR_END = "date_trunc('hour', point_time) + INTERVAL 1 HOUR"
_MONTHS = str(list(MONTHS))
_KIND = f"lower({trim_sql('data_type')})"


def _midpoint_year(span: str) -> str:
    tokens = f"list_transform(regexp_split_to_array({span}, '[-_]'), lambda piece: {trim_sql('piece')})"
    years = f"list_filter({tokens}, lambda piece: regexp_full_match(piece, '[0-9]+'))::DOUBLE[]"
    midpoint = f"floor((list_min({years}) + list_max({years})) / 2)"
    return f"(CASE WHEN {midpoint} BETWEEN 1 AND 9999 THEN {midpoint} END)::INTEGER"


def _field_prefix(data_type: str) -> str:
    return f"coalesce(nullif(replace(lower({trim_sql(data_type)}), ' ', '_'), ''), 'value')"


def _outliers_sql(table: str, partition_by: str, mean: str, sd: str) -> str:
    return f"""
SELECT {_SERIES}, point_time, point_value,
       avg(point_value) OVER peers AS {mean}, stddev_samp(point_value) OVER peers AS {sd}
FROM {table}
WINDOW peers AS (PARTITION BY {partition_by})
QUALIFY abs(point_value - {mean}) - 2 * {sd} > 1e-9"""


WITH_POINTS = f"""
WITH valid AS (
    SELECT * REPLACE (make_timestamp(epoch_us(point_time)) AS point_time,
                      make_timestamp(epoch_us(written_at)) AS written_at)
    FROM climate_points WHERE isfinite(point_value)),
writes AS (SELECT * FROM valid WHERE measurement = 'climate'),
points AS (SELECT * FROM writes QUALIFY write_seq = max(write_seq) OVER (PARTITION BY {_SERIES}, point_time)),
recorded AS (SELECT * FROM points WHERE point_time >= '1900-01-01' AND point_time < '2100-01-01'),
observed AS (SELECT * FROM recorded WHERE point_time < '2025-03-01'),
hourly AS (SELECT {_SERIES}, {_HOUR_END} AS window_end, avg(point_value) AS mean_value FROM observed GROUP BY ALL),
monthly AS (
    SELECT {_SERIES}, year(point_time) AS year, month(point_time) AS month, avg(point_value) AS value
    FROM observed GROUP BY ALL),
on_time AS (
    SELECT * FROM writes WHERE written_at < {_HOUR_END} AND point_time < '2025-03-01'
    QUALIFY write_seq = max(write_seq) OVER (PARTITION BY {_SERIES}, point_time)),
downsampled AS (
    SELECT {_SERIES}, 'hourly_mean' AS rollup_tag, window_end AS point_time, mean_value AS point_value FROM hourly
    UNION ALL
    SELECT {_SERIES}, NULL, date_trunc('month', point_time) + INTERVAL 1 MONTH, avg(point_value)
    FROM recorded GROUP BY ALL)"""

WITH_EXPORTS = rf"""
WITH lines AS (
    SELECT file_name, line_no, site, {LINE_CONTENT_SQL} AS text, regexp_matches(text, '^[ \t]*(#|$)') AS is_skipped
    FROM climate_lines),
content AS (
    SELECT file_name, line_no, site, {split_csv_sql("text")} AS cells,
           line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header
    FROM lines WHERE NOT is_skipped),
header AS (
    SELECT file_name, lower({trim_sql("cell")}) AS name, max(position) AS position
    FROM (SELECT file_name, unnest(cells) AS cell, generate_subscripts(cells, 1) AS position
          FROM content WHERE is_header)
    GROUP BY ALL),
files AS (
    SELECT file_name, map(list(name), list(position)) AS positions, list(name) AS names,
           bool_or(regexp_full_match(name, '({"|".join(MONTHS)})(min|mean|max)?')) AS is_wide,
           CASE WHEN NOT is_wide
                THEN arg_min(name, list_position(['date', 'time', 'timestamp', 'datetime'], name)) END AS date_column
    FROM header GROUP BY file_name),
described AS (
    SELECT *, {trim_sql("cells[positions[date_column]]")} AS date_text,
           coalesce(nullif(cells[positions['daterange']], ''), cells[positions['decade']]) AS span
    FROM content JOIN files USING (file_name) WHERE NOT is_header),
data_rows AS (
    SELECT *, CASE WHEN is_wide THEN make_timestamp({_midpoint_year("span")}, 1, 1, 0, 0, 0)
                   WHEN regexp_full_match(date_text, '\d{{4}}(-\d\d?){{0,2}}|\d\d?/\d\d?/\d{{4}}')
                        AND date_text NOT LIKE '%0000%'
                   THEN try_strptime(date_text, ['%Y-%m-%d', '%Y-%m', '%m/%d/%Y', '%Y']) END AS row_time
    FROM described),
numbers AS (
    SELECT *, {number("cells[position]")} AS point_value
    FROM data_rows JOIN header USING (file_name)
    WHERE row_time IS NOT NULL AND point_value IS NOT NULL AND CASE
        WHEN NOT is_wide THEN name <> date_column
        WHEN name IN {_MONTHS} THEN NOT list_has_any(names, [name || 'min', name || 'mean', name || 'max'])
        ELSE name IN {list(MONTH_COLUMNS)} END),
written AS (
    SELECT file_name, line_no, point_value,
           coalesce(nullif(cells[positions['community']], ''), 'Fairbanks') AS community,
           coalesce(nullif(cells[positions['scenario']], ''), 'historical') AS scenario,
           coalesce(nullif(cells[positions['resolution']], ''), 'n/a') AS resolution,
           coalesce(nullif(cells[positions['daterange']], ''), 'n/a') AS daterange,
           concat_ws('_', {_field_prefix("cells[positions['type']]")}, nullif(name[4:], '')) AS field,
           row_time + to_months(list_position({_MONTHS}, name[:3]) - 1) AS point_time
    FROM numbers WHERE is_wide
    UNION ALL
    SELECT file_name, line_no, point_value, site, NULL, NULL, NULL, name, row_time FROM numbers WHERE NOT is_wide),
loaded AS (
    SELECT 'climate' AS measurement, {_SERIES}, point_time, point_value FROM written
    QUALIFY row_number() OVER (PARTITION BY {_SERIES}, point_time ORDER BY file_name DESC, line_no DESC) = 1)"""

WITH_WIDE = f"""
WITH wide AS (
    SELECT *, {_KIND} AS kind, {_midpoint_year("daterange")} AS mid_year,
           row_id = max(row_id) OVER (PARTITION BY community, {_KIND}, scenario, resolution, daterange) AS is_standing
    FROM climate_wide),
month_cells AS (
    SELECT *, list_position({_MONTHS}, name[:3]) AS month_no, name[4:] AS statistic, {number("cell")} AS value
    FROM wide UNPIVOT INCLUDE NULLS (cell FOR name IN ({", ".join(MONTH_COLUMNS)}))),
projected AS (
    SELECT * FROM month_cells WHERE is_standing AND mid_year IS NOT NULL AND statistic = 'mean' AND value IS NOT NULL),
historical AS (SELECT * FROM month_cells WHERE daterange = 'Historical' AND statistic = 'mean')"""

CSV_INGEST = f"{WITH_EXPORTS} SELECT * FROM loaded"

CSV_TO_ANOMALIES = f"""{WITH_EXPORTS},
studied AS (SELECT * FROM loaded WHERE point_time >= '1900-01-01' AND point_time < '2100-01-01')
{_outliers_sql("studied", "field", "field_mean", "field_sd")}"""

FILE_AUDIT = f"""{WITH_EXPORTS},
delivered AS (SELECT file_name, line_no, count(*) AS n FROM numbers GROUP BY ALL),
per_row AS (
    SELECT file_name, count(*) AS n_rows,
           count(*) FILTER (row_time IS NULL AND (is_wide OR date_column IS NOT NULL)) AS n_no_time,
           count(*) FILTER (row_time IS NOT NULL AND n IS NULL) AS n_no_value, sum(n)::BIGINT AS n_values
    FROM data_rows LEFT JOIN delivered USING (file_name, line_no) GROUP BY file_name)
SELECT file_name, CASE WHEN is_wide THEN 'wide' WHEN date_column IS NOT NULL THEN 'long' ELSE 'none' END AS layout,
       date_column, n_skipped, coalesce(n_rows, 0) AS n_rows, coalesce(n_no_time, 0) AS n_no_time,
       coalesce(n_no_value, 0) AS n_no_value, coalesce(n_values, 0) AS n_values
FROM (SELECT file_name, count(*) FILTER (is_skipped) AS n_skipped FROM lines GROUP BY file_name)
LEFT JOIN files USING (file_name) LEFT JOIN per_row USING (file_name)"""

WIDE_UNPIVOT = f"""{WITH_WIDE}
SELECT row_id, coalesce(nullif(community, ''), 'Fairbanks') AS community,
       coalesce(nullif(scenario, ''), 'historical') AS scenario, coalesce(nullif(resolution, ''), 'n/a') AS resolution,
       daterange, {_field_prefix("data_type")} || '_' || statistic AS field,
       make_timestamp(mid_year, month_no, 1, 0, 0, 0) AS point_time, value AS point_value
FROM month_cells WHERE mid_year IS NOT NULL AND value IS NOT NULL"""

WIDE_VALIDATION = f"""{WITH_WIDE}
SELECT row_id, 'no_year' AS rule_name FROM wide WHERE mid_year IS NULL
UNION SELECT row_id, 'no_values' FROM month_cells GROUP BY row_id HAVING count(value) = 0
UNION SELECT row_id, 'bad_number' FROM month_cells WHERE {trim_sql("cell")} <> '' AND value IS NULL
UNION SELECT row_id, 'disorder' FROM month_cells low JOIN month_cells high USING (row_id, month_no)
      WHERE low.statistic || '<' || high.statistic IN ('min<mean', 'min<max', 'mean<max') AND low.value > high.value
UNION SELECT row_id, 'bad_position' FROM wide
      WHERE NOT coalesce(abs({number("latitude")}) <= 90 AND abs({number("longitude")}) <= 180, false)
UNION SELECT row_id, 'superseded' FROM wide WHERE NOT is_standing"""

SCENARIO_CHANGE = f"""{WITH_WIDE},
baseline AS (SELECT * FROM historical QUALIFY row_id = max(row_id) OVER (PARTITION BY community, kind, resolution))
SELECT p.row_id, month_no, community, kind, p.scenario, p.mid_year,
       b.value AS baseline_value, p.value AS projected_value, p.value - b.value AS change_value
FROM projected p JOIN baseline b USING (community, kind, resolution, month_no) WHERE b.value IS NOT NULL"""

REGION_SUMMARY = f"""{WITH_WIDE}
SELECT ['region', 'country', NULL, 'all'][grouping(country, region_name) + 1] AS area_level,
       country, region_name, kind, scenario, mid_year, count(DISTINCT community) AS n_communities,
       count(*) AS n_values, avg(value) AS mean_value, min(value) AS min_value, max(value) AS max_value
FROM projected GROUP BY kind, scenario, mid_year, ROLLUP (country, region_name)"""

OBSERVED_DEPARTURES = f"""{WITH_POINTS},
normals AS ({WITH_WIDE}
    SELECT community AS place, kind, month_no, value FROM historical
    QUALIFY row_id = max(row_id) OVER (PARTITION BY community, kind))
SELECT {_SERIES}, point_time, point_value, value AS normal_value, point_value - value AS departure
FROM observed LEFT JOIN normals ON place = community AND kind || '_mean' = field AND month_no = month(point_time)
WHERE field IN ('temperature_mean', 'precipitation_mean')"""

POINTS_UPSERT = f"""{WITH_POINTS}
SELECT measurement, {_SERIES}, point_time, arg_max(point_value, write_seq) AS point_value, max(write_seq) AS write_seq
FROM valid GROUP BY ALL"""

WRITE_AUDIT = f"""
WITH writes AS (
    SELECT *, CASE WHEN isfinite(point_value) THEN point_value END AS value,
           max(value) OVER point - min(value) OVER point AS spread
    FROM climate_points WINDOW point AS (PARTITION BY measurement, {_SERIES}, point_time))
SELECT measurement, {_SERIES}, count(*) AS n_writes, count(*) - count(value) AS n_refused,
       count(DISTINCT point_time) FILTER (value IS NOT NULL) AS n_points,
       count(DISTINCT (point_time, value)) FILTER (value IS NOT NULL) - n_points AS n_revisions,
       count(value) - n_points - n_revisions AS n_resends, max(spread) AS largest_revision
FROM writes GROUP BY measurement, {_SERIES}"""

HOURLY_MEAN = f"{WITH_POINTS} SELECT * FROM hourly"

TRAILING_12_MONTH_MEAN = f"""{WITH_POINTS}
SELECT {_SERIES}, date_trunc('month', point_time) + to_months(ahead::INTEGER) AS window_end,
       count(*) AS n_points, avg(point_value) AS mean_value
FROM (SELECT *, unnest(range(1, 13)) AS ahead FROM observed) GROUP BY ALL"""

HOURLY_GAP_FILL = f"""{WITH_POINTS},
gaps AS (
    SELECT *, lead(mean_value) OVER in_order AS next_value,
           date_diff('hour', window_end, lead(window_end) OVER in_order) AS hours
    FROM hourly WINDOW in_order AS (PARTITION BY {_SERIES} ORDER BY window_end))
SELECT *, false AS is_filled FROM hourly
UNION ALL
SELECT {_SERIES}, window_end + to_hours(step), mean_value + (next_value - mean_value) * step / hours, true
FROM (SELECT *, unnest(range(1, hours)) AS step FROM gaps WHERE hours <= 25)"""

SERIES_STATISTICS = f"""{WITH_POINTS}
SELECT {_SERIES}, count(*) AS n_points, min(point_time) AS first_time, max(point_time) AS last_time,
       avg(point_value) AS mean_value, stddev_samp(point_value) AS sd_value,
       min(point_value) AS min_value, max(point_value) AS max_value
FROM observed GROUP BY ALL"""

TWO_SIGMA_ANOMALIES = WITH_POINTS + _outliers_sql(
    "observed", "field", "field_mean", "field_sd"
)

SEASONAL_ANOMALIES = f"""{WITH_POINTS}
SELECT *, (point_value - season_mean) / season_sd AS z_score
FROM ({_outliers_sql("observed", _SERIES + ", month(point_time)", "season_mean", "season_sd")})"""

ANOMALY_EPISODES = f"""{WITH_POINTS},
far AS (
    SELECT *, row_number() OVER (series ORDER BY point_time) AS position,
           point_value - avg(point_value) OVER series AS excess, if(excess > 0, 'high', 'low') AS side
    FROM observed WINDOW series AS (PARTITION BY {_SERIES})
    QUALIFY abs(excess) - 2 * stddev_samp(point_value) OVER series > 1e-9),
runs AS (SELECT *, position - row_number() OVER (PARTITION BY {_SERIES}, side ORDER BY position) AS run FROM far)
SELECT {_SERIES}, min(point_time) AS start_time, max(point_time) AS end_time, side, count(*) AS n_points,
       arg_max(point_value, abs(excess)) AS peak_value
FROM runs GROUP BY {_SERIES}, side, run"""

TREND_FIT = f"""{WITH_POINTS},
years AS (SELECT {_SERIES}, year, avg(value) AS value FROM monthly GROUP BY ALL HAVING count(*) = 12)
SELECT {_SERIES}, count(*) AS n_years, 10 * regr_slope(value, year) AS slope_per_decade,
       regr_intercept(value, year - 2000) AS level_2000,
       CASE WHEN max(value) - min(value) > 1e-9 THEN corr(value, year) ** 2 END AS r_squared
FROM years GROUP BY {_SERIES} HAVING count(*) >= 3"""

HOURLY_DOWNSAMPLE_TASK = f"""{WITH_POINTS}
SELECT {_SERIES}, {_HOUR_END} AS point_time, avg(point_value) AS point_value, 'hourly_mean' AS rollup_tag
FROM on_time GROUP BY ALL"""

MONTHLY_BACKFILL = f"""{WITH_POINTS}
SELECT {_SERIES}, point_time, point_value, rollup_tag FROM downsampled WHERE rollup_tag IS NULL"""

DOWNSAMPLED_RETENTION = (
    f"{WITH_POINTS} SELECT * FROM downsampled WHERE point_time >= '2025-01-30'"
)

DOWNSAMPLED_CHECK = f"""{WITH_POINTS}
SELECT *, row_number() OVER (PARTITION BY {_SERIES}, rollup_tag ORDER BY point_time)::INTEGER AS row_no
FROM downsampled WHERE point_time < '2100-01-01' QUALIFY row_no <= 10"""

ROLLUP_REPAIR = f"""{WITH_POINTS}
SELECT {_SERIES}, {_HOUR_END} AS window_end, count(*) FILTER (written_at >= {_HOUR_END}) AS n_late,
       avg(point_value) FILTER (is_stale) AS stale_mean, avg(point_value) FILTER (NOT is_stale) AS repaired_mean
FROM (SELECT *, false AS is_stale FROM observed UNION ALL SELECT *, true FROM on_time)
GROUP BY ALL HAVING n_late > 0"""

ROLLUP_TIERS = f"""{WITH_POINTS}
SELECT {_SERIES}, tier, date_trunc(tier, point_time) + ('1 ' || tier)::INTERVAL AS window_end, count(*) AS n_points,
       avg(point_value) AS mean_value, min(point_value) AS min_value, max(point_value) AS max_value,
       arg_min(point_value, point_time) AS opening_value, arg_max(point_value, point_time) AS closing_value
FROM (SELECT *, unnest(['day', 'month', 'year']) AS tier FROM recorded) GROUP BY ALL"""

_DECADE_CELLS = ", ".join(
    f"{agg_func}(value) FILTER (month = {month_no}) AS {month}{agg_func}"
    for month_no, month in enumerate(MONTHS, start=1)
    for agg_func in ("min", "mean", "max")
)

DECADE_EXPORT = f"""{WITH_POINTS}
SELECT {_SERIES}, concat(year // 10, '0-', year // 10, '9') AS decade, {_DECADE_CELLS} FROM monthly GROUP BY ALL"""

ROLLUP_STREAM = f"""{WITH_POINTS}
SELECT {_SERIES}, {_HOUR_END} AS point_time, avg(point_value) AS point_value, count(*) AS n_points,
       'hourly_mean' AS rollup_tag
FROM points GROUP BY ALL"""

ANOMALY_ALERT_STREAM = f"""{WITH_POINTS}
SELECT write_seq, {_SERIES}, point_time, point_value, count(*) OVER history AS n_history,
       avg(point_value) OVER history AS history_mean, stddev_samp(point_value) OVER history AS history_sd
FROM writes
WINDOW history AS (PARTITION BY {_SERIES} ORDER BY write_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY n_history >= 30 AND abs(point_value - history_mean) - 2 * history_sd > 1e-9"""

LATEST_VALUE_STREAM = f"""{WITH_POINTS}
SELECT {_SERIES}, point_time, point_value, write_seq, written_at FROM points
QUALIFY point_time = max(point_time) OVER (PARTITION BY {_SERIES})"""
