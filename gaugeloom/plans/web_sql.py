"""DuckDB SQL versions of the web-graph queries, run against views with the same names as the tables."""

from gaugeloom.plans.sql_terms import (
    LINE_CONTENT_SQL,
    parse_integer_sql,
    split_tokens_sql,
)

WITH_LINKS = f"""
WITH lines AS (SELECT file_name, line_no, {LINE_CONTENT_SQL} AS text, {split_tokens_sql("text")} AS tokens FROM web_lines),
links AS (
    SELECT file_name, line_no, {parse_integer_sql("tokens[1]")} AS src, {parse_integer_sql("tokens[2]")} AS dst
    FROM lines WHERE starts_with(text, tokens[1]) AND src IS NOT NULL AND dst IS NOT NULL),
degrees AS (SELECT dst, count(*) AS in_degree, (sum(count(*)) OVER ())::BIGINT AS n_links FROM links GROUP BY dst),
ranked AS (SELECT *, row_number() OVER (ORDER BY in_degree DESC, dst) AS rank FROM degrees),
distribution AS (SELECT in_degree, count(*) AS num_nodes FROM degrees GROUP BY in_degree),
pages AS (SELECT src AS page FROM links UNION SELECT dst FROM links)"""

IN_DEGREE_JOB = f"""{WITH_LINKS}
SELECT dst, in_degree, rank::INTEGER AS rank, n_links, 100 * sum(in_degree) OVER () / n_links AS hub_share_pct
FROM ranked WHERE rank <= 50"""

IN_DEGREE_DISTRIBUTION = f"{WITH_LINKS} SELECT * FROM distribution"

IN_DEGREE_RANKING = f"""{WITH_LINKS}
SELECT dst, in_degree, rank, (sum(in_degree) OVER (ORDER BY rank))::BIGINT AS cumulative_links,
       100 * cumulative_links / n_links AS cumulative_pct
FROM ranked"""

HUB_LINKS = f"""{WITH_LINKS}
SELECT file_name, line_no, src, dst, in_degree, rank::INTEGER AS rank FROM links JOIN ranked USING (dst)
WHERE rank <= 50"""

HEAVY_HITTERS_APPROX = f"""{WITH_LINKS}
SELECT dst, in_degree AS est_in_degree, n_links FROM degrees WHERE in_degree * 500 >= n_links"""

IN_DEGREE_STREAM = f"""{WITH_LINKS}
SELECT dst, count(*) AS in_degree, count(DISTINCT file_name) AS n_files FROM links GROUP BY dst"""

NODE_DEGREES = f"""{WITH_LINKS},
mutual AS (SELECT src, dst FROM links WHERE src <> dst INTERSECT SELECT dst, src FROM links)
SELECT page,
       (SELECT count(*) FROM links WHERE dst = page) AS in_degree,
       (SELECT count(*) FROM links WHERE src = page) AS out_degree,
       (SELECT count(DISTINCT src) FROM links WHERE dst = page) AS distinct_in,
       (SELECT count(DISTINCT dst) FROM links WHERE src = page) AS distinct_out,
       (SELECT count(*) FROM mutual WHERE src = page) AS n_mutual
FROM pages"""

TRIANGLE_COUNTS = f"""{WITH_LINKS},
sides AS (SELECT DISTINCT least(src, dst) AS low, greatest(src, dst) AS high FROM links WHERE src <> dst),
ends AS (SELECT unnest([low, high]) AS node FROM sides),
corners AS (
    SELECT unnest([a.low, a.high, b.high]) AS node
    FROM sides a JOIN sides b ON b.low = a.high JOIN sides c ON c.low = a.low AND c.high = b.high)
SELECT *, 2 * n_triangles / nullif(n_neighbours * (n_neighbours - 1), 0) AS clustering
FROM (SELECT page, (SELECT count(*) FROM ends WHERE node = page) AS n_neighbours,
             (SELECT count(*) FROM corners WHERE node = page) AS n_triangles
      FROM pages)"""

POWER_LAW_FIT = f"""{WITH_LINKS},
tails AS (
    SELECT start.in_degree AS d_min, sum(tail.num_nodes)::BIGINT AS n_tail,
           1 + sum(tail.num_nodes) / sum(tail.num_nodes * ln(tail.in_degree / (start.in_degree - 0.5))) AS alpha
    FROM distribution start JOIN distribution tail ON tail.in_degree >= start.in_degree GROUP BY start.in_degree),
fits AS (
    SELECT t.d_min, t.n_tail, t.alpha,
           max(abs(d.n_tail / t.n_tail - ((d.d_min - 0.5) / (t.d_min - 0.5)) ** (1 - t.alpha))) AS ks_distance
    FROM tails t JOIN tails d ON d.d_min >= t.d_min WHERE t.n_tail >= 50 GROUP BY ALL)
SELECT *, row_number() OVER (ORDER BY ks_distance, d_min) = 1 AS is_best FROM fits"""

EDGE_LIST_AUDIT = f"""
WITH lines AS (
    SELECT source, file_name, {LINE_CONTENT_SQL} AS text, {split_tokens_sql("text")} AS tokens
    FROM (SELECT 'web' AS source, * FROM web_lines UNION ALL SELECT 'citation', * FROM citation_lines)),
classes AS (
    SELECT *, {parse_integer_sql("tokens[1]")} IS NOT NULL AND {parse_integer_sql("tokens[2]")} IS NOT NULL AS has_ids,
           CASE WHEN text LIKE '#%' THEN 'comment' WHEN len(tokens) = 0 THEN 'blank' WHEN len(tokens) = 1 THEN 'one'
                WHEN NOT has_ids THEN 'words' WHEN len(tokens) > 2 THEN 'extra' ELSE 'clean' END AS class
    FROM lines)
SELECT source, file_name, count(*) AS n_lines,
       count(*) FILTER (class = 'comment') AS n_comment, count(*) FILTER (class = 'blank') AS n_blank,
       count(*) FILTER (class = 'one') AS n_one_token, count(*) FILTER (class = 'words') AS n_not_integer,
       count(*) FILTER (class = 'extra') AS n_extra_tokens, count(*) FILTER (class = 'clean') AS n_clean,
       count(*) FILTER (has_ids AND text[1] NOT IN (' ', chr(9))) AS n_lenient,
       count(*) FILTER (class <> 'comment' AND len(tokens) = 2) AS n_strict
FROM classes GROUP BY ALL"""
