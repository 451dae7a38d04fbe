"""DuckDB SQL versions of the patent queries, run against views named after the source tables."""

from gaugeloom.plans.sql_terms import (
    LINE_CONTENT_SQL,
    parse_integer_sql,
    split_tokens_sql,
)

WITH_GRAPH = """
WITH RECURSIVE edges AS (
    SELECT citing, cited, min(load_no) AS load_no FROM citations
    WHERE citing IS NOT NULL AND cited IS NOT NULL GROUP BY ALL),
patents AS (
    SELECT patent, min(load_no) AS load_no FROM (SELECT unnest([citing, cited]) AS patent, load_no FROM edges)
    GROUP BY patent),
others AS (SELECT citing, cited FROM edges WHERE citing <> cited),
ranked AS (
    SELECT cited AS patent, count(*) AS in_degree, row_number() OVER (ORDER BY count(*) DESC, cited)::INTEGER AS rank
    FROM edges GROUP BY cited)"""

WITH_PAIRS = f"""
WITH lines AS (SELECT file_name, line_no, {LINE_CONTENT_SQL} AS text, {split_tokens_sql("text")} AS tokens FROM citation_lines),
pairs AS (
    SELECT row_number() OVER (ORDER BY file_name, line_no) AS edge_no, tokens[1] AS citing, tokens[2] AS cited
    FROM lines WHERE text NOT LIKE '#%' AND len(tokens) = 2)"""

DUMP_EDGES = f"""{WITH_PAIRS}
SELECT DISTINCT {parse_integer_sql("citing")} AS src, {parse_integer_sql("cited")} AS dst FROM pairs
WHERE src IS NOT NULL AND dst IS NOT NULL"""

NUMBERED_IDS = f"""{WITH_PAIRS} SELECT {parse_integer_sql("citing")}, {parse_integer_sql("cited")} FROM pairs ORDER BY edge_no"""

SUBSET_EXTRACT = f"""{WITH_PAIRS},
subset AS (SELECT * FROM pairs WHERE edge_no <= 5000)
SELECT *, (SELECT count(*) FROM (SELECT citing FROM subset UNION SELECT cited FROM subset)) AS n_patents,
       count(*) OVER () < 5000 AS is_short
FROM subset"""

GRAPH_IMPORT = f"""{WITH_GRAPH}
SELECT citing, cited, (SELECT count(*) FROM patents) AS n_patents, count(*) OVER () AS n_citations FROM edges"""

INCREMENTAL_MERGE = f"""{WITH_GRAPH},
loads AS (
    SELECT load_no, count(*) AS n_rows, count(*) FILTER (citing IS NULL OR cited IS NULL) AS n_rejected
    FROM citations GROUP BY load_no)
SELECT *, (SELECT count(*) FROM edges WHERE edges.load_no = loads.load_no) AS new_citations,
       (SELECT count(*) FROM patents WHERE patents.load_no = loads.load_no) AS new_patents,
       (SELECT count(*) FROM edges WHERE edges.load_no <= loads.load_no) AS total_citations,
       (SELECT count(*) FROM patents WHERE patents.load_no <= loads.load_no) AS total_patents
FROM loads"""

DUPLICATE_CITATIONS = """
SELECT citing, cited, count(*) AS n_rows, count(DISTINCT load_no) AS n_loads,
       min(load_no) AS first_load, max(load_no) AS last_load
FROM citations WHERE citing IS NOT NULL AND cited IS NOT NULL GROUP BY ALL HAVING count(*) > 1"""

TOP_CITED = f"{WITH_GRAPH} SELECT * FROM ranked WHERE rank <= 10"

NEIGHBOURS = f"""{WITH_GRAPH}
SELECT patent,
       coalesce((SELECT list(cited ORDER BY cited) FROM edges WHERE citing = patent), []) AS references_out,
       coalesce((SELECT list(citing ORDER BY citing) FROM edges WHERE cited = patent), []) AS cited_by
FROM patents WHERE patent IN (SELECT patent_id FROM patent_targets)"""

NEIGHBOUR_ROWS = f"""{WITH_GRAPH}
SELECT * FROM (SELECT citing AS patent, 'references_out' AS direction, cited AS neighbour FROM edges
               UNION ALL SELECT cited, 'cited_by', citing FROM edges)
WHERE patent IN (SELECT patent_id FROM patent_targets)"""

DISRUPTION = f"""{WITH_GRAPH},
continuing AS (
    SELECT DISTINCT a.citing, a.cited FROM others a JOIN others b ON b.citing = a.cited
    JOIN others c ON c.citing = a.citing AND c.cited = b.cited)
SELECT patent, (SELECT count(*) FROM others WHERE citing = patent) AS n_references, n_citers,
       (SELECT count(*) FROM continuing WHERE cited = patent) AS n_continuing,
       (SELECT (n_citers - 2 * count(*)) / n_citers FROM continuing WHERE cited = patent)
           * CASE WHEN patent IN (SELECT citing FROM others) THEN 1 END AS disruption
FROM (SELECT cited AS patent, count(*) AS n_citers FROM others GROUP BY cited)"""

SECOND_GENERATION = f"""{WITH_GRAPH},
indirect AS (
    SELECT a.citing, b.cited FROM others a JOIN others b ON b.citing = a.cited WHERE a.citing <> b.cited
    EXCEPT SELECT * FROM others)
SELECT patent,
       (SELECT count(*) FROM others WHERE citing = patent) AS references_1,
       (SELECT count(*) FROM indirect WHERE citing = patent) AS references_2,
       (SELECT count(*) FROM others WHERE cited = patent) AS citers_1,
       (SELECT count(*) FROM indirect WHERE cited = patent) AS citers_2
FROM patents"""

HUB_DISTANCES = f"""{WITH_GRAPH},
arcs AS (SELECT citing AS here, cited AS there FROM others UNION SELECT cited, citing FROM others),
walks AS (
    SELECT patent AS hub, patent, 0 AS hops FROM ranked WHERE rank <= 5
    UNION SELECT hub, there, hops + 1 FROM walks JOIN arcs ON here = patent WHERE hops < 15)
SELECT patent, first(hub ORDER BY hops, hub) AS nearest_hub, min(hops) AS hops
FROM patents LEFT JOIN walks USING (patent) GROUP BY patent"""

INFLUENCE_GENERATIONS = f"""{WITH_GRAPH},
reached(hub, patent, generation) USING KEY (hub, patent) AS (
    SELECT patent, patent, 0 FROM ranked WHERE rank <= 10
    UNION ALL
    SELECT DISTINCT hub, citing, generation + 1 FROM reached latest JOIN edges ON cited = patent
    WHERE NOT EXISTS (SELECT 1 FROM recurring.reached seen WHERE seen.hub = latest.hub AND seen.patent = citing))
SELECT hub, generation, count(*) AS n_patents,
       (sum(count(*)) OVER (PARTITION BY hub ORDER BY generation))::BIGINT AS cumulative_patents
FROM reached WHERE generation > 0 GROUP BY hub, generation"""

CO_CITATION = f"""{WITH_GRAPH},
counted AS (SELECT *, count(*) OVER (PARTITION BY cited) AS n_citers FROM others)
SELECT a.cited AS patent_a, b.cited AS patent_b, count(*) AS n_shared,
       count(*) / sqrt(a.n_citers * b.n_citers) AS strength
FROM counted a JOIN counted b ON a.citing = b.citing AND a.cited < b.cited
GROUP BY a.cited, b.cited, a.n_citers, b.n_citers HAVING count(*) >= 2"""

SIMILAR_PATENTS = f"""{WITH_GRAPH},
sized AS (SELECT *, count(*) OVER (PARTITION BY citing) AS size FROM others QUALIFY size >= 5)
SELECT a.citing AS patent_a, b.citing AS patent_b, count(*) AS n_shared,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM sized a JOIN sized b ON a.cited = b.cited AND a.citing < b.citing
GROUP BY a.citing, b.citing, a.size, b.size HAVING 10 * count(*) >= 7 * (a.size + b.size - count(*))"""
