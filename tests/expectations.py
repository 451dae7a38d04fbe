"""Checks that validate each built-in query's result against a directory of input tables.

A query with reference SQL must match its output. The others are compared with a brute-force
implementation, or checked against an error bound or an accuracy threshold on held-out data.
"""

from __future__ import annotations

import inspect
import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import islice, pairwise

import numpy as np
import pytest

from gaugeloom.plans import (
    citations,
    citations_sql,
    climate,
    climate_sql,
    traffic,
    traffic_sql,
    web,
    web_sql,
)
from tests import brute_force
from tests.comparison import (
    assert_matches_sql,
    assert_same_rows,
    connect,
    collect_sorted_rows,
)

REFERENCE_SQL_MODULES = {
    climate: climate_sql,
    traffic: traffic_sql,
    web: web_sql,
    citations: citations_sql,
}
_CHECKS = {}


def assert_expected(query, result, data_dir) -> None:
    if query in _CHECKS:
        with connect(data_dir) as connection:
            _CHECKS[query](result, lambda sql: connection.sql(sql).fetchall())
    else:
        assert_matches_sql(
            result,
            getattr(
                REFERENCE_SQL_MODULES[inspect.getmodule(query)], query.__name__.upper()
            ),
            data_dir,
        )


def register_check(query):
    return lambda check: _CHECKS.setdefault(query, check)


def _fetch_links(fetch):
    return fetch(f"{web_sql.WITH_LINKS} SELECT src, dst FROM links")


def _fetch_citations(fetch, condition="true"):
    return fetch(
        f"{citations_sql.WITH_GRAPH} SELECT citing, cited FROM edges WHERE {condition}"
    )


def _assert_quantiles(result, groups, quantiles):
    groups = {
        (first_key, second_key): values for first_key, second_key, values in groups
    }
    rows = collect_sorted_rows(result)
    assert len(rows) == len(groups)
    for first_key, second_key, n, *estimates in rows:
        values = groups[first_key, second_key]
        assert n == len(values) and estimates == sorted(estimates)
        for quantile, estimate in zip(quantiles, estimates):
            n_below = bisect_left(values, estimate)
            n_at_or_below = bisect_right(values, estimate)
            assert n_below < n_at_or_below
            assert (
                n_below <= (quantile + 0.01) * n
                and n_at_or_below >= (quantile - 0.01) * n
            )


def _assert_cluster_quality(points, labels, k, baseline_labels):
    def compute_squared_distances(assignments):
        centroids = np.array(
            [points[assignments == label].mean(0) for label in np.unique(assignments)]
        )
        distances = ((points[:, None] - centroids) ** 2).sum(2)
        return distances[
            np.arange(len(points)), np.unique(assignments, return_inverse=True)[1]
        ], distances.min(1)

    assigned_distances, nearest_distances = compute_squared_distances(np.array(labels))
    assert set(labels) == set(range(k))
    assert (assigned_distances <= nearest_distances + 1e-9).mean() >= 0.95
    assert (
        assigned_distances.sum()
        <= compute_squared_distances(np.array(baseline_labels))[0].sum() + 1e-9
    )


def assert_shortest_path(adjacency, source, target, hops, path):
    """Assert that ``path`` is a shortest path of 1 to 15 hops, or that it and ``hops`` are null if there is none."""
    distance = brute_force.compute_distances(adjacency, source).get(target, 0)
    if not 1 <= distance <= 15:
        assert (hops, path) == (None, None)
        return
    assert (hops, len(path), path[0], path[-1]) == (
        distance,
        distance + 1,
        source,
        target,
    )
    assert all(dst in adjacency[src] for src, dst in pairwise(path))


@register_check(climate.quantiles_approx)
def _climate_quantiles(result, fetch):
    groups_sql = "SELECT field, month(point_time), list(point_value ORDER BY point_value) FROM observed GROUP BY ALL"
    _assert_quantiles(
        result, fetch(f"{climate_sql.WITH_POINTS} {groups_sql}"), (0.05, 0.5, 0.95)
    )


@register_check(climate.monthly_forecast)
def _monthly_forecast(result, fetch):
    values = {
        tuple(row[:-1]): row[-1]
        for row in fetch(f"{climate_sql.WITH_POINTS} SELECT * FROM monthly")
    }
    n_training = Counter(key[:5] for key in values if key[5] < 2024)
    rows = collect_sorted_rows(result)
    errors = defaultdict(list)
    assert Counter((row[:5], row[5].year, row[5].month) for row in rows) == {
        (series, 2024, month): 1
        for series, n in n_training.items()
        if n >= 36
        for month in range(1, 13)
    }
    for *series, month_start, actual, forecast in rows:
        assert math.isfinite(forecast) and actual == pytest.approx(
            values.get((*series, 2024, month_start.month))
        )
        prior_year_value = values.get((*series, 2023, month_start.month))
        if actual is not None and prior_year_value is not None:
            errors[series[-1]].append(
                (abs(forecast - actual), abs(prior_year_value - actual))
            )
    for pairs in errors.values():
        model_error, baseline_error = np.sum(pairs, axis=0)
        assert (
            len(pairs) < 60
            or model_error <= (1.2 if len(pairs) < 300 else 0.9) * baseline_error
        )


@register_check(climate.zone_clusters)
def _zone_clusters(result, fetch):
    profiles = dict(fetch(f"""{climate_sql.WITH_WIDE}
        SELECT community, list(value ORDER BY kind DESC, month_no)
        FROM (FROM historical WHERE kind IN ('temperature', 'precipitation') AND community IS NOT NULL
              QUALIFY row_id = max(row_id) OVER (PARTITION BY community, kind))
        GROUP BY community HAVING count(value) = 24"""))
    rows = sorted(collect_sorted_rows(result), key=lambda row: (row[1], row[0]))
    assert sorted(row[0] for row in rows) == sorted(profiles)
    assert [row[1] for row in rows] == pytest.approx(
        [np.mean(profiles[row[0]][:12]) for row in rows]
    )
    if len({tuple(profile) for profile in profiles.values()}) >= 50:
        points = np.array([profiles[row[0]] for row in rows])
        features = points[:, points.std(0) > 1e-9]
        temperature_quintiles = np.arange(len(rows)) * 5 // len(rows)
        _assert_cluster_quality(
            features / features.std(0),
            [row[2] for row in rows],
            5,
            temperature_quintiles,
        )


@register_check(climate.analogues_approx)
def _analogues(result, fetch):
    def fetch_profiles(condition, keys):
        rows = fetch(f"""{climate_sql.WITH_WIDE}
            SELECT {keys}, list(value ORDER BY kind DESC, month_no)
            FROM (FROM month_cells WHERE {condition} AND statistic = 'mean' AND community IS NOT NULL
                  AND kind IN ('temperature', 'precipitation')
                  QUALIFY row_id = max(row_id) OVER (PARTITION BY {keys}, kind))
            GROUP BY {keys} HAVING count(value) = 24""")
        return {tuple(row[:-1]): np.array(row[-1]) for row in rows}

    normals = fetch_profiles("daterange = 'Historical'", "community")
    projections = (
        fetch_profiles("mid_year IS NOT NULL", "community, scenario, daterange")
        if normals
        else {}
    )
    points = np.array(list(normals.values()))
    stddevs = points.std(0, ddof=1) if len(points) > 1 else np.zeros(24)
    for *key, analogue, distance, self_distance in collect_sorted_rows(result):
        scaled_diffs = (points - projections.pop(tuple(key))) / np.where(
            stddevs > 1e-9, stddevs, np.inf
        )
        exact_distances = dict(zip(normals, np.linalg.norm(scaled_diffs, axis=1)))
        assert (distance, self_distance) == pytest.approx(
            (exact_distances[analogue,], exact_distances.get((key[0],))), abs=1e-8
        )
        assert distance <= 1.1 * min(exact_distances.values()) + 1e-8 and (
            self_distance is None or distance <= self_distance
        )
    assert not projections


@register_check(traffic.replay_ledger)
def _replay_ledger(result, fetch):
    readings = sorted(fetch(traffic_sql.CSV_PUBLISH), key=lambda row: row[:2])
    partition_by_sensor = {row[4]: row[3] for row in collect_sorted_rows(result)}
    seen, max_event_times, last_seen_seq, watermark, totals, entries = (
        set(),
        {},
        {},
        -math.inf,
        Counter(),
        [],
    )
    for seq, (file_name, line_no, *event) in enumerate(readings, start=1):
        _, sensor, _, time_ms, volume, *_ = event
        partition, start, is_duplicate = (
            partition_by_sensor[sensor],
            time_ms // 600_000 * 600_000,
            tuple(event) in seen,
        )
        entries.append(
            (
                file_name,
                line_no,
                seq,
                partition,
                sensor,
                start,
                is_duplicate,
                start + 600_000 <= watermark,
            )
        )
        if not is_duplicate:
            seen.add(tuple(event))
            totals[sensor, start] += volume * (start + 600_000 > watermark)
            max_event_times[partition], last_seen_seq[partition] = (
                max(time_ms, max_event_times.get(partition, time_ms)),
                seq,
            )
            watermark = max(
                watermark,
                min(
                    max_time
                    for partition_id, max_time in max_event_times.items()
                    if 2 * (seq - last_seen_seq[partition_id]) <= 30
                )
                - 10_000,
            )

    def get_outcome(sensor, start, is_duplicate, is_late):
        if is_duplicate or is_late:
            return None if is_duplicate else "late", None
        return (
            ("counted", totals[sensor, start])
            if start + 600_000 <= watermark
            else ("open", None)
        )

    assert_same_rows(
        result, [(*entry[:-1], *get_outcome(*entry[4:])) for entry in entries]
    )


@register_check(traffic.window_totals_stream)
def _live_totals(result, fetch):
    closed_windows = fetch(
        f"""WITH {traffic_sql.EVENTS}
        SELECT sensor_id, window_start_ms, window_end_ms, bool_and(is_late),
               sum(if(is_late, least(volume, 0), volume)), sum(if(is_late, greatest(volume, 0), volume))
        FROM (SELECT *, coalesce(front >= window_end_ms + 10000, false) AS is_late FROM arrivals)
        WHERE window_end_ms + 10000 <= (SELECT max(event_ts_ms) FROM events) GROUP BY ALL"""
    )
    bounds = {tuple(row[:3]): row[3:] for row in closed_windows}
    for sensor, start, end, total, line in collect_sorted_rows(result):
        _, min_total, max_total = bounds.pop((sensor, start, end))
        assert min_total <= total <= max_total
        assert (
            line == f"sensor={sensor}  window=[{start} .. {end}]  vehicle_total={total}"
        )
    assert all(all_late for all_late, _, _ in bounds.values())


@register_check(traffic.speed_percentiles_approx)
def _speed_percentiles(result, fetch):
    speed_expr = traffic_sql.number("(body ->> 'speed_average')")
    groups = fetch(
        f"""WITH {traffic_sql.EVENTS}
        SELECT sensor_id, event_ts_ms // 3600000 % 24, list(speed ORDER BY speed)
        FROM (SELECT *, {speed_expr} AS speed FROM events) WHERE speed >= 0 GROUP BY ALL"""
    )
    _assert_quantiles(result, groups, (0.5, 0.85))


@register_check(traffic.volume_forecast)
def _volume_forecast(result, fetch):
    held_out = fetch(f"""WITH {traffic_sql.EVENTS}
        SELECT sensor_id, window_start_ms, vehicle_total,
               avg(vehicle_total) FILTER (epoch_ms(window_start_ms) < '2025-02-13') OVER sensor AS mean
        FROM totals WINDOW sensor AS (PARTITION BY sensor_id)
        QUALIFY epoch_ms(window_start_ms) >= '2025-02-13' AND mean IS NOT NULL""")
    rows = collect_sorted_rows(result)
    assert sorted(row[:3] for row in rows) == sorted(row[:3] for row in held_out)
    assert all(0 <= row[3] < math.inf for row in rows)
    model_error, baseline_error = (
        sum(abs(row[2] - row[3]) for row in predictions)
        for predictions in (rows, held_out)
    )
    assert len(rows) < 1000 or model_error <= 0.75 * baseline_error


@register_check(traffic.profile_clusters)
def _profile_clusters(result, fetch):
    profiles = defaultdict(lambda: [1.0] * 8)
    for sensor, time_bucket, relative_volume in fetch(f"""WITH {traffic_sql.EVENTS}
            SELECT sensor_id, event_ts_ms // 10800000 % 8, avg(volume) / any_value(overall)
            FROM (SELECT *, avg(volume) OVER (PARTITION BY sensor_id) AS overall FROM events)
            WHERE overall > 0 GROUP BY ALL"""):
        profiles[sensor][time_bucket] = relative_volume
    rows = collect_sorted_rows(result)
    assert sorted(row[0] for row in rows) == sorted(profiles)
    assert all(
        profile == pytest.approx(profiles[sensor]) for sensor, profile, _ in rows
    )
    if len({tuple(row[1]) for row in rows}) >= 20:
        points = np.array([row[1] for row in rows])
        _assert_cluster_quality(
            points, [row[2] for row in rows], 4, points.argmax(1) // 2
        )


@register_check(web.distinct_counts_approx)
def _distinct_counts(result, fetch):
    exact = fetch(
        f"""{web_sql.WITH_LINKS}
        SELECT file_name, count(*) // 2, count(DISTINCT src), count(DISTINCT dst), count(DISTINCT page),
               count(DISTINCT (src, dst))
        FROM (SELECT *, unnest([src, dst]) AS page FROM links) GROUP BY ROLLUP (file_name) HAVING count(*) > 0"""
    )
    estimates = {row[0]: row[1:] for row in collect_sorted_rows(result)}
    assert len(estimates) == len(exact)
    for file_name, n_links, *counts in exact:
        assert estimates[file_name][0] == n_links
        assert list(estimates[file_name][1:]) == pytest.approx(counts, rel=0.05, abs=2)


@register_check(web.pagerank)
def _pagerank(result, fetch):
    links = _fetch_links(fetch)
    scores = dict(collect_sorted_rows(result))
    assert scores == pytest.approx(
        brute_force.pagerank(links) if links else {}, rel=0.01, abs=0
    )
    assert sum(scores.values()) == pytest.approx(1 if links else 0)
    assert (
        len({scores[page] for page in scores.keys() - {dst for _, dst in links}}) <= 1
    )


@register_check(web.hubs_and_authorities)
def _hubs_and_authorities(result, fetch):
    assert_same_rows(result, brute_force.compute_hits(_fetch_links(fetch)))


def expected_bow_tie_rows(edges):
    components = brute_force.strongly_connected_components(edges)
    component_ids = {members: min(members) for members in set(components.values())}
    core = min(
        component_ids,
        key=lambda members: (-len(members), component_ids[members]),
        default=None,
    )
    reachable_from_core = brute_force.compute_distances(
        brute_force.build_directed_adjacency(edges), component_ids.get(core)
    )
    reaching_core = brute_force.compute_distances(
        brute_force.build_directed_adjacency([(dst, src) for src, dst in edges]),
        component_ids.get(core),
    )
    regions = {
        (True, True): "core",
        (True, False): "in",
        (False, True): "out",
        (False, False): "other",
    }
    return [
        (
            node,
            component_ids[members],
            len(members),
            regions[node in reaching_core, node in reachable_from_core],
        )
        for node, members in components.items()
    ]


@register_check(web.strong_components)
def _strong_components(result, fetch):
    assert_same_rows(result, expected_bow_tie_rows(_fetch_links(fetch)))


def expected_component_rows(edges):
    adjacency, component_ids = brute_force.build_undirected_adjacency(edges), {}
    for node in sorted(adjacency):
        if node not in component_ids:
            component_ids |= dict.fromkeys(
                brute_force.compute_distances(adjacency, node), node
            )
    n_nodes = Counter(component_ids.values())
    n_edges = Counter(component_ids[src] for src, _ in set(edges))
    return [
        (node, component_id, n_nodes[component_id], n_edges[component_id])
        for node, component_id in component_ids.items()
    ]


@register_check(citations.components)
def _components(result, fetch):
    assert_same_rows(result, expected_component_rows(_fetch_citations(fetch)))


@register_check(citations.dump_connectivity)
def _dump_connectivity(result, fetch):
    assert_same_rows(
        result, expected_connectivity_rows(fetch(citations_sql.NUMBERED_IDS), 5_000)
    )


def expected_connectivity_rows(pairs, first_cutoff):
    for cutoff in {
        min(first_cutoff * 2**doublings, len(pairs)) for doublings in range(30)
    } - {0}:
        edges = {pair for pair in pairs[:cutoff] if None not in pair}
        sizes = [
            size
            for node, component_id, size, _ in expected_component_rows(list(edges))
            if node == component_id
        ]
        n_connected = sum(math.comb(size, 2) for size in sizes)
        n_pairs = math.comb(sum(sizes), 2)
        connected_pct = 100 * n_connected / n_pairs if n_pairs else None
        yield cutoff, len(edges), sum(sizes), len(sizes), max(
            sizes, default=0
        ), connected_pct


@register_check(citations.cycles)
def _cycles(result, fetch):
    components = brute_force.strongly_connected_components(_fetch_citations(fetch))
    assert_same_rows(
        result,
        [
            (node, min(members), len(members))
            for node, members in components.items()
            if len(members) > 1
        ],
    )


@register_check(citations.core_numbers)
def _core_numbers(result, fetch):
    adjacency = brute_force.build_undirected_adjacency(_fetch_citations(fetch))
    cores = brute_force.core_numbers(adjacency)
    assert_same_rows(
        result,
        [
            (node, len(neighbours), cores[node])
            for node, neighbours in adjacency.items()
        ],
    )


@register_check(citations.shortest_paths)
def _shortest_paths(result, fetch):
    adjacency = brute_force.build_undirected_adjacency(_fetch_citations(fetch))
    rows = collect_sorted_rows(result)
    paths_by_request = {row[:3]: row[3:] for row in rows}
    assert len(paths_by_request) == len(rows)
    for request in fetch("SELECT * FROM path_requests"):
        assert_shortest_path(
            adjacency, *request[1:], *paths_by_request.pop(request, (None, None))
        )
    assert not paths_by_request


@register_check(citations.dump_analysis)
def _dump_analysis(result, fetch):
    edges = fetch(citations_sql.DUMP_EDGES)
    cites = brute_force.build_directed_adjacency(edges)
    cited_by = brute_force.build_directed_adjacency([(b, a) for a, b in edges])
    most_cited = sorted(
        (node for node in cited_by if cited_by[node]),
        key=lambda node: (-len(cited_by[node]), node),
    )[:10]
    uncited_target = min((node for node in cites if not cited_by[node]), default=None)
    rows = sorted(collect_sorted_rows(result), key=lambda row: row[1])
    assert [row[:6] for row in rows] == [
        (
            node,
            rank,
            len(cited_by[node]),
            sorted(cites[node]),
            sorted(cited_by[node]),
            uncited_target,
        )
        for rank, node in enumerate(most_cited, start=1)
    ]
    for row in rows:
        assert_shortest_path(
            brute_force.build_undirected_adjacency(edges),
            row[0],
            uncited_target,
            *row[6:],
        )


@register_check(citations.hop_plot_approx)
def _hop_plot(result, fetch):
    nodes, exact = brute_force.summarize_all_pairs(_fetch_citations(fetch))
    rows = sorted(collect_sorted_rows(result))
    assert [(hops, n) for hops, _, n in rows] == [
        (hops, len(nodes)) for hops in range(1, 16) if nodes
    ]
    estimates = [row[1] for row in rows]
    assert estimates == sorted(estimates) == pytest.approx(exact[: len(rows)], rel=0.15)


@register_check(citations.betweenness_approx)
def _betweenness(result, fetch):
    exact, _ = brute_force.summarize_all_pairs(_fetch_citations(fetch))
    estimates = dict(collect_sorted_rows(result))
    assert estimates == pytest.approx(exact, abs=0.02)
    assert all(estimates[node] == 0 for node, value in exact.items() if value == 0)


def modularity(edges, community_by_node) -> float:
    adjacency = brute_force.build_undirected_adjacency(edges)
    volumes = Counter(
        community_by_node[node]
        for node, neighbours in adjacency.items()
        for _ in neighbours
    )
    internal_degree = sum(
        community_by_node[node] == community_by_node[neighbour]
        for node, neighbours in adjacency.items()
        for neighbour in neighbours
    )
    return internal_degree / volumes.total() - sum(
        (volume / volumes.total()) ** 2 for volume in volumes.values()
    )


@register_check(citations.communities)
def _communities(result, fetch):
    edges = _fetch_citations(fetch)
    rows = collect_sorted_rows(result)
    members = defaultdict(list)
    assert sorted(row[0] for row in rows) == sorted(
        brute_force.build_undirected_adjacency(edges)
    )
    for patent, community, size in rows:
        members[community, size].append(patent)
    assert all(key == (min(patents), len(patents)) for key, patents in members.items())
    assert (
        len(edges) < 5000 or modularity(edges, {row[0]: row[1] for row in rows}) > 0.7
    )


@register_check(citations.link_prediction)
def _link_prediction(result, fetch):
    train_edges = _fetch_citations(fetch, "load_no <= 10")
    test_edges = set(_fetch_citations(fetch, "load_no > 10"))
    cites = brute_force.build_directed_adjacency(train_edges)
    n_citers = Counter(cited for _, cited in train_edges)
    suggestions, n_hits = defaultdict(dict), 0
    for patent, rank, suggested, is_hit in collect_sorted_rows(result):
        assert (
            suggested in cites
            and suggested != patent
            and suggested not in cites[patent]
        )
        assert (
            is_hit == ((patent, suggested) in test_edges)
            and suggested not in suggestions[patent]
        )
        suggestions[patent][suggested] = rank
        n_hits += is_hit
    most_cited = sorted(cites, key=lambda node: (-n_citers[node], node))
    n_baseline_hits = 0
    for patent, already_cited in cites.items():
        candidates = (
            node
            for node in most_cited
            if already_cited and node != patent and node not in already_cited
        )
        baseline_suggestions = list(islice(candidates, 10)) if already_cited else []
        assert sorted(suggestions[patent].values()) == list(
            range(1, len(baseline_suggestions) + 1)
        )
        n_baseline_hits += sum(
            (patent, node) in test_edges for node in baseline_suggestions
        )
    n_predictable = sum(
        bool(cites.get(citing)) and cited in cites and citing != cited
        for citing, cited in test_edges
    )
    assert n_predictable < 200 or n_hits >= 1.2 * n_baseline_hits
