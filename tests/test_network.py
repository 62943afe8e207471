"""Tests that compare the network operators with dense-matrix reference implementations."""

import numpy as np
import pandas as pd
import pytest

from ridelake.operators import network
from ridelake.operators.cleaning import clean_trips
from ridelake.queries import inputs
from tests.builders import distinct_trips, raw, collect_sorted

# Each edge is (pickup ID, drop-off ID, trip count, miles per trip).
GRAPHS = {
    "long chain": [
        *((n, n + 1, 1, 0.1) for n in range(20)),
        (0, 20, 1, 2.5),
        (3, 5, 1, 0.2),
    ],
    "star of dead ends": [(0, n, n, 1.0) for n in range(1, 9)],
    "two islands": [(1, 2, 3, 1.0), (2, 1, 1, 2.0), (3, 1, 1, 1.0), (-7, -7, 2, 1.0)],
}


def make_trips_from_edges(spark, edges):
    rows = [
        row
        for origin, destination, count, miles in edges
        for row in distinct_trips(
            count, pulocationid=origin, dolocationid=destination, trip_miles=miles
        )
    ]
    invalid_rows = distinct_trips(
        5, pulocationid=1, dolocationid=555, base_passenger_fare=None
    )
    return clean_trips(raw(spark, rows + rows[:2] + invalid_rows))


@pytest.fixture(params=[*GRAPHS, "city"])
def trips(request, spark):
    if request.param == "city":
        return inputs.trips(spark, request.getfixturevalue("small_data"))
    return make_trips_from_edges(spark, GRAPHS[request.param])


def to_adjacency_matrix(trips_df, agg_func: str) -> pd.DataFrame:
    trips_pdf = trips_df.select("pulocationid", "dolocationid", "trip_miles").toPandas()
    location_ids = sorted({*trips_pdf.pulocationid, *trips_pdf.dolocationid})
    matrix = trips_pdf.pivot_table(
        "trip_miles", "pulocationid", "dolocationid", agg_func
    )
    return matrix.reindex(index=location_ids, columns=location_ids)


def test_flow_rank_solves_pagerank_equations(trips):
    counts = to_adjacency_matrix(trips, "count").fillna(0)
    n = len(counts)
    transition_matrix = counts.div(counts.sum(axis=1), axis=0).fillna(1 / n).to_numpy()
    expected = np.linalg.solve(
        np.eye(n) - 0.85 * transition_matrix.T, np.full(n, 0.15 / n)
    )

    location_ids, scores, departures, arrivals = map(
        list, zip(*collect_sorted(network.zone_flow_rank(trips)))
    )
    assert location_ids == list(counts.index)
    assert np.abs(expected - scores).sum() <= 1e-9
    assert (departures, arrivals) == (
        list(counts.sum(axis=1)),
        list(counts.sum(axis=0)),
    )


def test_shortest_miles_matches_floyd_warshall(trips):
    direct_miles = to_adjacency_matrix(trips, "median")
    shortest_miles = direct_miles.fillna(np.inf).to_numpy()
    for via in range(len(shortest_miles)):
        shortest_miles = np.minimum(
            shortest_miles, shortest_miles[:, [via]] + shortest_miles[[via], :]
        )
    np.fill_diagonal(shortest_miles, np.inf)
    origins, destinations = np.nonzero(np.isfinite(shortest_miles))

    actual = (
        network.zone_shortest_miles(trips)
        .toArrow()
        .to_pandas()
        .sort_values(["from_id", "to_id"])
    )
    assert list(actual.from_id) == list(direct_miles.index[origins])
    assert list(actual.to_id) == list(direct_miles.index[destinations])
    np.testing.assert_allclose(
        actual.miles, shortest_miles[origins, destinations], rtol=1e-12
    )
    np.testing.assert_allclose(
        actual.direct_miles, direct_miles.to_numpy()[origins, destinations], rtol=1e-12
    )


def test_shortest_miles_terminates_when_indirect_paths_tie_with_direct_edges(spark):
    infinite_edges = [(a, b, 1, np.inf) for a in range(4) for b in range(4) if a != b]
    actual = collect_sorted(
        network.zone_shortest_miles(make_trips_from_edges(spark, infinite_edges))
    )
    assert actual == [(a, b, miles, miles) for a, b, _, miles in infinite_edges]


def test_communities_handle_chains_cycles_and_ties(spark):
    chain_into_cycle = [*((n, n + 1, 1, 1.0) for n in range(10, 40)), (40, 25, 1, 1.0)]
    tie = [(5, 7, 2, 1.0), (5, 6, 2, 1.0), (5, 5, 9, 1.0), (4, 6, 1, 1.0)]
    self_loop = [(100, 100, 1, 1.0)]
    actual = collect_sorted(
        network.zone_travel_communities(
            make_trips_from_edges(spark, chain_into_cycle + tie + self_loop)
        )
    )
    assert actual == [
        (4, 6, 4, 3),
        (5, 6, 4, 3),
        (6, None, 4, 3),
        (7, None, 7, 1),
        *((n, n + 1, 10, 31) for n in range(10, 40)),
        (40, 25, 10, 31),
        (100, None, 100, 1),
    ]
