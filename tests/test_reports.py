"""Test reports that have no exact SQL equivalent against brute-force Python implementations."""

import random
import re
from collections import Counter, defaultdict
from datetime import datetime

import pytest

from slotflow.operators.components import connected_components
from slotflow.operators.frames import create_local_df
from slotflow.reports.bookings import approx_lead_time_quantiles
from slotflow.reports.competition import player_ratings
from slotflow.reports.members import approx_active_bookers, playing_groups
from tests.comparison import assert_rows_equal, run_reference_query, run_sql


def _connected_components(cliques) -> list[set]:
    component_by_node: dict = {}
    for clique in cliques:
        merged = set(clique).union(
            *(component_by_node.get(node, ()) for node in clique)
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    return list(
        {id(component): component for component in component_by_node.values()}.values()
    )


def test_connected_components_handles_chains_stars_and_isolated_nodes(spark):
    rng = random.Random(2)
    chain = rng.sample(range(200), 200)
    edges = [(1, a, b) for a, b in zip(chain, chain[1:], strict=False)]
    edges += [(2, 500, leaf) for leaf in range(300)] + [(2, 900, 900)]
    edges += [(3, rng.randrange(400), rng.randrange(400)) for _ in range(200)]
    groups = _connected_components([(scope, a), (scope, b)] for scope, a, b in edges)
    components_df = connected_components(
        create_local_df(spark, edges, "scope int, a int, b int"), ["scope"]
    )
    assert_rows_equal(
        components_df, [(*node, min(group)[1]) for group in groups for node in group]
    )


@pytest.mark.parametrize("tables", ["awkward_dir", "sample_dir"])
def test_playing_groups(spark, request, tables):
    source_dir = request.getfixturevalue(tables)

    def get_player_keys(booking: dict) -> list[tuple]:
        names = (
            re.sub(
                r"\s+",
                " ",
                (booking[f"player_{n}"] or "").strip(" ").lower(),
                flags=re.ASCII,
            )
            for n in "1234"
        )
        return [(booking["venue_id"], name) for name in names if name]

    groups = _connected_components(
        map(
            get_player_keys,
            run_reference_query(source_dir, "kept_bookings").to_pylist(),
        )
    )
    assert_rows_equal(
        playing_groups(spark, source_dir),
        [(*p, min(group)[1], len(group)) for group in groups for p in group],
    )


@pytest.mark.parametrize("tables", ["awkward_dir", "sample_dir"])
def test_player_ratings(spark, request, tables):
    source_dir = request.getfixturevalue(tables)
    matches_by_month = defaultdict(list)
    ratings = defaultdict(lambda: 1500.0)
    match_counts = Counter()
    for match in run_sql(source_dir, "FROM tournament_matches").to_pylist():
        players = {match["player1_member_id"], match["player2_member_id"]} - {None}
        winner = match["winner_member_id"]
        if match["match_date"] and len(players) == 2 and winner in players:
            matches_by_month[match["match_date"].replace(day=1)].append(
                (winner, *(players - {winner}))
            )
            match_counts.update(players)
    for month in sorted(matches_by_month):
        prior_ratings = ratings.copy()
        for winner, loser in matches_by_month[month]:
            points = 32 / (
                1 + 10 ** ((prior_ratings[winner] - prior_ratings[loser]) / 400)
            )
            ratings[winner] += points
            ratings[loser] -= points
    result = player_ratings(spark, source_dir).collect()
    assert sorted((row.member_id, row.matches_played) for row in result) == sorted(
        match_counts.items()
    )
    assert {row.member_id: row.rating for row in result} == pytest.approx(
        dict(ratings), abs=1e-9
    )


@pytest.mark.parametrize("tables", ["awkward_dir", "large_dir"])
def test_approx_active_bookers_is_close_to_exact_counts(spark, request, tables):
    source_dir = request.getfixturevalue(tables)
    bookers_by_group = defaultdict(list)
    for row in run_reference_query(source_dir, "stg_reservations").to_pylist():
        venue = row["venue_id"]
        month = row["reservation_date"].replace(day=1)
        groups = [
            ("venue_month", venue, month),
            ("venue", venue, None),
            ("month", None, month),
            ("all", None, None),
        ]
        if row["member_id"] is not None:
            for group in groups:
                bookers_by_group[group].append(row["member_id"])
    result = approx_active_bookers(spark, source_dir).collect()
    assert Counter(row[:4] for row in result) == Counter(
        (*group, len(ids)) for group, ids in bookers_by_group.items()
    )
    for row in result:
        assert row.active_bookers == pytest.approx(
            len(set(bookers_by_group[row[:3]])), rel=0.03, abs=1
        )


@pytest.mark.parametrize("tables", ["awkward_dir", "large_dir"])
def test_lead_time_quantiles_are_within_rank_error(spark, request, tables):
    source_dir = request.getfixturevalue(tables)
    lead_times = defaultdict(list)
    columns = ["type", "reservation_date", "starts", "reserveringsdatum"]
    bookings = run_reference_query(source_dir, "readable_raw_bookings").select(columns)
    for booking_type, day, start, raw_booked_at in map(
        dict.values, bookings.to_pylist()
    ):
        try:
            booked_at = datetime.strptime(raw_booked_at or "", "%Y-%m-%d %H:%M")
        except ValueError:
            continue
        if start is not None:
            lead_times[booking_type, day.replace(day=1)].append(
                (datetime.combine(day, start) - booked_at).total_seconds() // 60
            )
    result = approx_lead_time_quantiles(spark, source_dir).collect()
    assert Counter(row[:3] for row in result) == Counter(
        (*group, len(values)) for group, values in lead_times.items()
    )
    for row in result:
        values = lead_times[row[:2]]
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:], strict=True):
            assert estimate in values
            assert sum(value < estimate for value in values) <= (
                quantile + 0.005
            ) * len(values)
            assert sum(value <= estimate for value in values) >= (
                quantile - 0.005
            ) * len(values)
