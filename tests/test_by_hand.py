"""Test the marts and reports on small synthetic inputs with hand-calculated expected results."""

import math
from datetime import datetime, timedelta

import pytest

from pressbox.catalog import JOBS
from tests.support import to_sorted_tuples

KICKOFF = datetime(2024, 9, 8, 17)
ONE_MICROSECOND = timedelta(microseconds=1)


@pytest.fixture
def run(spark, land):
    """Provide a function that writes the landing tables, runs a job and returns the given columns as sorted tuples."""
    return lambda job_name, columns, **tables: to_sorted_tuples(
        JOBS[job_name](spark, land(**tables)).select(*columns.split())
    )


def rows(columns, *values, **defaults):
    """Build a row dict from each tuple of values. Tuples may omit trailing columns."""
    return [{**defaults, **dict(zip(columns.split(), row))} for row in values]


def games(*results):
    """Build regular-season games g1, g2, ..., one week apart, from their teams and scores."""
    game_rows = rows(
        "home_team away_team home_score away_score", *results, game_type="REG"
    )
    return [
        {
            "game_id": f"g{week}",
            "week": week,
            "kickoff_at": KICKOFF + timedelta(weeks=week - 1),
            **game,
        }
        for week, game in enumerate(game_rows, 1)
    ]


def plays(columns, *values, **defaults):
    """Build plays with sequential IDs starting at 1, in game g1 by default."""
    return [
        {"game_id": "g1", "play_id": n, **play}
        for n, play in enumerate(rows(columns, *values, **defaults), 1)
    ]


def parse_id_links(*links):
    """Links from texts such as "stats:s1 gsis:p1"."""
    return rows(
        "from_source from_id to_source to_id",
        *(link.replace(":", " ").split() for link in links),
    )


QUOTES = rows(
    "spread_line quoted_at",
    (3.0, KICKOFF - ONE_MICROSECOND),
    (1.0, KICKOFF - timedelta(days=2)),
    (math.nan, KICKOFF - ONE_MICROSECOND),
    (9.0, KICKOFF),
    game_id="g1",
    book="b",
)


def test_closing_line_excludes_quote_at_kickoff(run):
    actual = run(
        "closing_lines",
        "quotes opening_spread closing_spread",
        betting_lines=QUOTES,
        schedules=games("AB"),
    )
    assert actual == [(2, 1.0, 3.0)]


def test_margin_equal_to_closing_spread_is_a_push(run):
    quotes = [*QUOTES, {"game_id": "g2", "spread_line": -2.5, "quoted_at": KICKOFF}]
    tables = {
        "betting_lines": quotes,
        "schedules": games(("A", "B", 10, 7), ("A", "B", 0, 2), ("A", "B", 50, 0)),
    }
    actual = run(
        "team_spread_records", "team games covers pushes misses mean_edge", **tables
    )
    assert actual == [("A", 2, 1, 1, 0, 0.25), ("B", 2, 0, 1, 1, -0.25)]


def test_win_totals_settle_on_latest_line_per_book(run):
    lines = rows(
        "team book win_line",
        ("A", "x", 5),
        (" a", "x", 1),
        ("A", "y", 0.5),
        ("B", "x", 0.5),
        ("C", "x", 1),
    )
    actual = run(
        "win_totals_settlement",
        "team book outcome",
        win_totals=lines,
        schedules=games(("A", "B", 3, 0)),
    )
    assert actual == [
        ("A", "x", "push"),
        ("A", "y", "over"),
        ("B", "x", "under"),
        ("C", "x", "void"),
    ]


def test_tie_ends_winning_streak(run):
    schedules = games(*(("A", "B", points, 3) for points in (7, 7, 3, 7, 0)))
    actual = run(
        "team_standings",
        "team wins losses ties win_pct longest_win_streak season_rank",
        schedules=schedules,
    )
    assert actual == [("A", 3, 1, 1, 0.7, 2, 1), ("B", 1, 3, 1, 0.3, 1, 2)]


def test_traded_pick_is_attributed_to_latest_owner(run):
    picks = rows("pick team", (1, "A"), (1, "B"), (2, "A"), (300, "A"), league="L")
    tables = {
        "draft_picks": picks,
        "draft_values": rows("pick chart_points", (1, 300), (2, 100)),
    }
    actual = run(
        "draft_capital_by_team",
        "team picks unvalued_picks chart_points draft_share",
        **tables,
    )
    assert actual == [("A", 2, 1, 100, 0.25), ("B", 1, 0, 300, 0.75)]


def test_yardage_leaders_include_ties_at_rank_ten(run):
    gains = [*range(100, 91, -1), 50, 50, 49]
    pbp = plays(
        "rusher_player_id yards_gained",
        *((f"p{i}", yards) for i, yards in enumerate(gains)),
    )
    assert run("season_yardage_leaders", "leader_rank yards", pbp=pbp) == [
        *enumerate(gains[:10], 1),
        (10, 50),
    ]


def test_rolling_form_does_not_count_missed_weeks_as_zero(run):
    stats = rows(
        "week fantasy_points",
        (1, 10.0),
        (2, 20.0),
        (3, math.nan),
        (5, 30.0),
        stats_id="s",
    )
    columns = "week weeks_played season_points recent_mean previous_points"
    actual = run("player_rolling_form", columns, weekly_stats=stats)
    assert actual == [(1, 1, 10, 10, None), (2, 2, 30, 15, 10), (5, 3, 60, 25, 20)]


def test_penalties_are_attributed_to_last_assigned_referee(run):
    officials = rows(
        "official_role official_id",
        ("REFEREE", 1),
        (" referee", 2),
        ("UMPIRE", 3),
        game_id="g1",
    )
    tables = {
        "officials": officials,
        "pbp": plays("penalty penalty_yards", (True, 5), (True, None), (False, 15)),
    }
    assert run(
        "referee_penalty_rates", "official_id games penalties penalty_yards", **tables
    ) == [(2, 1, 2, 5)]


def test_return_to_former_team_starts_new_stint(run):
    snapshots = rows(
        "season week team",
        (2023, 1, "A"),
        (2024, 1, " a"),
        (2024, 4, "B"),
        (2024, 9, "A"),
        gsis_id="p",
    )
    actual = run(
        "player_team_history",
        "stint team from_season until_week snapshots is_current",
        rosters=snapshots,
    )
    assert actual == [
        (1, "A", 2023, 4, 2, False),
        (2, "B", 2024, 9, 1, False),
        (3, "A", 2024, None, 1, True),
    ]


def test_change_feed_ignores_case_only_updates(run):
    versions = rows(
        "home_team home_score",
        ("A", None),
        ("a", None),
        ("A", 7),
        ("B", None),
        game_id="g",
    )
    actual = run(
        "schedules_change_feed",
        "record_id change_type changed_columns next_record_id",
        schedules=versions,
    )
    assert actual == [
        (1, "insert", "", 3),
        (3, "update", "home_score", 4),
        (4, "update", "home_team,home_score", None),
    ]


def test_blank_and_nan_do_not_overwrite_player_attributes(run):
    snapshots = rows(
        "season full_name team weight",
        (2024, " ", "b", math.nan),
        (2022, "Pat ", "A", 200),
        gsis_id="p",
    )
    actual = run(
        "gold_dim_player",
        "full_name team weight first_season last_season seasons",
        rosters=snapshots,
    )
    assert actual == [("Pat", "B", 200.0, 2022, 2024, 2)]


def test_rest_days_count_from_previous_game_even_if_unplayed(run):
    schedules = games(("A", "B", 3, 3), ("C", "A"), ("B", "A", 0, 7))
    actual = run(
        "gold_dim_game",
        "game_id outcome margin home_rest_days away_rest_days",
        schedules=schedules,
    )
    assert actual == [
        ("g1", "tie", 0, None, None),
        ("g2", "unplayed", None, None, 7),
        ("g3", "away", -7, 14, 7),
    ]


def test_fact_play_keeps_rows_with_unmatched_game_or_player(run):
    pbp = plays(
        "game_id posteam rusher_player_id receiver_player_id",
        ("g1", " a", "p", "q"),
        ("lost", "A", None, "q"),
    )
    tables = {
        "pbp": pbp,
        "schedules": games("AB"),
        "rosters": [{"gsis_id": "p", "position": "rb"}],
    }
    actual = run("gold_fact_play", "play_id is_home player_id position", **tables)
    assert actual == [(1, True, "p", "RB"), (2, None, "q", None)]


def test_drive_outcome_comes_from_last_valid_play(run):
    pbp = plays(
        "drive play_type yardline_100 yards_gained down touchdown interception",
        (1, "kickoff", 35, 60),
        (1, "run", 75, 4),
        (1, "pass", 71, None, 2, True, True),
        (2, "run", 40, 1, 4),
        (2, "no_play", 39, 0),
        (3, "field_goal", 20),
    )
    actual = run("gold_fact_drive", "drive start_yardline plays yards ending", pbp=pbp)
    assert actual == [
        (1, 75, 2, 4, "turnover"),
        (2, 40, 1, 1, "downs"),
        (3, 20, 1, 0, "missed_field_goal"),
    ]


def test_box_score_includes_team_without_snaps(run):
    outcomes = ("pass", -7, 3), ("pass", 20, 3, True), ("run", 2)
    snaps = plays("play_type yards_gained down first_down", *outcomes, posteam="a")
    columns = (
        "team points_for snaps pass_yards rush_yards third_downs third_down_conversions"
    )
    actual = run(
        "gold_fact_team_game", columns, pbp=snaps, schedules=games(("A", "B", 3, 9))
    )
    assert actual == [("A", 3, 3, 13, 2, 2, 1), ("B", 9, 0, 0, 0, 0, 0)]


def test_passer_is_not_credited_with_sack_attempts_or_touchdowns(run):
    pass_plays = [
        ("r", 12, True, False, True),
        ("r", 30, False),
        (None, -8, False, True),
    ]
    pbp = plays(
        "receiver_player_id yards_gained complete_pass sack touchdown",
        *pass_plays,
        passer_player_id="q",
    )
    actual = run(
        "gold_fact_player_game",
        "player_id attempts pass_yards targets receiving_yards touchdowns",
        pbp=pbp,
    )
    assert actual == [("q", 2, 12, 0, 0, 0), ("r", 0, 0, 2, 12, 1)]


def test_play_cube_includes_twenty_yard_line_in_red_zone(run):
    pbp = plays(
        "play_type yardline_100 yards_gained",
        ("pass", 20, 6),
        ("run", 21, None),
        posteam="A",
        down=1,
    )
    actual = run(
        "situational_play_cube",
        "rollup_mask field_zone plays pass_rate mean_yards",
        pbp=pbp,
    )
    assert len(actual) == 8 * 2 + 8
    assert actual[-3:] == [
        (14, "opponent", 1, 0, None),
        (14, "red", 1, 1, 6),
        (15, None, 2, 0.5, 6),
    ]


def test_allows_up_to_ten_percent_unmapped_player_ids(run):
    stats = rows(
        "season stats_id",
        *[(2023, "s1")] * 9,
        (2023, "s2"),
        *[(2024, "s1")] * 8,
        (2024, "s3"),
    )
    links = parse_id_links("gsis:p1 stats:s1", "stats:s2 gsis:p2", "stats:s2 gsis:p3")
    tables = {"weekly_stats": stats, "player_id_links": links}
    assert set(
        run("player_id_standardize", "season player_id mapping season_passed", **tables)
    ) == {
        (2023, "p1", "mapped", True),
        (2023, "s2", "ambiguous", True),
        (2024, "p1", "mapped", False),
        (2024, "s3", "unmapped", False),
    }


def test_ambiguous_team_alias_is_left_unchanged(run):
    aliases = rows("alias_code team", ("old ", "A"), ("B", "B"), ("X", "A"), ("X", "B"))
    tables = {
        "team_aliases": aliases,
        "schedules": games(*[("OLD", "B")] * 4, ("X", "B")),
    }
    actual = run(
        "team_code_standardize",
        "home_team unmapped_sides unmapped_rate season_passed",
        **tables,
    )
    assert actual == [("A", 0, 0.1, True)] * 4 + [("X", 1, 0.1, True)]


def test_null_rate_is_flagged_only_when_it_exceeds_ten_percent(run):
    schedules = rows(
        "season roof", (2021, ""), *[(2022, "open")] * 9, (2022, None), (2024, None)
    )
    actual = run(
        "column_null_profile",
        "column_name season null_rate previous_rate crossed",
        schedules=schedules,
    )
    roof_profile = [row[1:] for row in actual if row[0] == "roof"]
    assert roof_profile == [
        (2021, 0, None, False),
        (2022, 0.1, 0, False),
        (2024, 1, 0.1, True),
    ]


def test_one_minute_delay_threshold_is_exclusive(run):
    arrival_times = [
        (KICKOFF + timedelta(seconds=seconds),) for seconds in (60, 61, 3601)
    ]
    pbp = plays("received_at", *arrival_times, play_time=KICKOFF)
    actual = run(
        "feed_delay_profile",
        "row_count over_one_minute over_one_hour longest_delay_seconds",
        pbp=pbp,
    )
    assert actual == [(3, 2, 1, 3601)]


def test_row_reconciliation_accounts_for_all_landed_rows(run):
    pbp = plays(
        "record_id play_id",
        (1, 1.0),
        (1, 1.0),
        (2, 1.5),
        (3, 2.0),
        (4, math.nan),
        (4, math.nan),
    )
    columns = "landed_rows bad_key_rows replayed_rows collapsed_rows kept_rows"
    assert run("layer_row_reconciliation", columns, pbp=pbp) == [(6, 2, 1, 1, 2)]


def test_final_score_is_reconciled_against_last_play_with_both_scores(run):
    pbp = plays(
        "game_id total_home_score total_away_score",
        ("g1", 0, 0),
        ("g1", 7, 0),
        ("g1", 9),
        ("g2", 0, 0),
    )
    schedules = games(*[("A", "B", 7, 0)] * 3)
    actual = run(
        "final_score_reconciliation",
        "game_id last_play_id verdict",
        pbp=pbp,
        schedules=schedules,
    )
    assert actual == [
        ("g1", 2, "match"),
        ("g2", 4, "mismatch"),
        ("g3", None, "no_plays"),
    ]


def test_unknown_player_in_two_roles_is_counted_once_per_row(run):
    pbp = plays(
        "passer_player_id rusher_player_id",
        ("p", "p"),
        ("known", None),
        game_id="stray",
    )
    tables = {
        "pbp": pbp,
        "schedules": games(("A", "B", 7, 0), "AB"),
        "rosters": [{"gsis_id": "known"}],
    }
    actual = run("reference_integrity_audit", "issue entity_id records", **tables)
    assert actual == [
        ("game_without_plays", "g1", 1),
        ("unknown_game", "stray", 2),
        ("unknown_player", "p", 1),
    ]


def test_sequence_audit_detects_out_of_order_values_across_nulls(run):
    game_states = [
        (3, 900, 14),
        (None, None, None),
        (1, 800, 7),
        (1, None, 7),
        (1, 850, 7),
        (5, None, 7),
        (5, 900, 7),
    ]
    pbp = plays("qtr game_seconds_remaining total_home_score", *game_states)
    actual = run(
        "play_sequence_audit",
        "plays quarter_falls clock_rises score_falls longest_gap_seconds",
        pbp=pbp,
    )
    assert actual == [(7, 1, 1, 1, 100)]


def test_player_week_aggregates_all_games_by_roster_id(run):
    doubleheader = [{**game, "week": 1} for game in games("AB", "BA")]
    tables = {
        "weekly_stats": rows(
            "stats_id week team snaps",
            ("s1", 1, "B", 5),
            ("s2", 1, "old", 9),
            ("s1", 2, None, 1),
        ),
        "player_id_links": parse_id_links("stats:s1 gsis:p", "gsis:p stats:s2"),
        "team_aliases": rows("alias_code team", ("OLD", "A"), "AA", "BB"),
        "schedules": doubleheader,
        "pbp": plays(
            "game_id yards_gained",
            ("g1", 4),
            ("g2", 6),
            ("lost", 50),
            rusher_player_id="p",
        ),
    }
    actual = run(
        "gold_player_week_mart",
        "week player_id team snaps rush_yards team_games",
        **tables,
    )
    assert actual == [(1, "p", "A", 9, 10, 2), (2, "p", None, 1, 0, None)]


def test_draft_pick_resolves_through_transitive_links_only_if_unambiguous(run):
    links = [
        "scout:a college:c",
        "college:c gsis:p",
        "stats:s gsis:p",
        "scout:b gsis:q",
        "scout:b gsis:r",
    ]
    tables = {
        "draft_picks": rows(
            "pick scout_id", (1, "a"), (2, "b"), (3, "unlinked"), league="L"
        ),
        "player_id_links": parse_id_links(*links),
        "rosters": rows("season", (2023,), (2024,), (2024,), gsis_id="p"),
        "weekly_stats": rows(
            "week fantasy_points",
            (1, 5),
            (1, 7.5),
            (2, 9),
            (2, math.nan),
            (3, 1),
            stats_id="s",
        ),
    }
    actual = run(
        "gold_draft_career_mart",
        "pick mapping roster_seasons weeks_played career_points",
        **tables,
    )
    assert actual == [
        (1, "mapped", 2, 2, 8.5),
        (2, "ambiguous", None, None, None),
        (3, "unmapped", None, None, None),
    ]
