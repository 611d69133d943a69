"""The jobs by name, for the command line and for schedulers."""

from pressbox.gold import (
    betting,
    careers,
    dashboards,
    dimensions,
    facts,
    officiating,
    players,
    refresh,
    star,
    teams,
    warehouse,
)
from pressbox.identity import matching, standardize
from pressbox.models import (
    archetypes,
    efficiency,
    elo,
    expected_points,
    forecast,
    probabilities,
    strength,
)
from pressbox.plans import backfill, corrections, history, jobs, layouts
from pressbox.quality import audits, changes, gate_reports, profiles, rules
from pressbox.streaming import layers, markets, monitors

# Each takes the session and the landing folder and returns a DataFrame. Those that store tables worth
# keeping also take ``lake_root``.
JOBS = {
    job.__name__: job
    for job in (
        jobs.schedules_bronze_ingest,
        jobs.pbp_bronze_ingest,
        jobs.rosters_bronze_ingest,
        jobs.schedules_silver_clean,
        jobs.pbp_silver_clean,
        jobs.pbp_rules_to_silver,
        jobs.rosters_silver_clean,
        jobs.schedules_bronze_to_silver,
        jobs.pbp_bronze_to_silver,
        jobs.rosters_bronze_to_silver,
        jobs.weekly_stats_bronze_to_silver,
        jobs.officials_bronze_to_silver,
        jobs.combine_bronze_to_silver,
        jobs.betting_lines_bronze_to_silver,
        jobs.win_totals_bronze_to_silver,
        jobs.draft_picks_bronze_to_silver,
        backfill.backfill_resume_after_stop,
        layouts.silver_weekly_layout,
        corrections.pbp_corrections_upsert,
        history.schedules_change_feed,
        history.player_team_history,
        profiles.dataset_schema_preview,
        profiles.column_null_profile,
        profiles.feed_delay_profile,
        gate_reports.bronze_gate_report,
        gate_reports.null_rate_gate_report,
        audits.duplicate_key_audit,
        audits.roster_completeness_ranking,
        audits.layer_row_reconciliation,
        audits.reference_integrity_audit,
        audits.final_score_reconciliation,
        audits.play_sequence_audit,
        changes.pbp_correction_impact,
        rules.pbp_rule_quarantine,
        standardize.player_id_standardize,
        standardize.team_code_standardize,
        matching.prospect_roster_match,
        matching.player_identity_clusters,
        dimensions.gold_dim_player,
        dimensions.gold_dim_game,
        facts.gold_fact_play,
        facts.gold_fact_drive,
        facts.gold_fact_team_game,
        facts.gold_fact_player_game,
        refresh.gold_incremental_refresh,
        warehouse.gold_warehouse_publish,
        star.landing_to_gold,
        careers.gold_player_week_mart,
        careers.gold_draft_career_mart,
        teams.team_standings,
        teams.draft_capital_by_team,
        players.season_yardage_leaders,
        players.player_rolling_form,
        officiating.referee_penalty_rates,
        betting.closing_lines,
        betting.team_spread_records,
        betting.win_totals_settlement,
        dashboards.situational_play_cube,
        dashboards.approx_key_cardinality,
        dashboards.approx_yardage_quantiles,
        layers.stream_pbp_bronze_ingest,
        layers.stream_pbp_dedup,
        layers.stream_roster_most_complete,
        monitors.stream_null_rate_monitor,
        monitors.stream_live_scoreboard,
        markets.stream_line_movement,
        markets.stream_touchdown_quotes,
        strength.team_strength_ratings,
        elo.team_elo_ratings,
        expected_points.drive_expected_points,
        efficiency.team_play_efficiency,
        probabilities.win_probability_model,
        probabilities.pass_probability_model,
        forecast.fantasy_points_forecast,
        archetypes.prospect_archetypes,
    )
}

# Each streaming job's start function, and the feeds that it takes after the lake.
STREAMING_JOBS = {
    "pbp_bronze": (layers.start_pbp_bronze, ("pbp",)),
    "pbp_live": (layers.start_live_plays, ("pbp",)),
    "rosters_live": (layers.start_live_rosters, ("rosters",)),
    "pbp_feed_health": (monitors.start_feed_health, ("pbp",)),
    "scoreboard": (monitors.start_scoreboard, ("pbp",)),
    "line_movement": (markets.start_line_movement, ("betting_lines",)),
    "touchdown_quotes": (markets.start_touchdown_quotes, ("pbp", "betting_lines")),
}
