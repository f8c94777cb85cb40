-- uses: team_performance, tournament_summary, head_to_head, team_form, home_advantage
-- uses: stage_performance, upset_analysis, era_trends
-- uses: match_features, team_rankings, tournament_dashboard
SELECT dataset, kind, row_count, coalesce(total, 0)::BIGINT AS control_total
FROM (
    SELECT 'team_performance', 'table', count(*), sum(total_wins) FROM team_performance
    UNION ALL
    SELECT 'tournament_summary', 'table', count(*), sum(total_goals) FROM tournament_summary
    UNION ALL
    SELECT 'head_to_head', 'table', count(*), sum(team_1_wins) FROM head_to_head
    UNION ALL
    SELECT 'team_form', 'table', count(*), sum(form_5_points) FROM team_form
    UNION ALL
    SELECT 'home_advantage', 'table', count(*), sum(home_wins) FROM home_advantage
    UNION ALL
    SELECT 'stage_performance', 'table', count(*), sum(tournaments_at_stage) FROM stage_performance
    UNION ALL
    SELECT 'upset_analysis', 'table', count(*), sum(is_upset::INT) FROM upset_analysis
    UNION ALL
    SELECT 'era_trends', 'table', count(*), sum(close_matches) FROM era_trends
    UNION ALL
    SELECT 'match_features', 'view', count(*), sum(total_meetings) FROM match_features
    UNION ALL
    SELECT 'team_rankings', 'view', count(*), sum(win_rate_rank) FROM team_rankings
    UNION ALL
    SELECT 'tournament_dashboard', 'view', count(*), sum(total_draws) FROM tournament_dashboard
) AS totals(dataset, kind, row_count, total)
