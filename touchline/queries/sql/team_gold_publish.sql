-- uses: team_goals_rank, team_top_by_year, team_discipline_year, team_discipline_total
-- uses: team_tactical_year, team_penalty_year, team_penalty_total
SELECT dataset, row_count, coalesce(total, 0)::BIGINT AS control_total
FROM (
    SELECT 'team_goals_rank', count(*), sum(rank) FROM team_goals_rank
    UNION ALL
    SELECT 'team_top_by_year', count(*), sum(total_goals) FROM team_top_by_year
    UNION ALL
    SELECT 'team_discipline_year', count(*), sum(rank) FROM team_discipline_year
    UNION ALL
    SELECT 'team_discipline_total', count(*), sum(aggression_rank) FROM team_discipline_total
    UNION ALL
    SELECT 'team_tactical_year', count(*), sum(rank) FROM team_tactical_year
    UNION ALL
    SELECT 'team_penalty_year', count(*), sum(rank) FROM team_penalty_year
    UNION ALL
    SELECT 'team_penalty_total', count(*), sum(penalty_rank) FROM team_penalty_total
) AS totals(dataset, row_count, total)
