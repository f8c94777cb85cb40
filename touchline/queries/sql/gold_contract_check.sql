-- uses: team_performance, tournament_summary, head_to_head, team_form, home_advantage
-- uses: stage_performance, upset_analysis, era_trends
SELECT dataset, check_name, observed, (observed > 0) = (check_name = 'non_empty') AS passed
FROM (
    SELECT 'team_performance' AS dataset, count(*) AS non_empty,
           count(*) - count(COLUMNS('^team(_code)?$')) AS "null_\0",
           count(*) FILTER (win_rate < 0 OR win_rate > 100) AS win_rate_range
    FROM team_performance
    UNION ALL BY NAME
    SELECT 'tournament_summary' AS dataset, count(*) AS non_empty,
           count(*) - count(tournament_name) AS null_tournament_name
    FROM tournament_summary
    UNION ALL BY NAME
    SELECT 'head_to_head' AS dataset, count(*) AS non_empty,
           count(*) - count(COLUMNS('^team_[12]$')) AS "null_\0"
    FROM head_to_head
    UNION ALL BY NAME
    SELECT 'team_form' AS dataset, count(*) AS non_empty,
           count(*) - count(COLUMNS('^(team|match_id|match_date)$')) AS "null_\0",
           count(form_5_wins) FILTER (team_match_number = 1) AS leakage
    FROM team_form
    UNION ALL BY NAME
    SELECT 'home_advantage' AS dataset, count(*) AS non_empty,
           count(*) - count(COLUMNS('^(era|stage_name|country_name)$')) AS "null_\0"
    FROM home_advantage
    UNION ALL BY NAME
    SELECT 'stage_performance' AS dataset, count(*) AS non_empty,
           count(*) - count(COLUMNS('^(team|team_code|stage_category)$')) AS "null_\0"
    FROM stage_performance
    UNION ALL BY NAME
    SELECT 'upset_analysis' AS dataset, count(*) AS non_empty,
           count(*) - count(match_id) AS null_match_id
    FROM upset_analysis
    UNION ALL BY NAME
    SELECT 'era_trends' AS dataset, count(*) AS non_empty, count(*) - count(era) AS null_era
    FROM era_trends
)
UNPIVOT (observed FOR check_name IN (COLUMNS(* EXCLUDE (dataset))))
