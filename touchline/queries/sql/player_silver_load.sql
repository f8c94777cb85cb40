-- uses: player_goals_tournament, player_bookings_tournament
-- uses: player_subs_tournament, player_pens_tournament
-- uses: player_goals_total, player_bookings_total, player_subs_total, player_pens_total
SELECT df_name, check_name, observed, (observed > 0) = (check_name = 'row_count') AS passed
FROM (
    SELECT 'goals_per_tournament' AS df_name, count(*) AS row_count,
           count(*) - count(COLUMNS('.*_id$')) AS "null_\0",
           count(*) - count(DISTINCT (player_id, tournament_id, team_name)) AS duplicates,
           count(*) FILTER (num_goals < 0) AS negative_metric
    FROM player_goals_tournament
    UNION ALL BY NAME
    SELECT 'bookings_per_tournament' AS df_name, count(*) AS row_count,
           count(*) - count(COLUMNS('.*_id$')) AS "null_\0",
           count(*) - count(DISTINCT (player_id, tournament_id)) AS duplicates,
           count(*) FILTER (num_bookings < 0) AS negative_metric
    FROM player_bookings_tournament
    UNION ALL BY NAME
    SELECT 'subs_per_tournament' AS df_name, count(*) AS row_count,
           count(*) - count(COLUMNS('.*_id$')) AS "null_\0",
           count(*) - count(DISTINCT (player_id, tournament_id)) AS duplicates
    FROM player_subs_tournament
    UNION ALL BY NAME
    SELECT 'penalties_per_tournament' AS df_name, count(*) AS row_count,
           count(*) - count(COLUMNS('.*_id$')) AS "null_\0",
           count(*) - count(DISTINCT (player_id, tournament_id)) AS duplicates
    FROM player_pens_tournament
    UNION ALL BY NAME
    SELECT 'total_goals' AS df_name, count(*) AS row_count,
           count(*) - count(player_id) AS null_player_id,
           count(*) - count(DISTINCT (player_id, team_name)) AS duplicates,
           count(*) FILTER (num_goals < 0) AS negative_metric
    FROM player_goals_total
    UNION ALL BY NAME
    SELECT 'total_bookings' AS df_name, count(*) AS row_count,
           count(*) - count(player_id) AS null_player_id,
           count(*) - count(DISTINCT (player_id, team_name)) AS duplicates
    FROM player_bookings_total
    UNION ALL BY NAME
    SELECT 'total_subs' AS df_name, count(*) AS row_count,
           count(*) - count(player_id) AS null_player_id,
           count(*) - count(DISTINCT (player_id, team_name)) AS duplicates
    FROM player_subs_total
    UNION ALL BY NAME
    SELECT 'total_penalties' AS df_name, count(*) AS row_count,
           count(*) - count(player_id) AS null_player_id,
           count(*) - count(DISTINCT (player_id, team_name)) AS duplicates
    FROM player_pens_total
)
UNPIVOT (observed FOR check_name IN (COLUMNS(* EXCLUDE (df_name))))
