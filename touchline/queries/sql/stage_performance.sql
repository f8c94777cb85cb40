-- uses: team_matches
SELECT team, team_code,
       CASE WHEN stage_name LIKE '%group%' THEN 'group_stage'
            WHEN stage_name LIKE '%round of 16%' THEN 'round_of_16'
            WHEN stage_name LIKE '%quarter%' THEN 'quarter_final'
            WHEN stage_name LIKE '%semi%' THEN 'semi_final'
            WHEN stage_name LIKE '%final%' THEN 'final'
            WHEN stage_name LIKE '%third%' OR stage_name LIKE '%play-off%' THEN 'third_place'
            ELSE 'other_knockout'
       END AS stage_category,
       count(*) AS matches_played,
       count(*) FILTER (result = 'W') AS wins,
       count(*) FILTER (result = 'D') AS draws,
       count(*) FILTER (result = 'L') AS losses,
       sum(goals_scored)::BIGINT AS goals_scored,
       sum(goals_conceded)::BIGINT AS goals_conceded,
       sum(points)::BIGINT AS points,
       count(DISTINCT tournament_name) AS tournaments_at_stage,
       round(1000 * wins / count(*)) / 10 AS win_rate,
       round(100 * sum(goals_scored) / count(*)) / 100 AS goals_per_match,
       round(100 * sum(goals_conceded) / count(*)) / 100 AS goals_conceded_per_match
FROM team_matches
GROUP BY team, team_code, stage_category
