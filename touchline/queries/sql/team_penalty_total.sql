SELECT team_name, team_code, count(*) AS total_penalties,
       count(*) FILTER (converted = 1) AS penalties_scored,
       total_penalties - penalties_scored AS penalties_missed,
       count(DISTINCT match_id) AS matches_played,
       round(100 * penalties_scored / count(*)) / 100 AS penalty_conversion_rate,
       round(100 * count(*) / nullif(matches_played, 0)) / 100 AS penalties_per_match,
       dense_rank() OVER (ORDER BY count(*) DESC)::INT AS penalty_rank,
       if(penalty_rank = 1, 'Yes', 'No') AS is_most_penalty_team
FROM penalty_kicks
GROUP BY team_name, team_code
