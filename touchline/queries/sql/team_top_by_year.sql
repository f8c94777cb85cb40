SELECT DISTINCT ON (year) year(match_date)::INT AS year, team_name, team_code,
       count(*) AS total_goals, count(DISTINCT match_id) AS matches_played
FROM goals
GROUP BY year, team_name, team_code
ORDER BY total_goals DESC, team_name NULLS LAST, team_code NULLS LAST
