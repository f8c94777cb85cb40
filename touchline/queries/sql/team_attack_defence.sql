-- uses: team_matches
SELECT team, team_code, count(*) AS matches_played,
       round(100 * sum(goals_scored) / count(*)) / 100 AS goals_per_match,
       round(100 * sum(goals_conceded) / count(*)) / 100 AS goals_conceded_per_match,
       dense_rank() OVER (ORDER BY goals_per_match DESC)::INT AS attack_rank,
       dense_rank() OVER (ORDER BY goals_conceded_per_match)::INT AS defence_rank
FROM team_matches
GROUP BY team, team_code
HAVING count(*) >= 5
