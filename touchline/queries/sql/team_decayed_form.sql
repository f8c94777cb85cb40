-- uses: team_matches
SELECT team, count(*) AS match_count, sum(weight) AS total_weight,
       weighted_avg(points, weight) AS points_per_match,
       weighted_avg(goals_scored, weight) AS goals_scored_per_match,
       weighted_avg(goals_conceded, weight) AS goals_conceded_per_match
FROM (SELECT *, pow(0.5, (DATE '2023-01-01' - match_date) / 3650) AS weight FROM team_matches)
WHERE match_date < DATE '2023-01-01'
GROUP BY team
