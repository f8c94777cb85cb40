-- uses: team_matches
SELECT team AS team_1, opponent AS team_2, count(*) AS total_meetings,
       count(*) FILTER (winner = team) AS team_1_wins,
       count(*) FILTER (winner = opponent) AS team_2_wins,
       count(*) FILTER (winner = 'Draw') AS draws,
       sum(goals_scored)::BIGINT AS team_1_total_goals,
       sum(goals_conceded)::BIGINT AS team_2_total_goals,
       min(match_date) AS first_meeting, max(match_date) AS last_meeting,
       count(DISTINCT tournament_name) AS tournaments_faced
FROM team_matches
WHERE team < opponent
GROUP BY team, opponent
