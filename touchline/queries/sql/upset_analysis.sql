-- uses: team_matches
WITH careers AS (
    SELECT team, round(1000 * count(*) FILTER (result = 'W') / count(*)) AS tenths
    FROM team_matches
    GROUP BY team
)
SELECT match_id, match_date, tournament_name, stage_name, era, home_team, away_team, home_goals,
       away_goals, winner,
       if(home.tenths >= away.tenths, home_team, away_team) AS favorite,
       if(home.tenths >= away.tenths, away_team, home_team) AS underdog,
       home.tenths / 10 AS home_career_win_rate, away.tenths / 10 AS away_career_win_rate,
       abs(home.tenths - away.tenths) / 10 AS win_rate_gap,
       ['0-5%', '5-10%', '10-20%', '20-30%', '30%+'][
           1 + len([b FOR b IN [50, 100, 200, 300] IF b < abs(home.tenths - away.tenths)])
       ] AS gap_bucket,
       winner = underdog AND win_rate_gap > 0 AS is_upset, winner = 'Draw' AS is_draw
FROM _matches
JOIN careers AS home ON home.team = home_team
JOIN careers AS away ON away.team = away_team
