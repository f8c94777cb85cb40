-- uses: _matches
SELECT match_id, match_date, home_team, away_team, home_goals, away_goals, ingested_at, winner,
       match_outcome
FROM _matches
