-- uses: player_goals_tournament
SELECT tournament_id, rank() OVER (PARTITION BY tournament_id ORDER BY num_goals DESC)::INT AS rank,
       player_id, if(given_name = 'not applicable', '', given_name || ' ') || family_name
           AS player_name,
       team_name, num_goals, position_code
FROM player_goals_tournament
QUALIFY rank <= 5
