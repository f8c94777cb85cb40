SELECT DISTINCT ON (player_id, tournament_id) player_id, tournament_id, position_name, position_code
FROM squads
ORDER BY key_id DESC
