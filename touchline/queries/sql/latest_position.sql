SELECT DISTINCT ON (player_id) player_id, tournament_id, position_name, position_code
FROM squads
WHERE player_id IS NOT NULL
ORDER BY tournament_id DESC NULLS LAST, key_id DESC
