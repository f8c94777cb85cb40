SELECT DISTINCT ON (player_id) player_id, if(female = 1, 'Female', 'Male') AS gender
FROM players
ORDER BY key_id DESC
