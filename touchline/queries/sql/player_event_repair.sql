WITH all_events AS (
    SELECT DISTINCT dataset, key_id, player_id, tournament_id, team_name, family_name, given_name,
           player_id || tournament_id || team_name IS NOT NULL AS usable
    FROM (
        SELECT 'goals' AS dataset, * FROM goals
        UNION ALL BY NAME SELECT 'bookings' AS dataset, * FROM bookings
        UNION ALL BY NAME SELECT 'substitutions' AS dataset, * FROM substitutions
        UNION ALL BY NAME SELECT 'penalty_kicks' AS dataset, * FROM penalty_kicks
    )
), renamed AS (
    SELECT e.*, trim(team_name, ' ') AS team,
           if(p.key_id IS NULL, max(e.family_name) OVER own, p.family_name) AS family,
           if(p.key_id IS NULL, max(e.given_name) OVER own, p.given_name) AS given
    FROM all_events AS e
    LEFT JOIN (SELECT DISTINCT ON (player_id) * FROM players ORDER BY key_id DESC) AS p
        ON p.player_id = e.player_id
    WHERE usable
    WINDOW own AS (PARTITION BY e.player_id)
)
SELECT * EXCLUDE (usable), 'quarantined' AS status FROM all_events WHERE NOT usable
UNION ALL
SELECT dataset, key_id, player_id, tournament_id, team, family, given,
       if(team <> team_name OR family IS DISTINCT FROM family_name
              OR given IS DISTINCT FROM given_name,
          'repaired', 'unchanged')
FROM renamed
