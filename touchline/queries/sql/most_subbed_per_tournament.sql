SELECT tournament_id, direction, player_id, sum(flag)::BIGINT AS times
FROM substitutions
UNPIVOT (flag FOR direction IN (going_off AS "off", coming_on AS "on"))
WHERE tournament_id IS NOT NULL AND player_id IS NOT NULL
GROUP BY tournament_id, direction, player_id
QUALIFY times > 0 AND times = max(times) OVER (PARTITION BY tournament_id, direction)
