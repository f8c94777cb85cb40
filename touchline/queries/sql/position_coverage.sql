-- uses: player_goals_tournament, player_bookings_tournament
-- uses: player_subs_tournament, player_pens_tournament
SELECT *, round(1000 * with_position / nullif(total_rows, 0)) / 10 AS coverage_pct
FROM (
    SELECT 'goals', count(*), count(position_name) FROM player_goals_tournament
    UNION ALL
    SELECT 'bookings', count(*), count(position_name) FROM player_bookings_tournament
    UNION ALL
    SELECT 'substitutions', count(*), count(position_name) FROM player_subs_tournament
    UNION ALL
    SELECT 'penalty_kicks', count(*), count(position_name) FROM player_pens_tournament
) AS counts(dataset, total_rows, with_position)
