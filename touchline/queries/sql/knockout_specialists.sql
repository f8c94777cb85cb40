-- uses: stage_performance
SELECT team, sum(matches_played)::BIGINT AS knockout_matches, sum(wins)::BIGINT AS knockout_wins,
       round(1000 * knockout_wins / knockout_matches) / 10 AS knockout_win_rate
FROM stage_performance
WHERE stage_category IN ('quarter_final', 'semi_final', 'final') AND matches_played >= 5
GROUP BY team
ORDER BY knockout_win_rate DESC, team
LIMIT 10
