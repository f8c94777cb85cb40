-- uses: match_features
SELECT match_id, match_date, if(year(match_date) < 2014, 'train', 'test') AS split,
       COLUMNS('_form_|_days_rest|meetings|h2h_'),
       ['home_win', 'draw', 'away_win'][strpos('WDL', home_result)] AS target_label,
       (strpos('WDL', home_result) - 1)::INT AS target_encoded
FROM match_features
WHERE COLUMNS('_form_|_days_rest|meetings|h2h_') IS NOT NULL
