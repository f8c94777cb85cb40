-- uses: team_matches
SELECT team, len(past) AS total_matches, past[1].match_id AS last_match_id,
       past[1].match_date AS last_match_date,
       list_sum([m.points FOR m IN past[:5]])::BIGINT AS form_5_points,
       round(1000 * len([m FOR m IN past[:5] IF m.points = 3]) / len(past[:5])) / 10
           AS form_5_win_rate,
       round(1000 * len([m FOR m IN past[:10] IF m.points = 3]) / len(past[:10])) / 10
           AS form_10_win_rate
FROM (
    SELECT team, list_reverse_sort(list(struct_pack(match_date, match_id, points))) AS past
    FROM team_matches
    GROUP BY team
)
