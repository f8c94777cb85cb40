-- uses: outcome_training_set
WITH guesses AS (
    SELECT target_label AS truth,
           ['away_win', 'draw', 'home_win'][
               2 + sign(home_form_10_win_rate - away_form_10_win_rate)] AS guess
    FROM outcome_training_set
    WHERE split = 'test'
), classes AS (
    SELECT actual, count(*) FILTER (truth = actual) AS support,
           count(*) FILTER (truth = actual AND guess = 'home_win') AS predicted_home_win,
           count(*) FILTER (truth = actual AND guess = 'draw') AS predicted_draw,
           count(*) FILTER (truth = actual AND guess = 'away_win') AS predicted_away_win,
           coalesce(avg((truth = guess)::INT) FILTER (guess = actual), 0) AS "precision",
           coalesce(avg((truth = guess)::INT) FILTER (truth = actual), 0) AS recall,
           coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1,
           coalesce(avg((truth = guess)::INT), 0) AS accuracy
    FROM (SELECT unnest(['home_win', 'draw', 'away_win']) AS actual)
    LEFT JOIN guesses ON true
    GROUP BY actual
)
SELECT *, avg(f1) OVER () AS macro_f1,
       coalesce(sum(f1 * support) OVER () / nullif(sum(support) OVER (), 0), 0) AS weighted_f1
FROM classes
