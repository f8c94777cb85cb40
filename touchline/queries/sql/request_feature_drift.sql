-- uses: outcome_training_set
WITH trained AS (
    FROM (
        SELECT COLUMNS('^(home_|away_|total_|h2h_)')::DOUBLE
        FROM outcome_training_set WHERE split = 'train'
    )
    UNPIVOT (value FOR feature IN (COLUMNS(*)))
), ranked AS (
    SELECT *, count(*) OVER (PARTITION BY feature ORDER BY value) AS reached,
           count(*) OVER (PARTITION BY feature) AS total
    FROM trained
), cut_points AS (
    SELECT feature, list(DISTINCT cut) AS cuts
    FROM (
        SELECT feature, min(value) AS cut
        FROM ranked, range(1, 10) AS tenths(k) WHERE 10 * reached >= k * total GROUP BY feature, k
    )
    GROUP BY feature
), baseline AS (
    SELECT feature, cuts, min(value) AS lowest, max(value) AS highest,
           list(len([c FOR c IN cuts IF c < value])) AS trained_bins
    FROM trained JOIN cut_points USING (feature)
    GROUP BY feature, cuts
), sent AS (
    SELECT row_number() OVER () AS record_id, *
    FROM (
        SELECT requested_at::DATE AS request_date,
               unnest(if(json_valid(payload), payload, NULL) -> '$.dataframe_records[*]') AS record
        FROM (SELECT DISTINCT * FROM scoring_requests)
    )
), usable AS (
    SELECT request_date, feature, cuts, lowest, highest,
           try_cast(record ->> feature AS DOUBLE) AS value
    FROM sent, baseline
    QUALIFY count_if(json_type(record, '$.' || feature) IN ('DOUBLE', 'BIGINT', 'UBIGINT'))
        OVER (PARTITION BY record_id) = 11
), daily AS (
    SELECT request_date, feature, count(*) AS records,
           count(*) FILTER (value NOT BETWEEN lowest AND highest) AS out_of_range,
           list(len([c FOR c IN cuts IF c < value])) AS sent_bins
    FROM usable
    GROUP BY request_date, feature
)
SELECT request_date, feature, records, out_of_range, sum((r - t) * ln(r / t)) AS psi
FROM (
    SELECT request_date, feature, records, out_of_range,
           greatest(len([b FOR b IN sent_bins IF b = bin]) / records, 0.0001) AS r,
           greatest(len([b FOR b IN trained_bins IF b = bin]) / len(trained_bins), 0.0001) AS t
    FROM daily JOIN baseline USING (feature), range(10) AS bins(bin)
)
GROUP BY request_date, feature, records, out_of_range
