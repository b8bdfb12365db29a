WITH spelt AS (
    SELECT mission_id, line_no, ts_text, temp_c, ts AS read_ts,
           regexp_replace(ts_text, '^ *(\d{4})' || repeat('[-/.: T]?(\d\d)', 5), '\1-\2-\3T\4:\5:\6') AS standard
    FROM parse_readings JOIN raw_readings USING (mission_id, line_no)
), timed AS (
    SELECT *, coalesce(read_ts, ${instant(standard)}) AS ts,
           row_number() OVER (PARTITION BY mission_id ORDER BY line_no) AS place
    FROM spelt
), anchored AS (
    SELECT *, epoch_us(ts) - step * place AS origin FROM timed LEFT JOIN (${sampling_steps(timed)}) USING (mission_id)
), proposed AS (
    SELECT *, last(origin IGNORE NULLS) OVER (PARTITION BY mission_id ORDER BY place) AS earlier,
           last(origin IGNORE NULLS) OVER (PARTITION BY mission_id ORDER BY place DESC) AS later,
           if(2 * abs(earlier - later) >= step, NULL, coalesce(earlier, later) + step * place) AS us
    FROM anchored
)
SELECT mission_id, line_no, ts_text, temp_c,
       coalesce(ts, CASE WHEN us >= epoch_us(DATE '0001-01-01') AND us < epoch_us(DATE '10000-01-01')
                         THEN make_timestamp(us::BIGINT) END) AS recovered_ts,
       CASE WHEN ts IS NOT NULL THEN 'respelt' WHEN recovered_ts IS NULL THEN 'none' ELSE 'inferred' END AS method
FROM proposed
WHERE read_ts IS NULL
