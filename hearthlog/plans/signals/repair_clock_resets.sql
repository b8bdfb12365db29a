WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY mission_id ORDER BY line_no) AS place, ts < '2001-01-01' AS is_reset
    FROM parse_readings LEFT JOIN (${sampling_steps(parse_readings)}) USING (mission_id)
), anchored AS (
    SELECT *, if(NOT is_reset, epoch_us(ts) - step * place, NULL) AS origin FROM placed
), proposed AS (
    SELECT *, step * place + coalesce(
               last(origin IGNORE NULLS) OVER (PARTITION BY mission_id ORDER BY place),
               last(origin IGNORE NULLS) OVER (PARTITION BY mission_id ORDER BY place DESC)) AS us
    FROM anchored
)
SELECT mission_id, line_no, ts, temp_c,
       CASE WHEN NOT is_reset THEN ts
            WHEN is_reset AND us >= epoch_us(DATE '2001-01-01') AND us < epoch_us(DATE '10000-01-01')
            THEN make_timestamp(us::BIGINT) END AS repaired_ts,
       CASE WHEN ts IS NULL THEN 'no_time' WHEN NOT is_reset THEN 'sound'
            WHEN repaired_ts IS NULL THEN 'unrepaired' ELSE 'repaired' END AS outcome
FROM proposed
