SELECT folder, try_cast(cells[list_position(header, 'id')] AS BIGINT) AS id,
       cells[list_position(header, 'campaign')] AS campaign,
       cells[list_position(header, 'dot_name')] AS dot_name,
       cells[list_position(header, 'mission_name')] AS mission_name,
       cells[list_position(header, 'creator_username')] AS creator_username
FROM logger_records
WHERE file_name = 'missions.csv' AND row_no > 0
  AND regexp_full_match(cells[list_position(header, 'id')], '[0-9]{1,18}')
QUALIFY row_no = min(row_no) OVER (PARTITION BY folder, id)
