WITH named AS (
    SELECT file_path, row_no, cell,
           replace(column_name || if(regexp_matches(column_name, '_v[0-9]$'), '', '_v1'), 'countinue', 'continue')
               AS field_name,
           regexp_extract(field_name, '(^[^_]+)_([^0-9]+)([0-9]+)?_v([0-9]+$)', ['form', 'field', 'slot', 'copy'])
               AS parts
    FROM form_cells
    WHERE cell IS NOT NULL
      AND regexp_matches(column_name, 'h40_.*(visit|time|date|dot|area|stove)')
      AND NOT regexp_matches(column_name, 'complete|problem|action|other|add|h40_date')
)
SELECT file_path, row_no, field_name, parts.form AS form_code, parts.field AS field,
       try_cast(parts.slot AS INT) AS slot, try_cast(parts.copy AS INT) AS crf_copy, cell
FROM named
