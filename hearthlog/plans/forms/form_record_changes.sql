SELECT irc, hhid, study_event, version_no, column_name, file_path,
       lag(cell) OVER (PARTITION BY irc, hhid, study_event, column_name ORDER BY version_no) AS old_cell,
       cell AS new_cell,
       CASE WHEN old_cell IS NULL THEN 'filled' WHEN new_cell IS NULL THEN 'cleared' ELSE 'edited' END AS change_kind
FROM form_cells
QUALIFY version_no > 1 AND old_cell IS DISTINCT FROM new_cell
