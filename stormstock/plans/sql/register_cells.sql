SELECT row_id, ifnull(COLUMNS(* EXCLUDE (row_id)), '') AS '\0'
FROM facility_rows
