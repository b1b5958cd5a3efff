TRY_CAST(regexp_extract(time_control, '^[[:space:]]*(-?[0-9]+)[[:space:]]*\+', 1) AS INTEGER)
