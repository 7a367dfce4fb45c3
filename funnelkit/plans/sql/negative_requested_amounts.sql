SELECT * FROM stg_apps WHERE requested_amount < 0
