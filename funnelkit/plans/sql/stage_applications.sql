SELECT * FROM stg_apps
