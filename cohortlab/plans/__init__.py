"""Jobs bound to the tables of a data folder: functions of (spark, data_dir)."""
