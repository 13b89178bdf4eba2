"""Report and analysis plans: functions of DataFrames, plus job entry points of (spark, tables_dir)."""
