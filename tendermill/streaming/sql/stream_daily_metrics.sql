SELECT * FROM $incremental_daily_metrics
