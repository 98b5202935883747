"""The analyses: functions from crash DataFrames to a result DataFrame."""
