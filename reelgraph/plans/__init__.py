"""Runnable jobs: each function takes a session and the folder holding
the raw tables (``<data_dir>/<table>.parquet``) and returns the result
DataFrame, writing tables where the job publishes one."""
