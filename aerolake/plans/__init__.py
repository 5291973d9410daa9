"""End-to-end flows over a lake of parquet tables: rounds, reruns, backfills, exports."""
