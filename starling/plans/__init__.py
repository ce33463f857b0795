"""Jobs that read and write: publishing, the daily job, history refresh, incremental refresh."""
