"""Multi-step batch jobs that read from and write to caller-supplied paths and log their row counts."""
