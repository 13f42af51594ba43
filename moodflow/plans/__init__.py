"""Jobs: the batch and incremental scoring jobs, the polling cycle, the post-version
table, and ready-to-run entry points over a folder of landed tables."""
