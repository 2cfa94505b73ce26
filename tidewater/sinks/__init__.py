"""Writers: topic logs, bucketed text files, per-task writers, databases."""
