"""File-based batch jobs and incremental table updates."""
