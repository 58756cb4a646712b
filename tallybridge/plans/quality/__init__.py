"""Data quality: the scorecard, user-defined checks, profiling and failed-record reports."""
