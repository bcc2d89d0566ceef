"""End-to-end batch jobs and reports, grouped by domain."""
