"""Table scans, staging intake and writes."""
