"""Load-side operators: calendar, dimensions, sales intake, checks and run log."""
