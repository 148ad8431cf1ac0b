"""Where data comes from and goes to: topics, stored tables, export files and CSV exports."""
