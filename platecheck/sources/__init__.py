"""Where data comes from and goes to: landing tables, message topics, the
paged feed, and CSV exports."""
