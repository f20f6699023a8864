"""Staff data: the employee database, rosters, pay analysis and the retention purge."""
