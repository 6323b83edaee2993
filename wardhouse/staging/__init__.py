"""Stage raw feeds as clean, typed tables and report on dropped records."""
