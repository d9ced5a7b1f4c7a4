"""Table-level operators reused across jobs; each returns a lazy DataFrame."""
