"""Column expressions. All are built-ins, and none depends on ANSI mode or the session time zone."""
