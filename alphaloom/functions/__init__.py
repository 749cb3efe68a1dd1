"""Column expressions for identifier quoting, safe arithmetic, weekly calendars and rolling windows."""
