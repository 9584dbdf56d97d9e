"""Column expressions shared by all analyses, independent of the time zone and ANSI mode."""
