"""Jobs: one function per analysis, taking a session and the tables folder."""
