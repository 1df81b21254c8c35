"""Generic DataFrame operators used by the election jobs."""
