"""Apply user deletion requests to the user dimension, downstream tables and raw tables."""
