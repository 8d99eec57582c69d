"""Structured Streaming jobs that keep the season store, fixtures, prices, ratings and
value decisions current as landed rows arrive, with results equal to the batch jobs."""
