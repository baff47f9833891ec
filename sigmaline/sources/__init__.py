"""Decoders for the stored tables: readings, stream records, lake, limits,
collector CSV lines and alert envelopes."""
