"""Readers and writers: input tables, envelopes, the versioned store."""
