"""Structured Streaming jobs for the keyed-in record feed and account requests."""
