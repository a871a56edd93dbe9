"""Readers and writers for feeds, stored tables and message topics."""
