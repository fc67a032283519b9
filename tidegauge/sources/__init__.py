"""Readers for stored tables, HTTP endpoints and their response payloads."""
