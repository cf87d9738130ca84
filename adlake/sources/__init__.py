"""Readers of the stored tables, landing folders and topics."""
