"""Readers for the event tables, message-topic archives and JDBC databases."""
