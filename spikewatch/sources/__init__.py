"""Readers and writers for log directories, the event table, the alert table and archives."""
