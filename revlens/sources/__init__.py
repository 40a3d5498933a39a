"""Readers and writers: review exports, the message topic and layer tables."""
