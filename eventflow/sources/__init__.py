"""Readers and writers: tables, text, CSV, topics, databases and stores."""
