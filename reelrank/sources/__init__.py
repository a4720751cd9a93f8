"""Readers and writers: text drops, log records, history lists and stores."""
