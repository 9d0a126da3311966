"""Readers of the raw store, Silver and relational Gold."""
