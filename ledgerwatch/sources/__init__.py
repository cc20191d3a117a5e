"""Readers and writers: the transaction topic, branch CSV drops, the alert table and its cell store."""
