"""Readers and writers: input tables, XML dumps, the store and scratch space."""
