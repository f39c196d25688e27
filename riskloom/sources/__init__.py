"""Readers and writers for input tables, CSV folders, stored tables, databases and scratch space."""
