"""Readers and writers for the data lake layers and the warehouse."""
