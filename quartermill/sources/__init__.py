"""Readers and writers for input folders, the provider API, warehouse tables and scratch storage."""
