"""Readers for the input tables and line sources, batch and streaming."""
