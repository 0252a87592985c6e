"""Readers for heartbeats, grids, engine records and the VIN rule file."""
