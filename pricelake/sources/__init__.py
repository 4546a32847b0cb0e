"""Readers for stored tables and landed feed documents."""
