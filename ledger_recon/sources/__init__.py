"""Readers for landed tables and uploaded workbooks."""
