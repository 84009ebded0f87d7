"""Readers for source files: member feed, redemption feed and country mapping."""
