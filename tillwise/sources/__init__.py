"""Readers and writers: tables, CSV exports, JSON requests and scratch storage."""
