"""Readers and writers: tables, raw text feeds, collections and format copies."""
