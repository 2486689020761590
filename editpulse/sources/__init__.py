"""Readers and writers for captures, bronze directories, gold tables and shared scratch space."""
