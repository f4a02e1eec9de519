"""Readers for flight files, lookup files and stored tables; yearly staging and seed loading."""
