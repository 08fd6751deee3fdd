"""Ingestion: fetch pages, consolidate files and load documents into a warehouse."""
