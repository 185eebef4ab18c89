"""Readers for ingested tables, forms and raw pages, and writers for tables, reports and file trees."""
