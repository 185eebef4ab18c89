"""Crawl analysis: page contents, completeness and timing."""
