"""Lazy DataFrame plans over an estate, grouped by subject. Writing the results is left to the jobs."""
