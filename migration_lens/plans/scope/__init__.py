"""Resolve the scope requested in the input forms against the server listings."""
