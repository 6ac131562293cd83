"""Models, marts and reports composed from the operators."""
