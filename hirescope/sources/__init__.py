"""Reading tables and raw landed files."""
