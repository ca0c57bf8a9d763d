"""Loading base tables, publishing results and reading them back."""
