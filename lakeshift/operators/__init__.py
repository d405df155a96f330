"""DataFrame-to-DataFrame operators: change capture, apply, constraints, layout."""
