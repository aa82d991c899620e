"""Customer behaviour models, trained with full scans of the customer table."""
