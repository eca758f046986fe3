"""Reports on the raw tables, the datasets and the acute kidney injury (AKI) definitions."""
