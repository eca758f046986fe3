"""Column expressions: timestamp arithmetic, strict parsing, mergeable statistics and clinical formulas."""
