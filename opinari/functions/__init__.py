"""Column expressions and vocabularies (themes, sentiment words, rules)."""
