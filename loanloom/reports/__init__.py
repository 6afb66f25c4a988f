"""Dashboard metrics computed from the loan book, which has one staged row per current loan."""
