"""Customer identity resolution across changed, shared, reused and mistyped email addresses."""
