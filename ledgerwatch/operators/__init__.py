"""DataFrame transformations: validation, rules, reports and analyses."""
