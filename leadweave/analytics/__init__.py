"""Analytics built on the models: match quality, cohort trends and channel attribution."""
