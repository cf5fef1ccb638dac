"""DataFrame operators: cleansing, star schema, explorations, analyses, reports, quality checks."""
