"""DataFrame operators: responses, extraction, pages, store reports and labels."""
