"""DataFrame operators: scoring, feed selection, versions, pages, review lines, reports."""
