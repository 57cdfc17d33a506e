"""DuckDB reference query for the word count job, run against the input tables."""

# Unicode lower-cases a dotted capital I to an i and a combining dot, but DuckDB's `lower` omits the dot.
WORD_COUNT = """
SELECT word, count(*) AS occurrences
FROM (SELECT unnest(regexp_extract_all(lower(replace(text, 'İ', 'i ')), '[a-z0-9_]+')) AS word FROM documents)
GROUP BY 1"""
