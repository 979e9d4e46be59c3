"""Reference SQL (DuckDB dialect) for the word-count jobs over ``text_lines``."""

# Tokens: split on ' ' only, trailing empty tokens dropped, '' gives [''].
TOKENS_CTE = r"""
toks AS (
  SELECT line_no,
         CASE WHEN line = '' THEN ['']
              WHEN regexp_replace(line, ' +$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(line, ' +$', ''), ' ') END AS t
  FROM text_lines),
token_rows AS (
  SELECT line_no, CAST(generate_subscripts(t, 1) - 1 AS INTEGER) AS position, unnest(t) AS word FROM toks)
"""

TOKENIZE_LINES_SQL = f"""
WITH {TOKENS_CTE}
SELECT line_no, position, word FROM token_rows
"""

BATCH_WORD_COUNT_SQL = f"""
WITH {TOKENS_CTE}
SELECT word, count(*) AS cnt FROM token_rows GROUP BY word
"""

RUNNING_WORD_COUNT_SQL = f"""
WITH {TOKENS_CTE}
SELECT line_no, position, word,
       count(*) OVER (PARTITION BY word ORDER BY line_no, position ROWS UNBOUNDED PRECEDING) AS cnt
FROM token_rows WHERE word <> ''
"""
