"""Named jobs: labels for untagged posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerpulse.operators.labels import infer_labels
from tickerpulse.plans.common import posts, table
from tickerpulse.plans.ingest import RESPONSE_POSTS_SQL
from tickerpulse.sources.responses import flatten_responses


def label_untagged_posts(spark: SparkSession, root: str) -> DataFrame:
    """A bullish or bearish label for each post that its author left untagged."""
    return infer_labels(posts(spark, root), flatten_responses(table(spark, root, "responses")))


# Reference SQL (DuckDB) for the job above, over views named after the tables.
INFERRED_LABELS_SQL = f"""
WITH stored AS (
  SELECT symbol, id, any_value(body) AS body, any_value(sentiment['class']) AS class FROM messages GROUP BY symbol, id),
landed AS (
  SELECT p.symbol, p.id, arg_min(struct_pack(b := p.body), (r.fetched_at, r.response_id, p.pos)).b AS body,
         bool_or(p.sentiment_class IS NOT NULL) AS tagged
  FROM ({RESPONSE_POSTS_SQL}) p JOIN responses r ON r.response_id = p.response_id
  WHERE p.id IS NOT NULL GROUP BY p.symbol, p.id),
untagged AS (
  SELECT symbol, id, body FROM stored WHERE class IS NULL
  UNION ALL
  SELECT symbol, id, body FROM landed l WHERE NOT tagged
    AND NOT EXISTS (SELECT 1 FROM stored s WHERE s.symbol = l.symbol AND s.id = l.id)),
tagged AS (SELECT lower(class) = 'bullish' AS bull, body FROM stored WHERE lower(class) IN ('bullish', 'bearish')),
totals AS (SELECT CAST(count_if(bull) AS DOUBLE) AS p, CAST(count_if(NOT bull) AS DOUBLE) AS q FROM tagged),
weights AS (
  SELECT word, ln((1 + count_if(bull)) / (2 + any_value(p))) - ln((1 + count_if(NOT bull)) / (2 + any_value(q))) AS weight
  FROM (SELECT bull, unnest(list_distinct(string_split_regex(lower(body), '[ \\t\\r\\n]+'))) AS word FROM tagged), totals
  WHERE word <> '' GROUP BY word),
scores AS (
  SELECT u.symbol, u.id, any_value(ln((1 + p) / (1 + q))) + coalesce(sum(weight), 0) AS score
  FROM untagged u CROSS JOIN totals
  LEFT JOIN (SELECT symbol, id, unnest(list_distinct(string_split_regex(lower(body), '[ \\t\\r\\n]+'))) AS word
             FROM untagged) w ON w.symbol = u.symbol AND w.id = u.id
  LEFT JOIN weights ON weights.word = w.word
  GROUP BY u.symbol, u.id)
SELECT symbol, id, score,
       CASE WHEN score > 1e-9 THEN 'bullish' WHEN score < -1e-9 THEN 'bearish' ELSE 'neither' END AS label
FROM scores"""
