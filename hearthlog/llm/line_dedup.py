"""Line-level deduplication: remove boilerplate, such as menus and licence notices, repeated across documents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthlog.llm.columns import ascii_lower
from hearthlog.operators.joins import join_on
from hearthlog.sources.scratch import stage

_ASCII_WHITESPACE = " \t\n\x0b\x0c\r"

# DuckDB query for a digest of the result at the default settings. Expects a `documents` table with unique ids.
LINE_DEDUP_SQL = r"""
    WITH lines AS (
        SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
        FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
    ), keyed AS (
        SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
        FROM lines
    ), judged AS (
        SELECT *, length(key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY key) AS dropped FROM keyed
    )
    SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
           sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
    FROM judged GROUP BY doc_id"""


def deduplicate_lines(
    docs: DataFrame, min_docs: int = 2, min_chars: int = 10, keep_first: bool = True
) -> DataFrame:
    """Remove duplicate lines, returning each row's `doc_id`, remaining `text`, original `n_lines` and `n_dropped`.

    Lines are compared after trimming ASCII whitespace and lowercasing A-Z. A line of at least `min_chars` characters
    found in at least `min_docs` documents is removed from all of them. With `keep_first`, the document with the
    lowest id retains it.

    A null text counts as one empty line. Rows with the same id, including null, count as one document, but each is
    rebuilt from its own text; null ids sort last. Other columns are ignored. Lines are shuffled as 128-bit hashes with
    their positions and counted by partial aggregation, so a line found in every document does not cause skew.
    """
    versioned_docs = docs.select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text")
    ).withColumn("version", F.xxhash64("text"))
    line_key = ascii_lower(F.col("line"))
    line_hashes = stage(
        versioned_docs.select(
            "doc_id",
            "version",
            F.posexplode(F.split("text", "\n")).alias("place", "line"),
        )
        .withColumn("line", F.btrim("line", F.lit(_ASCII_WHITESPACE)))
        .filter(F.length("line") >= min_chars)
        .select(
            "doc_id",
            "version",
            "place",
            F.xxhash64(line_key).alias("high"),
            F.xxhash64(F.lit(1), line_key).alias("low"),
        )
    )
    duplicate_hashes = stage(
        line_hashes.select("high", "low", "doc_id")
        .distinct()
        .groupBy("high", "low")
        .agg(F.count("*").alias("n_docs"), F.min("doc_id").alias("first_id"))
        .filter(F.col("n_docs") >= min_docs)
    )
    dropped_lines = line_hashes.join(duplicate_hashes, ["high", "low"]).filter(
        "NOT doc_id <=> first_id" if keep_first else "true"
    )
    dropped_positions = stage(
        dropped_lines.groupBy("doc_id", "version").agg(
            F.collect_set("place").alias("dropped")
        )
    )
    return (
        join_on(versioned_docs, dropped_positions, ["doc_id", "version"], "left")
        .select(
            "doc_id",
            F.split("text", "\n").alias("lines"),
            F.coalesce("dropped", F.array()).alias("dropped"),
        )
        .selectExpr(
            "doc_id",
            r"array_join(transform(array_except(sequence(0, size(lines) - 1), dropped), n -> lines[n]), '\n') AS text",
            "bigint(size(lines)) AS n_lines",
            "bigint(size(dropped)) AS n_dropped",
        )
    )
