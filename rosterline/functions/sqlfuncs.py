"""The library's core expressions as SQL functions, for use from ``spark.sql``.

Each is a SQL function whose body is a built-in expression, so it is inlined into the
plan and compiled like any other expression.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Name, signature and body of each function.
FUNCTIONS = {
    "array_merge_unique": (
        "a ARRAY<STRING>, b ARRAY<STRING>", "ARRAY<STRING>",
        "array_sort(array_distinct(filter(concat(coalesce(a, array()), coalesce(b, array())), "
        "x -> x IS NOT NULL AND trim(x) <> '')))"),
    "name_trigrams": (
        "s STRING", "ARRAY<STRING>",
        "array_sort(array_distinct(flatten(transform(regexp_extract_all(lower(s), '[\\\\p{L}\\\\p{Nd}]+', 0), "
        "w -> transform(sequence(1, length(w) + 1), i -> substr(concat('  ', w, ' '), i, 3))))))"),
    "similarity": (
        "a STRING, b STRING", "DOUBLE",
        "CASE WHEN a IS NULL OR b IS NULL THEN NULL ELSE "
        "coalesce(try_divide(size(array_intersect(name_trigrams(a), name_trigrams(b))), "
        "size(name_trigrams(a)) + size(name_trigrams(b)) - size(array_intersect(name_trigrams(a), name_trigrams(b)))), "
        "0.0D) END"),
    "normalize_emails": (
        "s STRING", "ARRAY<STRING>",
        "array_sort(array_distinct(filter(transform(split(coalesce(s, ''), '\\\\s*[,;/]\\\\s*'), "
        "p -> lower(trim(p))), p -> p <> '')))"),
    "normalize_phones": (
        "s STRING", "ARRAY<STRING>",
        "array_sort(array_distinct(filter(transform(split(coalesce(s, ''), '\\\\s*[,;/]\\\\s*'), "
        "p -> regexp_replace(regexp_replace(trim(p), '(?is)(x|ext).*$', ''), '[^0-9]', '')), p -> p <> '')))"),
}


def register_functions(spark: SparkSession) -> list[str]:
    """Create the functions as temporary SQL functions of the session."""
    for name, (args, returns, body) in FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({args}) RETURNS {returns} RETURN {body}")
    return list(FUNCTIONS)
