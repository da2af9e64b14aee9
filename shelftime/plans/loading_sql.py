"""DuckDB SQL equivalents of the jobs in ``loading``."""

from shelftime.plans.common_sql import format_each
from shelftime.schema import BOOLEAN_COLUMNS, LISTING_COLUMNS, NUMBER_COLUMNS
from shelftime.sources.csv_records import MISSING_MARKS

_INTEGER_PATTERN = "' *[+-]?[0-9]+ *'"
_NUMBER_PATTERN = r"' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'"


def _parse_integer(expr: str) -> str:
    return f"IF(regexp_full_match({expr}, {_INTEGER_PATTERN}), try_cast({expr} AS BIGINT), NULL)"


def _cast_column(name: str) -> str:
    if name in NUMBER_COLUMNS:
        return f"IF(regexp_full_match({name}, {_NUMBER_PATTERN}), try_cast({name} AS DOUBLE), NULL)"
    if name in BOOLEAN_COLUMNS:
        return f"CASE lower({name}) WHEN 'true' THEN true WHEN 'false' THEN false END"
    return name


_TEXT_FIELDS = ", ".join(
    f"IF(fields[{index}] IN {MISSING_MARKS}, NULL, fields[{index}]) AS {name}"
    for index, name in enumerate(LISTING_COLUMNS, start=2)
)

EXPORTS = f"""records AS (
    SELECT *, {_parse_integer("fields[1]")} AS id FROM (
        SELECT *, list_transform(
            regexp_extract_all(',' || raw_text, ',("(?:[^"]|"")*"|[^,]*)', 1),
            lambda field: IF(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
        ) AS fields
        FROM export_records
    )
), text_listings AS (
    SELECT record_id, dataset AS split, id, {_TEXT_FIELDS} FROM records
    WHERE dataset IN ('train', 'test') AND record_no != 0 AND len(fields) <= 31 AND id IS NOT NULL
), loaded_listings AS (
    SELECT record_id, split, id, {", ".join(f"{_cast_column(n)} AS {n}" for n in LISTING_COLUMNS)}
    FROM text_listings
), loaded_labels AS (
    SELECT record_id, file_name, id, {_parse_integer("fields[2]")} AS delai_vente FROM records
    WHERE dataset = 'target' AND record_no != 0
    QUALIFY max(len(fields)) OVER (PARTITION BY file_name) <= 2 AND id IS NOT NULL
)"""

LOAD_LISTING_CSV = f"WITH {EXPORTS} SELECT * FROM loaded_listings"

LOAD_LABEL_CSV = f"WITH {EXPORTS} SELECT * FROM loaded_labels"

CSV_LOAD_AUDIT = f"""
WITH {EXPORTS}, classified AS (
    SELECT *, IF(dataset = 'target', 2, 31) AS expected, CASE
        WHEN record_no = 0 THEN NULL
        WHEN raw_text = '' THEN 'empty'
        WHEN len(fields) > expected THEN 'too_long'
        WHEN id IS NULL THEN 'bad_id'
        WHEN len(fields) < expected THEN 'short'
        ELSE 'complete' END AS kind
    FROM records
)
SELECT dataset, file_name, count(kind) AS n_records,
    count(*) FILTER (kind = 'empty') AS n_empty,
    count(*) FILTER (kind = 'too_long') AS n_too_long,
    count(*) FILTER (kind = 'bad_id') AS n_bad_id,
    count(*) FILTER (kind = 'short') AS n_short,
    count(*) FILTER (kind = 'complete') AS n_complete,
    min(record_no) FILTER (kind = 'too_long') AS first_too_long
FROM classified GROUP BY dataset, file_name
"""

INFER_CSV_TYPES = f"""
WITH {EXPORTS}
SELECT split, column_name, count(*) - count(field) AS n_missing, count(field) AS n_present,
    count(*) FILTER (regexp_full_match(field, {_NUMBER_PATTERN})) AS n_number,
    count(*) FILTER (regexp_full_match(field, {_INTEGER_PATTERN})) AS n_integer,
    count(*) FILTER (lower(field) IN ('true', 'false')) AS n_boolean,
    CASE
        WHEN n_integer = count(*) THEN 'bigint'
        WHEN n_number = n_present THEN 'double'
        WHEN n_boolean = n_present THEN 'boolean'
        ELSE 'string' END AS inferred_type
FROM text_listings UNPIVOT INCLUDE NULLS (field FOR column_name IN ({format_each("{0}", LISTING_COLUMNS)}))
GROUP BY split, column_name
"""
