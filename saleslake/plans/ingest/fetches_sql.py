"""DuckDB SQL helpers for selecting usable fetches and extracting typed values from JSON."""


def text(document: str, field: str) -> str:
    """Return SQL that extracts a top-level field as text."""
    return f"({document} ->> '$.{field}')"


def number(document: str, field: str) -> str:
    """Return SQL that parses a top-level field, quoted or not, as a finite number, or else null."""
    value = f"try_cast({text(document, field)} AS DOUBLE)"
    return f"if(isfinite({value}), {value}, NULL)"


def day(document: str, field: str) -> str:
    """Return SQL that parses a top-level field as a valid yyyy-MM-dd date, or else null."""
    value = text(document, field)
    return rf"if(regexp_full_match({value}, '\d\d\d\d-\d\d-\d\d'), try_cast({value} AS DATE), NULL)"


FETCHES_CTE = """
    fetches AS (
        SELECT *, coalesce(json_type(doc) = 'OBJECT' AND len(json_keys(doc)) > 0, false) AS usable
        FROM (SELECT *, if(json_valid(body), body, NULL)::JSON AS doc FROM source_documents)
    ),
    contents AS (
        SELECT *, json_normalize(doc)::VARCHAR AS content FROM fetches WHERE usable
        QUALIFY fetch_id = max(fetch_id) OVER (PARTITION BY doctype, creationdate, name)
    ),
    newest_contents AS (
        FROM contents QUALIFY creationdate = max(creationdate) OVER (PARTITION BY doctype)
    )
"""
