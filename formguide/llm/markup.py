"""Extract visible text and the declared language from raw HTML for language identification."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# An unclosed script, style or comment matches to the end of the page; an unclosed nav or footer
# does not match.
_HIDDEN = (
    r"(?is)<(script|style)(?=[\s/>]).*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)"
    r"|<(nav|footer)(?=[\s/>])(?:[^<]++|<(?!/?\2[\s/>]))*+</\2\s*>"
)
_TAG_OR_ENTITY = r"<[^<>]*>|&#?\w+;"
_DECLARATIONS = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?([\w-]+)""",
    r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?([\w-]+)""",
)


def visible_text(html: Column) -> Column:
    """Strip tags, entities, comments, and script, style, nav and footer elements from HTML."""
    return F.regexp_replace(F.regexp_replace(html, _HIDDEN, " "), _TAG_OR_ENTITY, " ")


def declared_language(html: Column) -> Column:
    """Return the ``<html lang>`` value, falling back to the Content-Language meta tag, then null."""
    candidates = (
        F.nullif(F.regexp_extract(html, pattern, 1), F.lit(""))
        for pattern in _DECLARATIONS
    )
    return F.coalesce(*candidates)
