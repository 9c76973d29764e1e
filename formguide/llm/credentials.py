"""Detect and redact credentials using regex patterns and proximity matching.

A credential has up to three parts: an identifier, a secret and an endpoint. Strong (high-confidence)
patterns are reported on their own. Weak ones, such as a username or a URL, are reported only
when an interval join finds a complementary part nearby in the same paragraph: a secret next to an
identifier or an endpoint. A bare token, which may just be a commit hash, pairs with identifiers
only. All text processing uses built-in Spark functions.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formguide.llm.frames import pack_passthrough_columns, unpack_with_results
from formguide.runtime import checkpoint, staged


@dataclass(frozen=True)
class CredentialPattern:
    """A regex for one part of a credential.

    The span is capture group 1, which must end the match. Spans under ``min_length`` are ignored.
    A pattern with ``completes`` set is reported on its own, unless it duplicates the span of an
    earlier pattern.
    """

    name: str
    role: str
    pattern: str
    min_length: int = 1
    is_strong: bool = False
    completes: bool = False


def _assignment_regex(names: str, value_regex: str, after_initial: str = "") -> str:
    # A leading character class lets the regex engine skip non-matching text much faster.
    initials = "".join(sorted({name[0] for name in names.split("|")}))
    suffixes = "|".join(f"(?<={name[0]}){name[1:]}" for name in names.split("|"))
    name_regex = f"[{initials}{initials.upper()}]{after_initial}(?i:{suffixes})"
    return rf"""{name_regex}["']? *[:=] *["']?({value_regex})"""


def _word_assignment_regex(names: str, value_regex: str) -> str:
    """Build an assignment regex whose name starts a word: ``db_pass``, ``dbPass``, not ``compass``."""
    return _assignment_regex(
        names, value_regex, after_initial="(?<![a-z]{2})(?<![A-Z].)"
    )


_SECRET_NAMES = "password|passwd|secret|token|api_?key"
# A quoted value ends at its closing quote; any other ends at whitespace or the next assignment.
_WHOLE_VALUE = (
    r"""(?<=")[^"\n]++(?=")|(?<=')[^'\n]++(?=')"""
    r"""|(?=[!-~])(?:[^\s"',;<]|'(?=\w)|[,;](?=[^\s"'])(?!\w++=))++"""
)

# Patterns for credentials in code, configuration and prose. This order breaks ties between spans
# with the same start offset.
CREDENTIAL_PATTERNS = (
    CredentialPattern(
        "assign",
        "secret",
        _assignment_regex(_SECRET_NAMES, "[A-Za-z0-9+/_.=-]+"),
        6,
        is_strong=True,
    ),
    CredentialPattern("access", "identifier", "(AKIA[A-Z0-9]{16,})", is_strong=True),
    CredentialPattern("hex", "token", "([0-9a-f]{24,})", is_strong=True),
    CredentialPattern(
        "value",
        "secret",
        _assignment_regex(_SECRET_NAMES, _WHOLE_VALUE),
        6,
        completes=True,
    ),
    CredentialPattern(
        "passcode",
        "secret",
        _word_assignment_regex("password|passwd|pass|pwd|pin", _WHOLE_VALUE),
    ),
    CredentialPattern(
        "base64", "token", "(?<![A-Za-z0-9+/])([A-Za-z0-9+/]{40})(?![A-Za-z0-9+/])"
    ),
    CredentialPattern("userinfo", "secret", r"://([^\s:/@]+:[^\s:/@]+)(?=@)"),
    CredentialPattern(
        "user",
        "identifier",
        _word_assignment_regex("user(?:name)?|login|client_?id", r"[\w.@+-]+"),
    ),
    CredentialPattern(
        "host",
        "endpoint",
        _word_assignment_regex("host(?:name)?|server|endpoint", r"[\w.-]++(?!://)"),
    ),
    CredentialPattern("url", "endpoint", r"://(?:[^\s/@]++@)?([\w.-]*\w(?::\d+)?)"),
)

# Pairs of roles that confirm each other when found nearby. Each pair is sorted alphabetically.
COMPLEMENTARY_PARTS = (
    ("endpoint", "secret"),
    ("identifier", "secret"),
    ("identifier", "token"),
)

_PARAGRAPH_BREAK = CredentialPattern("break", "break", r"(\n[ \t\r]*+\n)")

_SPANS_TYPE = "array<struct<kind: string, start: long, end: long, linked: boolean>>"
_CHUNK_SIZE = 1024


def _match_lengths(text: Column, pattern: CredentialPattern) -> Column:
    """Return the lengths of the preceding gap, the full match and the span for each match.

    Spark has no function for all match offsets, so they are derived from running sums of these.
    """
    regex = F.lit(pattern.pattern)

    def get_lengths(strings: Column) -> Column:
        return F.transform(strings, lambda s: F.length(s))

    lengths = F.arrays_zip(
        get_lengths(F.split(text, pattern.pattern)).alias("gap"),
        get_lengths(F.regexp_extract_all(text, regex, 0)).alias("matched"),
        get_lengths(F.regexp_extract_all(text, regex, 1)).alias("span"),
    )
    return F.when(F.regexp_like(text, regex), lengths)


def _find_candidates(scanned_df: DataFrame) -> DataFrame:
    """Return candidates with ``match_start``, ``start``, ``end`` and paragraph index ``scope``."""
    patterns = [*CREDENTIAL_PATTERNS, _PARAGRAPH_BREAK]
    metadata_cols = {
        field: F.lit([getattr(pattern, field) for pattern in patterns])[F.col("kind")]
        for field in ("name", "role", "min_length", "is_strong", "completes")
    }
    matches_df = (
        scanned_df.selectExpr("row", "posexplode(steps) AS (kind, steps)")
        .selectExpr("row", "kind", "posexplode(steps) AS (number, step)")
        .where("step.matched IS NOT NULL")
        .repartition("row")
    )
    end = F.expr(
        "sum(step.gap + step.matched) OVER (PARTITION BY row, kind ORDER BY number)"
    )
    offsets_df = matches_df.withColumns(
        {"end": end, "start": end - F.col("step.span"), **metadata_cols}
    )
    scope = F.count_if(F.col("role") == "break").over(
        Window.partitionBy("row").orderBy("start")
    )
    candidates_df = offsets_df.withColumn("scope", scope).where(
        "role != 'break' AND step.span >= min_length"
    )
    offset_cols = [F.expr("end - step.matched AS match_start"), "start", "end"]
    return candidates_df.select(
        "row", "scope", "kind", *metadata_cols, *offset_cols
    ).drop("min_length")


def _find_linked_candidates(candidates_df: DataFrame, max_gap: int) -> DataFrame:
    """Return candidates with a complementary part within ``max_gap`` characters in their paragraph.

    The interval join runs as an equi-join on bins of that width, each holding few candidates.
    """
    bin_width = max_gap + 1
    bins_expr = f"explode(array(end DIV {bin_width}, end DIV {bin_width} + 1)) AS bin"
    left_df = candidates_df.selectExpr("row", "scope", "struct(*) AS a", bins_expr)
    right_df = candidates_df.selectExpr(
        "row", "scope", "struct(*) AS b", f"start DIV {bin_width} AS bin"
    )
    roles = F.sort_array(F.array("a.role", "b.role"))
    pairs_df = (
        left_df.join(right_df, ["row", "scope", "bin"])
        .where(f"b.start - a.end BETWEEN 0 AND {max_gap}")
        .where(roles.isin([F.lit(list(pair)) for pair in COMPLEMENTARY_PARTS]))
    )
    linked_df = pairs_df.selectExpr("inline(array(a, b))")
    return linked_df.select(
        "row", "kind", "start", F.lit(True).alias("linked")
    ).distinct()


def _scan(
    docs: DataFrame, keep: list[str] | None, max_gap: int, whole_matches: bool = False
) -> DataFrame:
    """Return each row's packed passthrough columns and its credential ``spans``."""
    lengths = F.array(
        *(
            _match_lengths(F.col("text"), pattern)
            for pattern in [*CREDENTIAL_PATTERNS, _PARAGRAPH_BREAK]
        )
    )
    scanned_df = checkpoint(
        pack_passthrough_columns(
            docs, keep, row=F.monotonically_increasing_id(), steps=lengths
        )
    )
    has_candidates = F.expr(
        f"exists(slice(steps, 1, {len(CREDENTIAL_PATTERNS)}), found -> found IS NOT NULL)"
    )
    candidates_df = staged(_find_candidates(scanned_df.where(has_candidates)))

    findings_df = candidates_df.join(
        _find_linked_candidates(candidates_df, max_gap),
        ["row", "kind", "start"],
        "left",
    )
    # Drop weak matches that duplicate the span of an earlier pattern.
    first_kind = F.min("kind").over(Window.partitionBy("row", "start", "end"))
    findings_df = findings_df.withColumn("is_new", F.col("kind") == first_kind)
    findings_df = findings_df.where("is_strong OR (linked OR completes) AND is_new")
    if whole_matches:
        findings_df = findings_df.withColumn(
            "start", F.expr("if(is_strong, match_start, start)")
        )
    sorted_expr = "sort_array(collect_list(struct(start, kind, name, end, linked <=> true AS linked)))"
    spans = F.expr(
        f"transform({sorted_expr}, s -> struct(s.name, s.start, s.end, s.linked))"
    )
    spans_df = findings_df.groupBy("row").agg(spans.alias("spans"))

    empty_spans = F.array().cast(_SPANS_TYPE)
    joined_df = scanned_df.where(has_candidates).join(spans_df, "row", "left")
    return joined_df.select(
        "carried",
        F.coalesce(joined_df.spans.cast(_SPANS_TYPE), empty_spans).alias("spans"),
    ).union(scanned_df.where(~has_candidates).select("carried", empty_spans))


def find_credentials(
    docs: DataFrame, max_gap: int = 200, whole_matches: bool = False
) -> DataFrame:
    """Return one row per document with its ``doc_id`` and credential ``spans``, sorted by start.

    Each span has a name from ``CREDENTIAL_PATTERNS``, a ``start`` and an exclusive ``end`` in code
    points, and is ``linked`` if a complementary part is within ``max_gap`` characters. Each pattern
    yields its leftmost non-overlapping matches, but spans from different patterns may overlap. The
    span of an assignment is its value. With ``whole_matches``, strong patterns span the full match.

    Null and empty texts have no spans, and long texts are scanned in full. Rows are scanned
    independently, even with duplicate or null ids. Other columns are ignored. Empty input gives
    empty output.
    """
    return unpack_with_results(
        _scan(docs, ["doc_id"], max_gap, whole_matches), spans=F.col("spans")
    )


def _redact_spans(text: Column, spans: Column, placeholder: str) -> Column:
    """Replace each run of overlapping or adjacent spans in ``text`` with one placeholder."""
    # With starts and ends sorted independently, the text to keep runs from an end to the next start.
    ends = F.array_prepend(F.sort_array(spans.end), 0)
    starts = F.array_append(F.sort_array(spans.start), F.length(text))

    def redact_chunks(chunks: Column) -> Column:
        # substring() scans from the start of its input, so pass it only the chunks it needs.
        def extract_gap(start: Column, end: Column) -> Column:
            indices = F.sequence(
                (start / _CHUNK_SIZE).cast("int"), (end / _CHUNK_SIZE).cast("int")
            )
            chunk_text = F.array_join(
                F.transform(indices, lambda index: F.get(chunks, index)), ""
            )
            gap = F.substring(chunk_text, start % _CHUNK_SIZE + 1, end - start)
            return F.when(
                (start < end) | (start == end) & start.isin(0, F.length(text)), gap
            )

        return F.array_join(F.zip_with(ends, starts, extract_gap), placeholder)

    chunks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_CHUNK_SIZE}}}+"), 0)
    return F.transform(F.array(chunks), redact_chunks)[0]


def redact_credentials(
    docs: DataFrame,
    max_gap: int = 200,
    placeholder: str = "<redacted>",
    length_column: str | None = None,
) -> DataFrame:
    """Redact the spans detected by ``find_credentials``, keeping all rows and columns of ``docs``.

    Overlapping or adjacent spans share one placeholder. If given, ``length_column`` is updated to
    the redacted text's character count. Rows without spans, including null texts, are unchanged.
    """
    original_row = F.col("carried")
    spans = F.col("spans")
    redacted_text = _redact_spans(original_row["text"], spans, placeholder)
    redacted_row = original_row.withField("text", redacted_text)
    if length_column in docs.columns:
        length = F.length(redacted_text).cast(docs.schema[length_column].dataType)
        redacted_row = redacted_row.withField(length_column, length)
    output_row = F.when(F.size(spans) > 0, redacted_row).otherwise(original_row)
    return unpack_with_results(
        _scan(docs, None, max_gap).select(output_row.alias("carried"))
    )
