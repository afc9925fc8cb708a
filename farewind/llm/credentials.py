"""Detect secrets in text and link the parts of multipart credentials, using only DataFrame functions.

High-confidence matches are reported on their own. Weak matches, such as a short password, a username or a URL, are
common in ordinary text. They are reported only when an interval join finds a complementary match nearby in the same
paragraph: a secret for an identifier or endpoint, and vice versa.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_position,
    array_prepend,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    decode,
    encode,
    explode,
    floor,
    inline,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from farewind.llm.support.documents import (
    DOC_KEY,
    merge_spans,
    select_texts,
    join_findings,
)
from farewind.llm.support.staging import store_result, workspace


@dataclass(frozen=True)
class _DetectionRule:
    kind: str
    pattern: str
    is_secret: bool
    is_weak: bool


_ASSIGNMENT_OPERATOR = r"""["']?\x20*[:=]\x20*["']?"""
_TOKEN_CHAR = "[A-Za-z0-9+/_-]"
_URL_PART_CHAR = r"[^\s:/@]"

_ASSIGNMENT_RULE = _DetectionRule(
    "assign",
    rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT_OPERATOR}([A-Za-z0-9+/_.=-]+)",
    is_secret=True,
    is_weak=False,
)
# A value assigned to an ambiguous key such as "pwd" or "pin", or a password embedded in a URL.
_PASSCODE_RULE = _DetectionRule(
    "passcode",
    rf"(?i)(?<![a-z0-9])(?:(?:pwd|pin|pass(?:code|phrase)?){_ASSIGNMENT_OPERATOR}[^\s\"';,]++"
    rf"|(?<=:)(?<=://{_URL_PART_CHAR}{{1,64}}:){_URL_PART_CHAR}++(?=@))",
    is_secret=True,
    is_weak=True,
)
_RULES = (
    _ASSIGNMENT_RULE,
    _DetectionRule("access", "AKIA[A-Z0-9]{12,}", is_secret=False, is_weak=False),
    _DetectionRule("hex", "[0-9a-f]{32,}", is_secret=True, is_weak=False),
    _PASSCODE_RULE,
    # A token of at least 20 characters that contains digits, uppercase and lowercase letters.
    _DetectionRule(
        "key",
        rf"(?<![A-Za-z0-9+/_.-])(?={_TOKEN_CHAR}{{20}})(?={_TOKEN_CHAR}*[0-9])(?={_TOKEN_CHAR}*[A-Z])(?={_TOKEN_CHAR}*[a-z]){_TOKEN_CHAR}++=?=?",
        is_secret=True,
        is_weak=True,
    ),
    _DetectionRule(
        "identifier",
        rf"(?<![A-Za-z0-9])(?:(?i:user(?:_?name)?|login|uid|(?:client|app|account|tenant|key)_?s?id)"
        rf"{_ASSIGNMENT_OPERATOR}[\w.@-]++|ASIA[A-Z0-9]{{12,}}|(?<=://){_URL_PART_CHAR}++(?=:{_URL_PART_CHAR}++@))",
        is_secret=False,
        is_weak=True,
    ),
    _DetectionRule(
        "endpoint",
        rf"(?i)(?<![a-z0-9+])(?:[a-z0-9+]++://(?:[^\s/@]++@)?|(?:host(?:name)?|server|endpoint){_ASSIGNMENT_OPERATOR}(?!\w++://))"
        r"[\w.-]*\w(?::\d++)?",
        is_secret=False,
        is_weak=True,
    ),
)
CREDENTIAL_KINDS = tuple(rule.kind for rule in _RULES)
HIGH_CONFIDENCE_KINDS = tuple(rule.kind for rule in _RULES if not rule.is_weak)

_PARAGRAPH_BREAK_RULE = _DetectionRule(
    "break", r"\n[\x20\t\r]*+\n", is_secret=False, is_weak=False
)
# Assignments with a shorter value are downgraded to weak passcode matches.
_MIN_ASSIGNED_CHARS = 8
_SPANS_TYPE = "array<struct<start: bigint, end: bigint, kind: string>>"


def scan_credentials(docs: DataFrame, reach: int = 300) -> DataFrame:
    """Return one row per document: ``doc_id``, ``text_hash`` and ``spans``, an array of ``start``, ``end``, ``kind``.

    Spans are end-exclusive code point offsets covering the full match, sorted by start and then in ``CREDENTIAL_KINDS``
    order. Matches of the same pattern are leftmost and non-overlapping. ``HIGH_CONFIDENCE_KINDS`` are always reported,
    other kinds only within ``reach`` code points of a complementary match. A null or empty text has no spans.

    Texts are scanned once and never shuffled; only match positions are shuffled.
    """
    with workspace(docs.sparkSession) as materialize:
        scanned = materialize(
            _compute_match_lengths(select_texts(docs)).withColumn(
                "row", monotonically_increasing_id()
            )
        )
        matches = materialize(_locate_matches(scanned))
        reported = matches.filter(col("kind").isin(*HIGH_CONFIDENCE_KINDS)).unionByName(
            _find_linked_candidates(matches, reach)
        )
        rank = array_position(lit(list(CREDENTIAL_KINDS)), col("kind"))
        sorted_spans = sort_array(
            collect_set(struct("start", rank.alias("rank"), "end", "kind"))
        )
        findings = reported.groupBy("row").agg(
            transform(sorted_spans, lambda span: span.dropFields("rank")).alias("spans")
        )
        spans = coalesce("spans", array().cast(_SPANS_TYPE)).alias("spans")
        return store_result(
            scanned.select("row", *DOC_KEY)
            .join(findings, "row", "left")
            .select(*DOC_KEY, spans)
        )


def redact_credentials(
    docs: DataFrame,
    marker: str = "[REDACTED]",
    reach: int = 300,
    length_column: str | None = None,
) -> DataFrame:
    """Merge the detected spans and replace each with ``marker``. Texts without spans, including nulls, are unchanged.

    If ``length_column`` exists in ``docs``, it is updated to the new length in code points for each redacted text.
    """
    findings = merge_spans(
        scan_credentials(docs, reach).select(*DOC_KEY, inline("spans")), DOC_KEY
    )
    document = col("document")
    is_clean = col("spans").isNull()
    redacted_text = when(
        ~is_clean, _replace_spans(document["text"], col("spans"), marker)
    )
    redacted_doc = document.withField("text", col("redacted"))
    if length_column in docs.columns:
        redacted_doc = redacted_doc.withField(
            length_column,
            F.length("redacted").cast(docs.schema[length_column].dataType),
        )
    joined = join_findings(docs, store_result(findings), "left").withColumn(
        "redacted", redacted_text
    )
    return joined.select(
        when(is_clean, document).otherwise(redacted_doc).alias("document")
    ).select("document.*")


def _compute_match_lengths(texts: DataFrame) -> DataFrame:
    """Compute each match's length and its end offset relative to the end of the previous match of the same rule."""

    def extract_matches(rule: _DetectionRule) -> Column:
        return regexp_extract_all("text", lit(rule.pattern), 0)

    has_candidates = (
        sum(
            size(rule.kind)
            for rule in _RULES
            if rule.is_weak or rule is _ASSIGNMENT_RULE
        )
        > 0
    )
    matched = texts.withColumns(
        {rule.kind: extract_matches(rule) for rule in _RULES}
    ).withColumn(
        _PARAGRAPH_BREAK_RULE.kind,
        when(has_candidates, extract_matches(_PARAGRAPH_BREAK_RULE)),
    )
    return matched.select(
        *DOC_KEY,
        concat(*map(_measure_matches, (*_RULES, _PARAGRAPH_BREAK_RULE))).alias(
            "matches"
        ),
    )


def _measure_matches(rule: _DetectionRule) -> Column:
    def to_match_struct(pair: Column, index: Column) -> Column:
        kind = lit(rule.kind)
        length = F.length(pair["match"])
        if rule is _ASSIGNMENT_RULE:
            is_short = (
                F.length(regexp_extract(pair["match"], rule.pattern, 2))
                < _MIN_ASSIGNED_CHARS
            )
            kind = when(is_short, _PASSCODE_RULE.kind).otherwise(kind)
        fields = {
            "rule": lit(rule.kind),
            "number": index,
            "kind": kind,
            "length": length,
        }
        return struct(
            *(field.alias(name) for name, field in fields.items()),
            (pair["gap"] + length).alias("step"),
        )

    matches = col(rule.kind)
    gaps = F.slice(split("text", rule.pattern), 1, size(matches))
    pairs = zip_with(
        gaps,
        matches,
        lambda gap, match: struct(F.length(gap).alias("gap"), match.alias("match")),
    )
    return when(size(matches) > 0, transform(pairs, to_match_struct)).otherwise(array())


def _locate_matches(scanned: DataFrame) -> DataFrame:
    """Return one row per match with its absolute offsets and its paragraph index, ``scope``."""
    rule_window = Window.partitionBy("row", "rule").orderBy("number")
    is_break = col("kind") == _PARAGRAPH_BREAK_RULE.kind
    return (
        scanned.select("row", inline("matches"))
        .repartition("row")
        .withColumn("end", F.sum("step").over(rule_window))
        .withColumn("start", col("end") - col("length"))
        .withColumn(
            "scope", count_if(is_break).over(Window.partitionBy("row").orderBy("start"))
        )
        .filter(~is_break)
        .select("row", "scope", "kind", "start", "end")
    )


def _find_linked_candidates(matches: DataFrame, reach: int) -> DataFrame:
    """Return the weak matches that have a complementary match within ``reach``, once per bin in which the two join.

    The interval join uses bins about ``reach`` wide, so each join key has few rows even in a paragraph with many matches.
    """

    def explode_bins(margin: int) -> Column:
        first_bin, last_bin = (
            floor(bound / (reach + 1))
            for bound in (col("start") - margin, col("end") + margin)
        )
        return explode(sequence(first_bin, last_bin)).alias("cell")

    is_secret = col("kind").isin([rule.kind for rule in _RULES if rule.is_secret])
    weak_matches = matches.filter(~col("kind").isin(*HIGH_CONFIDENCE_KINDS)).select(
        "*", (~is_secret).alias("secret"), explode_bins(reach)
    )
    partners = matches.select("*", is_secret.alias("secret"), explode_bins(0))
    key_conditions = [
        col(f"weak.{name}") == col(f"partner.{name}")
        for name in ("row", "scope", "cell", "secret")
    ]
    range_conditions = [
        col("partner.start") <= col("weak.end") + reach,
        col("weak.start") <= col("partner.end") + reach,
    ]
    return (
        weak_matches.alias("weak")
        .join(partners.alias("partner"), key_conditions + range_conditions, "left_semi")
        .select(*matches.columns)
    )


def _replace_spans(text: Column, spans: Column, marker: str) -> Column:
    """Replace each span with ``marker``. Slicing fixed-width UTF-32 keeps this linear even with many spans."""
    starts = array_prepend(spans["end"], 0)
    ends = array_append(spans["start"], F.length(text))
    # Decoding strips one leading byte order mark, so prepend one to each segment to preserve its content.
    bom = lit("\ufeff".encode("utf-32-be"))

    def join_segments(utf32_bytes: Column) -> Column:
        def decode_segment(start: Column, end: Column) -> Column:
            segment = substring(
                utf32_bytes,
                (4 * start + 1).cast("int"),
                (4 * (end - start)).cast("int"),
            )
            return decode(concat(bom, segment), "UTF-32")

        return array_join(zip_with(starts, ends, decode_segment), marker)

    return transform(array(encode(text, "UTF-32")), join_segments)[0]
