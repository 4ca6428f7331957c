"""Detect and mask personal data (PII) using only Spark SQL functions, without a shuffle.

A regular expression finds candidate spans, a validator such as a checksum confirms them, and
context words raise or lower the score. Each kind is matched independently, leftmost first and
without overlap. A rejected candidate is dropped without searching inside it. Spans of different
kinds may overlap.

The patterns never backtrack over a group or restart inside a run of characters, so very long texts
are processed in linear time without growing the stack.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightshelf.functions.sql import literal, quoted, text_at

MIN_SCORE = 0.5
CONTEXT_CHARS = 40
CONTEXT_GAIN = 0.3
CONTEXT_LOSS = 0.2
# Context words suggesting that a number is not personal data.
NEGATIVE_CONTEXT_WORDS = (
    "invoice",
    "isbn",
    "order",
    "part",
    "serial",
    "sku",
    "tracking",
    "version",
)
# Country codes by IBAN length.
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}

# A control character delimits matches; any occurrence in the input is replaced with a placeholder.
_MARK = literal("\x01")
_STAND_IN = literal("\x02")
_SUM_BLOCK = 128


def _bind(value: str, name: str, body: str) -> str:
    """Build SQL that evaluates `value` once and binds it to `name` within `body`."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _extract_digits(span: str) -> str:
    return f"regexp_replace({span}, '[^0-9]', '')"


def is_card_number(span: str) -> str:
    """Build a predicate checking that the span has 14 to 19 digits and passes the Luhn check."""
    digit = "(ascii(substr(digits, -place, 1)) - 48)"
    luhn_value = f"IF(place % 2 = 1, {digit}, 2 * {digit} - IF({digit} > 4, 9, 0))"
    checksum = f"aggregate(sequence(1, length(digits)), 0, (total, place) -> total + {luhn_value})"
    is_valid = (
        f"IF(length(digits) >= 14 AND length(digits) <= 19, {checksum} % 10 = 0, false)"
    )
    return (
        f"(length({span}) >= 14 AND {_bind(_extract_digits(span), 'digits', is_valid)})"
    )


def _iban_pattern() -> str:
    """Build the IBAN regex. Per-country lengths keep it from consuming a short trailing word."""
    country_patterns = (
        f"(?<=(?:{countries.replace(' ', '|')})..)(?: ?[A-Z0-9]){{{length - 4}}}"
        for length, countries in IBAN_COUNTRIES.items()
    )
    account_pattern = "|".join(
        [*country_patterns, "(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?"]
    )
    return f"[A-Z](?<![A-Za-z0-9].)[A-Z][0-9]{{2}}(?:{account_pattern})(?![A-Za-z0-9])"


def is_iban(span: str) -> str:
    """Build a predicate checking for 15 to 34 characters that pass the ISO 13616 mod-97 check."""
    char_value = (
        "int(conv(substr(account, (place + 3) % length(account) + 1, 1), 36, 10))"
    )
    step = f"(rest * IF({char_value} < 10, 10, 100) + {char_value}) % 97"
    remainder = f"aggregate(sequence(1, length(account)), 0, (rest, place) -> {step})"
    is_valid = f"length(account) >= 15 AND length(account) <= 34 AND {remainder} = 1"
    return _bind(f"replace({span}, ' ', '')", "account", is_valid)


def is_ip_address(span: str) -> str:
    """Build a predicate checking that every octet is at most 255."""
    return f"forall(split({span}, '[.]'), part -> coalesce(try_cast(part AS INT) <= 255, false))"


def is_phone_number(span: str) -> str:
    """Build a predicate checking that the span has 10 to 15 digits."""
    return _bind(
        f"length({_extract_digits(span)})", "digits", "digits >= 10 AND digits <= 15"
    )


def is_social_security_number(span: str) -> str:
    """Build a predicate checking that the area, group and serial numbers are valid for a US SSN."""
    return f"NOT {span} RLIKE '^(000|666|9)|-00-|-0000'"


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of personal data.

    `confirm` maps a candidate's SQL expression to a validation predicate. A valid span has a base
    score of `score`; if that is below `MIN_SCORE`, it is reported only when a `context` word is
    nearby. Texts that do not contain the literal `cue` are skipped.
    """

    kind: str
    pattern: str
    score: float
    context: tuple[str, ...]
    confirm: Callable[[str], str] | None = None
    cue: str = ""


EMAIL = Recognizer(
    "email",
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    score=0.9,
    context=("contact", "email", "mail", "write"),
    cue="@",
)
IP_ADDRESS = Recognizer(
    "ip",
    r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
    score=0.7,
    context=("address", "client", "host", "ip", "server"),
    confirm=is_ip_address,
)
CARD = Recognizer(
    "card",
    r"[0-9](?:[ -]?[0-9])++",
    score=0.7,
    context=("amex", "card", "credit", "debit", "mastercard", "visa"),
    confirm=is_card_number,
)
PHONE = Recognizer(
    "phone",
    r"\+[0-9][ ().0-9-]+[0-9]",
    score=0.7,
    context=("call", "fax", "mobile", "phone", "tel", "telephone"),
    confirm=is_phone_number,
    cue="+",
)
IBAN = Recognizer(
    "iban",
    _iban_pattern(),
    score=0.8,
    context=("account", "bank", "iban", "transfer"),
    confirm=is_iban,
)
SOCIAL_SECURITY_NUMBER = Recognizer(
    "ssn",
    r"[0-9](?<![0-9-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?!-?[0-9])",
    score=0.4,
    context=("social security", "ssn", "taxpayer"),
    confirm=is_social_security_number,
    cue="-",
)
LOCAL_PHONE = Recognizer(
    "local_phone",
    r"[(0-9](?<![0-9+(].)(?<![0-9][ .-].)(?:(?<=\()[0-9]{3}\) ?|(?<!\()[0-9]{2}[ .-])"
    r"[0-9]{3}[ .-][0-9]{4}(?![ .-]?[0-9])",
    score=0.4,
    context=PHONE.context,
)
RECOGNIZERS = (
    EMAIL,
    IP_ADDRESS,
    CARD,
    PHONE,
    IBAN,
    SOCIAL_SECURITY_NUMBER,
    LOCAL_PHONE,
)


def find_personal_data(
    rows: DataFrame,
    text: str = "text",
    output: str = "spans",
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add an array column of the spans in each full text, with `kind`, `start`, `end` and `score`.

    Offsets are zero-based, in code points, and `end` is exclusive. Spans are sorted by start, then
    by recognizer order. Null or empty texts have no spans. All rows are preserved, including
    duplicates; an existing column named `output` is replaced.
    """
    return rows.withColumn(
        output, F.expr(_find_spans(quoted(text), recognizers, min_score))
    )


def mask_personal_data(
    rows: DataFrame,
    text: str = "text",
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Replace each span with its kind, e.g. `[EMAIL]`. Overlapping spans merge into the first.

    Texts without spans, null texts, duplicate rows and other columns are left unchanged.
    """
    text_col = quoted(text)
    annotated = f"named_struct('text', {text_col}, 'spans', {_find_spans(text_col, recognizers, min_score)})"
    masked = f"IF(size(found.spans) = 0, found.text, {_mask_spans('found.text', 'found.spans')})"
    return rows.withColumn(text, F.expr(_bind(annotated, "found", masked)))


def _find_spans(text: str, recognizers: Sequence[Recognizer], min_score: float) -> str:
    span_arrays = ", ".join(
        _find_recognizer_spans(recognizer, rank)
        for rank, recognizer in enumerate(recognizers)
    )
    filtered_spans = f"sort_array(filter(concat({span_arrays}), span -> span.score >= {min_score!r}D))"
    kind = text_at("span.rank", (recognizer.kind for recognizer in recognizers))
    span_struct = f"struct({kind} AS kind, span.start AS start, span.end AS end, span.score AS score)"
    sanitized_text = f"replace(coalesce({text}, ''), {_MARK}, {_STAND_IN})"
    return _bind(
        sanitized_text, "body", f"transform({filtered_spans}, span -> {span_struct})"
    )


def _find_recognizer_spans(recognizer: Recognizer, rank: int) -> str:
    """Build SQL for one recognizer's spans. `body` splits into `parts`; odd indices are matches."""
    delimited = f"regexp_replace(body, {literal(recognizer.pattern)}, {_MARK} || '$0' || {_MARK})"
    parts = f"IF(contains(body, {literal(recognizer.cue)}), split({delimited}, {_MARK}), array(''))"
    is_valid = recognizer.confirm("parts[at]") if recognizer.confirm else "true"
    indices = (
        f"filter(sequence(0, size(parts) - 1), at -> IF(at % 2 = 1, {is_valid}, false))"
    )
    span = (
        f"named_struct('start', starts[at], 'rank', {rank}, 'end', starts[at + 1],"
        f" 'score', {_score_span(recognizer)})"
    )
    starts = _bind(
        "transform(parts, part -> length(part))",
        "sizes",
        _exclusive_prefix_sums("sizes"),
    )
    spans = _bind(starts, "starts", f"transform(places, at -> {span})")
    return _bind(
        parts,
        "parts",
        _bind(indices, "places", f"IF(size(places) = 0, array(), {spans})"),
    )


def _score_span(recognizer: Recognizer) -> str:
    """Build SQL that scores a span from its context.

    The context extends `CONTEXT_CHARS` on each side, but stops at another match of the same kind.
    """

    def build_adjustment(words: Sequence[str], amount: float) -> str:
        alternation = "|".join(rf"\Q{word}\E" for word in words) or "(?!)"
        pattern = rf"(?iu)(?<!\p{{L}})(?:{alternation})(?!\p{{L}})"
        return f"IF(nearby RLIKE {literal(pattern)}, {amount}, 0)"

    context = f"right(parts[at - 1], {CONTEXT_CHARS}) || '|' || left(parts[at + 1], {CONTEXT_CHARS})"
    boost = build_adjustment(recognizer.context, CONTEXT_GAIN)
    penalty = build_adjustment(NEGATIVE_CONTEXT_WORDS, CONTEXT_LOSS)
    return _bind(
        context, "nearby", f"double(least({recognizer.score} + {boost} - {penalty}, 1))"
    )


def _exclusive_prefix_sums(sizes: str) -> str:
    """Build SQL for exclusive prefix sums, computed in blocks since appending copies the array."""

    def build_prefix_sums(values: str, initial: str) -> str:
        append = "(sums, size) -> concat(sums, array(element_at(sums, -1) + size))"
        return f"aggregate(slice({values}, 1, size({values}) - 1), array(int({initial})), {append})"

    block_ids = f"sequence(0, int((size({sizes}) - 1) DIV {_SUM_BLOCK}))"
    blocks = f"transform({block_ids}, n -> slice({sizes}, n * {_SUM_BLOCK} + 1, {_SUM_BLOCK}))"
    totals = (
        "transform(blocks, block -> aggregate(block, 0, (total, size) -> total + size))"
    )
    offsets = _bind(totals, "totals", build_prefix_sums("totals", "0"))
    sums = f"flatten(zip_with(blocks, {offsets}, (block, base) -> {build_prefix_sums('block', 'base')}))"
    return _bind(blocks, "blocks", sums)


def _mask_spans(text: str, spans: str) -> str:
    """Build SQL that masks the spans in a text, merging any that overlap.

    Starts and ends are sorted separately, so a span begins a new interval if it starts at or after
    the preceding end. The text is sliced as UTF-32, where seeking to an offset needs no scan. Each
    slice is prefixed with a byte order mark so that decoding does not strip one from the text.
    """

    def slice_text(start: str, end: str) -> str:
        byte_slice = f"substr(wide, 4 * {start} + 1, 4 * ({end} - {start}))"
        return f"decode(concat(X'0000FEFF', {byte_slice}), 'UTF-32')"

    segment = f"{slice_text('ends[i]', 'span.start')} || '[' || upper(span.kind) || ']'"
    segments = (
        f"transform({spans}, (span, i) -> IF(span.start >= ends[i], {segment}, ''))"
    )
    suffix = slice_text("element_at(ends, -1)", "int(length(wide) DIV 4)")
    ends = f"concat(array(0), sort_array(transform({spans}, span -> span.end)))"
    masked = _bind(ends, "ends", f"array_join({segments}, '') || {suffix}")
    return _bind(f"encode(make_valid_utf8({text}), 'UTF-32')", "wide", masked)
