"""Secret detection and redaction using only built-in Spark functions, with no shuffle.

Three regexes match common credential formats. In addition, each run of characters from a single
character class is a candidate, and is reported if any sliding window reaches the entropy threshold.
Offsets are zero-based code point indices, and span ends are exclusive. See the package docstring
for how malformed rows are handled.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridelake.llm.arrays import let, offsets, running
from stridelake.llm.documents import rewrite_text, sanitized_text


@dataclass(frozen=True)
class SecretPattern:
    """Regex rule: a ``lead`` prefix, then a ``value`` of at least ``min_length`` characters."""

    kind: str
    lead: str
    value: str
    min_length: int = 1


@dataclass(frozen=True)
class CharacterClass:
    """Entropy rule: flag an ASCII run if any ``window`` has at least ``min_bits`` per character."""

    kind: str
    characters: str
    window: int
    min_bits: float


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?""",
        "[A-Za-z0-9+/_.=-]+",
        min_length=6,
    ),
    SecretPattern("access", "", "AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", "", "[0-9a-f]{24,}"),
)

CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", "0-9A-Fa-f", window=20, min_bits=3.0),
    CharacterClass("entropy_alnum", "0-9A-Za-z", window=20, min_bits=3.7),
    CharacterClass("entropy_encoded", "0-9A-Za-z+/_-", window=28, min_bits=4.3),
)

# Known false positives: high-entropy strings that are not secrets.
ALLOWLIST = (
    r"^\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
    r"^sha(1|256|384|512)-",
    r"(?i)changeme|example|placeholder",
    r"(?i)01234567|abcdefgh",
)

_SPANS_TYPE = "array<struct<start: int, rank: int, end: int, kind: string>>"

# Lowest ASCII code tracked in the character counts.
_FIRST_CODE = 0x20

_UTF32_MARK = b"\x00\x00\xfe\xff"


def find_secrets(
    text: Column,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allowlist: Sequence[str] = ALLOWLIST,
    with_lead: bool = False,
) -> Column:
    """Return secret spans (start, rank, end, kind), sorted by start and then by rule ``rank``.

    Matches of the same kind are leftmost and non-overlapping; different kinds may overlap. An
    entropy candidate must contain a digit followed by a letter, which excludes plain words and
    numbers, and must not match ``allowlist``. ``SECRET_PATTERNS`` matches bypass both checks. Their
    spans cover only the value, unless ``with_lead`` is set to include a prefix such as ``token=``.
    """

    def find_spans(text: Column) -> Column:
        spans = [
            _pattern_spans(text, rule, rank, with_lead)
            for rank, rule in enumerate(SECRET_PATTERNS)
        ]
        for rank, char_class in enumerate(classes, len(SECRET_PATTERNS)):
            spans.append(_high_entropy_spans(text, char_class, rank, allowlist))
        return F.sort_array(F.concat(*spans))

    return let(text, find_spans)


def scan_secrets(
    docs: DataFrame,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allowlist: Sequence[str] = ALLOWLIST,
    with_lead: bool = False,
) -> DataFrame:
    """Return each row's doc_id and the ``spans`` detected by ``find_secrets``."""
    spans = find_secrets(sanitized_text(), classes, allowlist, with_lead)
    return docs.select(F.col("doc_id").cast("long"), spans.alias("spans"))


def redact_secrets(
    docs: DataFrame,
    mask: str = "[SECRET]",
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allowlist: Sequence[str] = ALLOWLIST,
) -> DataFrame:
    """Replace secrets with ``mask``, merging overlapping spans. Other documents are unchanged."""

    def redact(text: Column) -> Column:
        return let(
            find_secrets(text, classes, allowlist),
            lambda spans: F.when(
                F.size(spans) > 0, F.array_join(_split_around_spans(text, spans), mask)
            ),
        )

    return rewrite_text(docs, let(sanitized_text(), redact))


def peak_entropy(candidate: Column, window: int) -> Column:
    """Return the maximum sliding-window Shannon entropy of printable ASCII, in bits per character.

    The entropy of a window is ``log2(window) - sum(n * log2(n)) / window`` over its character
    counts ``n``. Each step changes at most two counts, so only those terms are updated.
    """

    def term_delta(count: Column) -> Column:
        """Return the increase in ``n * log2(n)`` when ``count`` is incremented."""
        return (count + 1) * F.log2(count + 1) - count * F.log2(
            F.greatest(count, F.lit(1))
        )

    def make_state(counts: Column, total: Column, min_total: Column) -> Column:
        return F.struct(
            counts.alias("counts"), total.alias("total"), min_total.alias("least")
        )

    def recount(counts: Column, new: Column, old: Column) -> Column:
        return F.transform(
            counts,
            lambda n, code: n
            + (code == new).cast("int")
            - code.eqNullSafe(old).cast("int"),
        )

    def scan_windows(codes: Column) -> Column:
        def step(acc: Column, pos: Column) -> Column:
            counts = acc["counts"]
            incoming = codes[pos]
            outgoing = F.get(codes, pos - window)
            gain = term_delta(
                counts[incoming] - incoming.eqNullSafe(outgoing).cast("int")
            )
            total = (
                acc["total"]
                + gain
                - F.coalesce(term_delta(F.get(counts, outgoing) - 1), F.lit(0))
            )
            updated = let(
                incoming,
                lambda new: let(outgoing, lambda old: recount(counts, new, old)),
            )
            return make_state(
                updated, total, F.least(acc["least"], F.when(pos >= window - 1, total))
            )

        zero_counts = F.array_repeat(F.lit(0), 0x80 - _FIRST_CODE)
        return F.aggregate(
            F.transform(codes, lambda _, pos: pos),
            make_state(zero_counts, F.lit(0.0), F.lit(None).cast("double")),
            step,
            lambda acc: F.log2(F.lit(window)) - acc["least"] / window,
        )

    codes = F.transform(
        F.split(candidate, ""), lambda char: F.ascii(char) - _FIRST_CODE
    )
    return F.when(F.length(candidate) >= window, let(codes, scan_windows))


def _pattern_spans(
    text: Column, rule: SecretPattern, rank: int, with_lead: bool
) -> Column:
    pattern = f"{rule.lead}({rule.value})"

    def secret_length(match: Column) -> Column:
        length = F.length(F.regexp_extract(match, pattern, 1))
        return F.when(
            length >= rule.min_length, F.length(match) if with_lead else length
        )

    return _match_spans(text, pattern, secret_length, rule.kind, rank)


def _high_entropy_spans(
    text: Column, char_class: CharacterClass, rank: int, allowlist: Sequence[str]
) -> Column:
    def secret_length(candidate: Column) -> Column:
        is_eligible = candidate.rlike("[0-9][A-Za-z]")
        for pattern in allowlist:
            is_eligible &= ~candidate.rlike(pattern)
        is_high_entropy = (
            peak_entropy(candidate, char_class.window) >= char_class.min_bits
        )
        return F.when(is_eligible & is_high_entropy, F.length(candidate))

    pattern = f"[{char_class.characters}]{{{char_class.window},}}"
    return _match_spans(text, pattern, secret_length, char_class.kind, rank)


def _match_spans(
    text: Column,
    pattern: str,
    secret_length: Callable[[Column], Column],
    kind: str,
    rank: int,
) -> Column:
    """Return spans for the last ``secret_length`` characters of each match, skipping nulls."""

    def make_span(end: Column, length: Column) -> Column:
        return F.when(
            length.isNotNull(), F.struct(end - length, F.lit(rank), end, F.lit(kind))
        )

    def locate_matches(matches: Column) -> Column:
        # Spark does not return match offsets, so derive them from cumulative gap and match lengths.
        gaps = F.split(text, pattern)
        lengths = F.zip_with(
            gaps, matches, lambda gap, match: F.length(F.concat_ws("", gap, match))
        )
        ends = F.slice(offsets(lengths), 2, F.size(matches))
        spans = F.array_compact(
            F.zip_with(ends, F.transform(matches, secret_length), make_span)
        )
        return F.when(F.size(matches) > 0, spans.cast(_SPANS_TYPE)).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def _split_around_spans(text: Column, spans: Column) -> Column:
    """Return the text segments before, between and after the sorted ``spans``."""

    def extract_segments(utf32: Column) -> Column:
        def decode_segment(start: Column, end: Column) -> Column:
            segment_bytes = F.substring(utf32, 4 * start + 1, 4 * (end - start))
            decoded = F.decode(F.concat(F.lit(_UTF32_MARK), segment_bytes), "UTF-32")
            return F.when(start <= end, decoded)

        max_ends = running(
            F.array_append(spans["end"], 0), lambda a, b: F.greatest(a, b)
        )
        return F.zip_with(
            max_ends, F.array_append(spans["start"], F.length(text)), decode_segment
        )

    # UTF-32 is fixed-width, so each segment can be sliced without scanning the text from the start.
    return let(F.encode(text, "UTF-32"), extract_segments)
